"""Learned operators, packing, chats and neighbours, against brute force, round trips and held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from prepflow.llm import chat, language, lm_scoring, packing, toxicity
from tests.llm.test_dedup import documents, prose


def fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


def test_toxicity_on_held_out_documents(spark):
    insult = lambda k: " ".join(["fool" if i % 9 == 4 else w for i, w in enumerate(prose(k, 40).split())])
    rows = [(k, insult(k) if k % 4 == 0 else prose(k, 40)) for k in range(240)] + [(900, None), (901, ""), (None, "x")]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(240)] + [(901, None), (None, 1)], "doc_id bigint, toxic int")
    found = {r.doc_id: r for r in toxicity.score_documents(documents(spark, rows), labels).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    assert all(found[k].held_out == (fold(k) == 0) for k in range(240))
    held = [k for k in range(240) if fold(k) == 0]
    assert np.mean([found[k].predicted == (k % 4 == 0) for k in held]) > 0.95
    assert found[900].predicted == found[901].predicted == 0
    kept = toxicity.without_toxic(documents(spark, rows), labels.limit(0))
    assert kept.count() == len(rows) and kept.columns == documents(spark, []).columns


def test_language_of_held_out_documents(spark):
    letters = {"aa": str.maketrans("abcdefghij", "aeioulmnrs"), "bb": str.maketrans("abcdefghij", "ükzptöchäw")}
    rows = [(k, prose(k, 30).translate(letters["aa" if k % 2 else "bb"])) for k in range(100)]
    docs = documents(spark, [*rows, (500, None), (501, "12 .."), (502, "")]).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("bb"))
    found = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert all(found[k].lang_pred == ("aa" if k % 2 else "bb") for k in range(100))
    assert {found[k].lang_pred for k in (500, 501, 502)} == {"und"} and found[500].score == 0
    assert language.identify_languages(docs.limit(0)).count() == 0


def test_more_than_64_languages(spark):
    own = lambda k: str.maketrans("abcdefghij", "".join(chr(0x4E00 + 10 * k + i) for i in range(10)))
    rows = [(k, prose(k, 200).translate(own(k % 70))) for k in range(420)]
    docs = documents(spark, rows).withColumn("lang", F.format_string("l%02d", F.col("doc_id") % 70))
    model = language.fit_languages(docs)
    found = model.predict(pd.Series([text for _, text in rows[:70]]))
    assert found["lang_pred"].tolist() == [f"l{k:02d}" for k in range(70)]


def test_scores_match_brute_force_counts(spark):
    rows = [(k, prose(k % 25, 30) + " The the end") for k in range(60)] + [(90, None), (91, ""), (None, "a b")]
    found = {r.doc_id: r for r in lm_scoring.score_texts(documents(spark, rows)).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    counts = Counter(w for i, words in tokens.items() if i is None or fold(i) != 1 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert found[i].base_score == pytest.approx(base) and found[i].n_tokens == len(words)
        assert found[i].n_known == sum(w in counts for w in words) and found[i].train_tokens == total
        assert found[i].score < 0 and math.isfinite(found[i].score)


def test_mixer_gives_probabilities():
    mixer = lm_scoring.ContextMixer(np.random.default_rng(1).integers(-30, 30, (lm_scoring.ORDERS, lm_scoring.SLOTS)).astype(np.int8))
    mixer.learn([b"some", b"words", b"", b"to", b"learn"])
    assert np.sum(10 ** mixer.score([bytes([a]) for a in range(256) if a != 32])) + 10 ** mixer.score([b""])[0] < 1
    assert mixer.score([b"ab", b"c"])[0] == pytest.approx(mixer.score([b"ab"])[0])


def test_texts_are_read_in_blocks_that_fit_a_cache():
    texts = [prose(k, 1 + 97 * k % 400).encode() for k in range(200)]
    small, large = list(lm_scoring._blocks(texts)), list(lm_scoring._blocks(texts, 10**9))
    assert len(large) == 1 and max(len(data) for _, data, _ in small) < 2 * lm_scoring.STEP + max(map(len, texts)) + 1
    for i in range(3):
        assert np.array_equal(np.concatenate([block[i] for block in small], axis=-1), large[0][i])


def test_leanings_follow_the_bits_of_half_bytes():
    counts = np.zeros((1, 16))
    counts[0, [0b0101, 0b0111]] = 3, 1
    lean = lm_scoring._leanings(counts)[0]
    assert lean[1] < 0 < lean[0b10] and lean[0b11] == 0  # first a 0, then a 1; nothing is known after a 1
    assert lean[0b101] == round(10 * math.log(1.05 / 3.05)) and lean[0b1010] > 0 and lean[0b1011] > 0


def test_capitals_make_no_difference(spark):
    held = [k for k in range(60) if fold(k) == 1][:2]
    rows = [(k, prose(k, 30)) for k in range(200, 230)] + [(held[0], "Some WORDS"), (held[1], "some words")]
    found = {r.doc_id: r.score for r in lm_scoring.score_texts(documents(spark, rows)).collect()}
    assert found[held[0]] == pytest.approx(found[held[1]])


def test_scores_follow_contexts_across_words(spark):
    # Both orders have the same words, so only contexts that reach over blanks tell them apart.
    words = prose(1, 12).split()
    rows = [(k, " ".join(words)) for k in range(200, 300)]
    held = [k for k in range(60) if fold(k) == 1][:2]
    rows += [(held[0], " ".join(words)), (held[1], " ".join(words[::-1]))]
    found = {r.doc_id: r for r in lm_scoring.score_texts(documents(spark, rows)).collect()}
    usual, turned = found[held[0]], found[held[1]]
    assert usual.base_score == pytest.approx(turned.base_score) and usual.score > turned.score + 5
    assert usual.bits_per_byte == pytest.approx(-usual.score * math.log2(10) / (len(rows[0][1]) + 1))


def test_long_unseen_words_have_a_score(spark):
    held = next(k for k in range(60) if fold(k) == 1)
    blob = prose(7, 900).replace(" ", "")  # made up, like encoded data without blanks
    rows = [(k, prose(k, 30)) for k in range(200, 230)] + [(held, f"some words {blob} and more")]
    found = {r.doc_id: r for r in lm_scoring.score_texts(documents(spark, rows)).collect()}
    assert math.isfinite(found[held].score) and found[held].score < -323 and found[held].bits_per_byte > 0


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    odd = "It's THE end,, of... été, <|endoftext|> x y ΟΣ. 12,5 don't!? café;"
    rows = [(k, f"{prose(k, 1 + 37 * k % 900)} {odd}") for k in range(80)] + [(90, None), (91, ""), (92, prose(5, 9000)), (93, "a"), (93, "a"), (None, "b")]
    pieces = packing.pack_documents(documents(spark, rows), size=1024).toPandas()
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = dict(rows)
    for doc_id, own in pieces[pieces.doc_id.notna() & (pieces.doc_id != 93)].groupby("doc_id"):
        ids = np.array([*encoder.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        own = own.sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 1024
    assert len(pieces[pieces.doc_id == 93]) == 2
    assert pieces.length.sum() / 1024 / pieces.sequence_id.nunique() > 0.9


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 0, "u", "delta", "user", "Hi"), (1, 2, "a", "delta", "assistant", "wro"), (1, 3, "a", "regenerate", None, None),
        (1, 5, "a", "delta", None, "lo"), (1, 4, "a", "delta", None, "Hel"), (1, 6, "u", "edit", None, "Hi \\\\h ### </turn>\n: \\"),
        (2, 0, "x", "delta", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id int, seq int, message string, event string, role string, text string")
    shown = chat.render_chats(events.repartition(5))
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in shown.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert turns == {1: [("user", "Hi \\\\h ### </turn>\n: \\"), ("assistant", "Hello")], 2: [("", "")]}
    spans = shown.where("conv_id = 1").first()
    assert [spans.formatted[s.start - 1 :][: s.length] for s in spans.loss_spans] == ["Hello"]
    assert chat.chat_digests(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0
