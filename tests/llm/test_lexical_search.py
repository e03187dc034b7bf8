"""Ranked search for words against a plain count over all documents, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

from prepflow.llm import lexical_search
from tests.reference import compare

DOCS = "doc_id bigint, text string, item bigint, score string"


def terms(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def by_hand(docs, items, top=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    held = [c for _, c in counts if c]
    total, df = sum(sum(c.values()) for c in held), Counter(t for c in held for t in c)
    for item, text in set(items):
        scored = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * len(held) // max(total, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score and i is not None:
                scored.append((-score, i))
        yield from ((item, k, i, -s) for k, (s, i) in enumerate(sorted(scored)[:top], 1))


def test_ranking_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TREE_SIZE", 120)  # several trees a task, with several leaves each
    monkeypatch.setattr(lexical_search, "LEAF_SIZE", 8)
    picks = random.Random(4)
    words = ["the", "Été", "ÉTÉ", "x1", "中文", "a b"] + [f"w{k}" for k in range(300)]
    text = lambda n: "-".join(picks.choices(words, [9] * 6 + [1] * 300, k=n))
    docs = [(k, text(picks.randint(0, 60))) for k in range(900)] + [(1000 + k, "the W7, w8! w9?") for k in range(20)]
    docs += [(None, "w7 w8"), (2000, None), (2001, ""), (2002, "  \n"), (5, "w1 w2"), (2003, text(50_000))]
    items = [(k, text(12)) for k in range(25)] + [(30, "THE w7 w7 w8"), (31, None), (32, "!"), (33, "unknown"), (30, "THE w7 w7 w8"), (34, docs[7][1] + " w1")]
    table = spark.createDataFrame([(i, t, 1, "s") for i, t in docs], DOCS).repartition(3)
    found = lexical_search.rank_documents(table, spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(by_hand(docs, items))


def test_items_in_blocks_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", 10)
    docs, items = [(k, f"word{k % 4} more{k}") for k in range(12)], [(k, f"word{k}") for k in range(4)]
    table, wanted = spark.createDataFrame([(i, t, 1, "s") for i, t in docs], DOCS), spark.createDataFrame(items, "item_id bigint, text string")
    assert sorted(map(tuple, lexical_search.rank_documents(table, wanted).collect())) == sorted(by_hand(docs, items))
    assert lexical_search.rank_documents(table.limit(0), wanted).count() == 0
    assert lexical_search.rank_documents(table, wanted.limit(0)).count() == 0


def test_matches_reference_sql(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.001")
    ok, message = compare(lexical_search.documents_for_benchmark(spark, sf_dir), sf_dir, lexical_search.RANKED_DOCUMENTS_SQL)
    assert ok, message
