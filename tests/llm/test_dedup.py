"""Near duplicates, repeated lines, licences and benchmark items, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from prepflow.llm import decontamination, licenses, line_dedup, passages, simhash
from prepflow.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, fingerprint string, removals int"


def prose(seed: int, words: int) -> str:
    picks = random.Random(seed)
    return " ".join("".join(picks.choices("abcdefghij", k=picks.randint(2, 9))) for _ in range(words))


def documents(spark, rows):
    """Rows of (doc_id, text), with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "r", "f", 1) for i, t in rows], DOCS)


def by_hand(text: str) -> int:
    words = text.encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_components_match_brute_force(spark):
    base = prose(1, 60)
    rows = [(9, base), (4, base), (7, base + " x"), (2, prose(2, 40)), (3, ""), (8, None), (5, " \t\n"), (6, "One"), (None, prose(3, 9))]
    rows += [(100 + k, prose(50 + k % 30, 5 + k)) for k in range(60)]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    prints = {i: by_hand(t or "") for i, t in rows}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    group = {i: {i} for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[a]:
                    group[x] = group[a]
    assert {i: r.component_id for i, r in found.items()} == {i: min((x for x in group[i] if x is not None), default=None) for i in prints}


@pytest.mark.parametrize("count", [1, 31, 33, 5000])
def test_index_finds_every_near_pair(count):
    values = np.random.default_rng(count)
    near = values.integers(-(2**62), 2**62, max(count // 3, 1))
    members = np.unique(np.concatenate([near, near ^ 1, near ^ 2**40 ^ 2**9]))[:count]
    gray = members.copy()
    for k in (1, 2, 4, 8, 16, 32):
        gray ^= (gray.view(np.uint64) >> np.uint64(k)).view(np.int64)
    members = members[np.argsort(gray.view(np.uint64))]
    probe, member = simhash._pairs(members[:300], members, 2)
    want = {(i, j) for i, p in enumerate(members[:300]) for j in np.flatnonzero(np.bitwise_count(members ^ p) <= 2)}
    assert set(zip(probe.tolist(), member.tolist())) == {(i, int(j)) for i, j in want}


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    rows = [(5, "same text of a few words"), (3, "same text of a few words"), (1, prose(9, 30)), (None, "no id"), (None, "no id")]
    kept = simhash.keep_one_per_group(documents(spark, rows))
    assert kept.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 1, 3]
    assert simhash.keep_one_per_group(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeated_passages_go_but_their_first_copy_stays(spark):
    passage = "\n".join(prose(k, 20) for k in range(3))
    first, second = f"{prose(20, 15)}\n{passage}\n{prose(21, 15)}", f"short\n{passage}\n{prose(22, 15)}"
    rows = [(2, second), (1, first), (3, f"{prose(23, 9)}\nshort"), (4, None), (5, ""), (6, first), (None, "a\nb")]
    cleaned = line_dedup.remove_repeated_lines(documents(spark, rows))
    found = {r.doc_id: r for r in cleaned.collect()}
    assert cleaned.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert found[1].text == first
    assert found[2].text == f"short\n{prose(22, 15)}" and found[2].n_chars == len(found[2].text)
    assert found[3].text == f"{prose(23, 9)}\nshort" and found[None].text == "a\nb"
    assert found[4].text is None and found[5].text == "" and found[6].text == ""
    assert line_dedup.remove_repeated_lines(documents(spark, [])).count() == 0


def test_repeated_paragraphs_with_blank_lines_between_go(spark):
    passage = "\n\n".join(prose(k, 25) for k in range(5))
    rows = [(1, f"{prose(20, 15)}\n\n{passage}\n\n{prose(21, 15)}"), (2, f"{prose(22, 15)}\n{passage}\n\n\n{prose(23, 15)}")]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: f"{prose(22, 15)}\n{prose(23, 15)}"}


@pytest.mark.parametrize(("lines", "words"), [(10, 6), (8, 8), (20, 5)])
def test_repeated_short_lines_go_whatever_surrounds_them(spark, lines, words):
    around = lambda k: "\n".join(prose(10_000 + 10 * k + i, 4) for i in range(5))
    passages = ["\n".join(prose(100 * k + i, words) for i in range(lines)) for k in range(40)]
    rows = [(2 * k + j, f"{around(2 * k + j)}\n{p}\n{around(500 + 2 * k + j)}") for k, p in enumerate(passages) for j in (0, 1)]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(spark, rows)).collect()}
    assert found == {i: f"{around(i)}\n{around(500 + i)}" if i % 2 else text for i, text in rows}


def test_repeated_passages_equal_brute_force(spark):
    picks = random.Random(8)
    passages = ["\n".join(prose(900 + 10 * k + i, picks.choice([3, 11, 60])) for i in range(picks.choice([6, 9]))) for k in range(8)]
    passages = [p for p in passages if len(p.split()) >= 50]
    rows, want, seen = [], {}, set()
    for k in range(60):
        parts = [prose(2000 + 9 * k, 7), picks.choice(passages), prose(2001 + 9 * k, 5), prose(9000 + k, 12), picks.choice(passages), prose(2002 + 9 * k, 8)]
        rows.append((k, "\n".join(parts)))
        kept = []
        for part in parts:
            if part not in passages or part not in seen:
                kept.append(part)
            seen.add(part)
        want[k] = "\n".join(kept)
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(spark, rows)).collect()}
    assert found == want


def test_words_are_told_apart_by_any_white_space_or_script(spark):
    tabs = "\n".join(prose(k, 12).replace(" ", "\t") for k in range(6))
    signs = "\n".join("".join(chr(0x4E00 + 20 * k + i) for i in range(20)) for k in range(4))
    rows = [(1, f"one\n{tabs}\ntwo"), (2, f"three\n{tabs}\nfour"), (3, f"five\n{signs}\nsix"), (4, f"seven\n{signs}\neight")]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "three\nfour", 3: rows[2][1], 4: "seven\neight"}


def test_benchmark_items_are_found_in_long_documents(spark):
    items = [(k, prose(300 + k, 12 + 7 * k)) for k in range(8)] + [(20, "not there"), (21, None), (22, " ,"), (None, prose(3, 20))]
    edited = items[5][1].split()
    edited[3] = "changed"
    rows = [(k, f"{prose(k, 700)} {text.upper()}, {prose(k + 50, 90)}") for k, text in items[:8]]
    rows += [(30, " ".join(edited)), (31, " ".join(items[6][1].split()[:20])), (32, None), (33, ""), (34, items[0][1] + "\n" + items[1][1]), (34, items[0][1])]
    docs, benchmark = documents(spark, rows), spark.createDataFrame(items, "item_id bigint, text string")
    leaks = decontamination.benchmark_leaks(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(k, k) for k in range(8)} | {(30, 5), (34, 0), (34, 1)}
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()) == [31, 32, 33]
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.benchmark_leaks(docs.limit(0), benchmark).count() == 0


def test_licence_notices(spark):
    rows = [(1, f"{prose(1, 80)}\nReleased under the MIT License.\n"), (2, "This license is mine"), (3, None), (4, "x Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.")]
    found = licenses.scan_licenses(documents(spark, rows), licenses.license_notices(spark)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (4, "CC-BY-NC-4.0"), (4, "Apache-2.0")}


def test_licence_versions_and_short_notices(spark):
    gnu = "you can redistribute it and/or modify\n# it under the terms of the GNU {} Public License as published by\n# the Free Software Foundation; either version {} of the License, or"
    bsd = "Redistributions in binary form must reproduce the above notice in the documentation and/or other materials provided with the distribution.\n{}THIS SOFTWARE IS PROVIDED BY THE AUTHORS"
    third = "Neither the name of the author nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
    texts = {
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "GPL-2.0": gnu.format("General", 2), "GPL-3.0": gnu.format("General", 3), "AGPL-3.0": gnu.format("Affero General", 3),
        "LGPL-2.1": gnu.format("Lesser General", 2.1), "LGPL-3.0": gnu.format("Lesser General", 3),
        "BSD-2-Clause": bsd.format(""), "BSD-3-Clause": bsd.format(third),
        "ISC": "Permission to use this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "CC0-1.0": "CC0 1.0 Universal", "Unlicense": "This is free and unencumbered software released into the public domain.",
        "CC-BY-SA-3.0": "Creative Commons Attribution-ShareAlike 3.0 Unported",
    }
    rows = [(k, f"{prose(k, 9)}\n{text}\n{prose(k + 50, 9)}") for k, text in enumerate(texts.values())]
    found = licenses.scan_licenses(documents(spark, rows), licenses.license_notices(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts))
    assert next(r.first_word for r in found if r.doc_id == 0) == 9


def test_contained_texts_equal_brute_force(spark):
    picks = random.Random(5)
    known = [(k, prose(700 + k, n), share) for k, (n, share) in enumerate((n, s) for n in (1, 2, 3, 4, 5, 6, 9, 30) for s in (None, 1.0))]
    rows = []
    for d in range(120):
        parts = [prose(9000 + d, picks.randint(0, 40))]
        for _ in range(picks.randint(0, 3)):
            words = picks.choice(known)[1].split()
            if picks.random() < 0.4:
                words[picks.randrange(len(words))] = "other"
            parts += [" ".join(words).title(), prose(picks.randint(0, 10**6), 7)]
        rows.append((d, ", ".join(parts)))
    want = set()
    for d, text in rows:
        said = text.lower().replace(",", "").split()
        for k, phrase, share in known:
            words = phrase.split()
            n = min(5, len(words))
            runs = lambda w: {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}
            if len(runs(words) & runs(said)) >= (share or 0.8) * len(runs(words)):
                want.add((d, k))
    found = passages.find_contained(documents(spark, rows), spark.createDataFrame(known, "known_id int, text string, share double"))
    assert {(r.doc_id, r.known_id) for r in found.collect()} == want and len({k for _, k in want}) == len(known)


def test_short_items_are_found_but_remove_no_document(spark):
    docs = documents(spark, [(1, "So, what is it? What is it!"), (2, "whatisit"), (3, None), (1, "what is it")])
    items = spark.createDataFrame([(1, "What is it?"), (2, "it"), (3, "is what")], "item_id int, text string")
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in decontamination.benchmark_leaks(docs, items).collect()) == [(1, 1, 0), (1, 2, 2)]
    assert decontamination.without_leaks(docs, items).count() == 4


def test_a_notice_of_one_word_is_found(spark):
    notices = spark.createDataFrame([(0, "WTFPL", "WTFPL", True), (1, "MIT", "MIT", False)], "known_id int, license string, text string, exact boolean")
    found = licenses.scan_licenses(documents(spark, [(1, "WTFPL"), (2, "(mit)"), (3, "permit")]), notices)
    assert {(r.doc_id, r.license, r.containment) for r in found.collect()} == {(1, "WTFPL", 1.0), (2, "MIT", 1.0)}
    assert licenses.scan_licenses(documents(spark, []), notices).count() == 0
