"""Exact copies, on rows made up for the tests."""

from __future__ import annotations

import os

import numpy as np

from prepflow.llm import exact_dedup
from tests.reference import compare

DOCS = "doc_id bigint, text string, found string, key int, copies int"


def test_copies_are_found_and_the_last_stays(spark):
    texts = [(4, "a"), (9, "a"), (2, "a"), (1, None), (3, ""), (5, "A"), (6, "a "), (7, "x" * 300_000), (8, "x" * 300_000), (None, "a"), (None, "b"), (None, "b"), (10, "é"), (11, "é")]
    rows = spark.createDataFrame([(i, t, "f", 1, 2) for i, t in texts], DOCS).repartition(3)
    found = exact_dedup.exact_copies(rows).collect()
    by_id = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found if r.doc_id is not None}
    assert sorted((r.group_size, r.keep_id, r.kept) for r in found if r.doc_id is None) == [(2, None, True), (2, None, True), (4, 9, False)]
    assert by_id == {4: (9, 4, False), 9: (9, 4, True), 2: (9, 4, False), 1: (3, 2, False), 3: (3, 2, True), 5: (5, 1, True), 6: (6, 1, True), 7: (8, 2, False), 8: (8, 2, True), 10: (10, 1, True), 11: (11, 1, True)}
    kept = exact_dedup.without_exact_copies(rows)
    assert kept.columns == rows.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 3, 5, 6, 8, 9, 10, 11]
    assert exact_dedup.exact_copies(rows.limit(0)).count() == 0


def test_texts_that_share_a_fingerprint_stay_apart(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a", "", 0, 0), (2, "b", "", 0, 0), (3, "a", "", 0, 0), (4, "c", "", 0, 0)], DOCS)
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *c: exact_dedup.F.lit(7).cast("bigint"))
    assert sorted((r.doc_id, r.keep_id) for r in exact_dedup.exact_copies(rows).collect()) == [(1, 3), (2, 2), (3, 3), (4, 4)]


def test_rare_and_hot_keys_are_looked_up_alike(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HOT_SHARE", 0.1)  # copies of one text are hot, those of the others are not
    texts = ["hot"] * 40 + [f"t{k % 60}" for k in range(100)]
    rows = spark.createDataFrame([(k, t, "", 0, 0) for k, t in enumerate(texts)], DOCS)
    last = {t: k for k, t in enumerate(texts)}
    assert {(r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.exact_copies(rows).collect()} == {(k, last[t], texts.count(t)) for k, t in enumerate(texts)}


def test_filters_give_back_what_they_hold():
    for part_bits, count in ((0, 1), (0, 1000), (5, 1), (5, 3000)):
        prints = np.unique(np.random.default_rng(count).integers(0, 2**64, count, np.uint64) >> np.uint64(part_bits))
        prints |= np.uint64(3 << (64 - part_bits) if part_bits else 0)
        counts = np.arange(1, len(prints) + 1)
        back = exact_dedup._entries(3 if part_bits else 0, part_bits, *exact_dedup._filter(prints, counts, part_bits))
        assert (back[0] == prints).all() and (back[1] == counts).all()


def test_repeats_across_many_filters(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FILTER_SIZE", 64)  # several filters a partition, and 16 parts
    keys = [k % 700 * 2**54 - 2**62 for k in range(1000)]
    found = exact_dedup.repeated_fingerprints(spark.createDataFrame([(k,) for k in keys], "key bigint").repartition(3))
    assert {(r.key, r.copies) for r in found.collect()} == {(k, 2) for k in keys[:300]}


def test_matches_reference_sql(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.001")
    ok, message = compare(exact_dedup.exact_document_copies(spark, sf_dir), sf_dir, exact_dedup.EXACT_COPIES_SQL)
    assert ok, message
