"""Mirroring what feeds publish; all answers are made up for the tests."""

from __future__ import annotations

import json
import random
from statistics import median

from prepflow.plans import snapshots
from tests.test_feed_checks import BODIES, body, day


def answer(**cook_times: str) -> str:
    return "\n".join(json.dumps({"url": u, "cookTime": t}) for u, t in cook_times.items())


def table(spark, path) -> dict:
    return {(r.source_id, r.url): (r.cookTime, r.difficulty) for r in snapshots.read_snapshot(spark, path).collect()}


def test_recipes_are_added_changed_and_removed(spark, scratch):
    path = f"{scratch}/table"
    first = [(1, 10, day(0), 200, answer(a="PT5M", b="PT5M")), (2, 20, day(0), 200, answer(a="PT5M")), (3, 30, day(0), 200, answer(x="PT5M"))]
    snapshots.sync_snapshot(spark, spark.createDataFrame(first, BODIES), path)
    assert set(table(spark, path)) == {(1, "a"), (1, "b"), (2, "a"), (3, "x")}
    second = [
        (1, 11, day(1), 200, answer(b="PT2H", c="soon") + '\n{"url":"c","cookTime":"PT40M","prepTime":"PT1M"}\n{"name":"no url"}\n'),
        (2, 21, day(1), 503, None),
        (3, 31, day(1), 200, None),
    ]
    bodies = spark.createDataFrame(second, BODIES)
    for _ in range(2):
        snapshots.sync_snapshot(spark, bodies, path)
        assert table(spark, path) == {(1, "b"): (120, "unknown"), (1, "c"): (40, "medium"), (2, "a"): (5, "unknown")}
    assert spark.read.parquet(f"{path}/data").select("version").distinct().count() == 2
    snapshots.sync_snapshot(spark, spark.createDataFrame(first, BODIES), path)
    assert set(table(spark, path)) == {(1, "a"), (1, "b"), (2, "a"), (3, "x")}


def test_broken_answers_are_passed_over(spark):
    picks = random.Random(5)
    feeds = {f: [picks.choice([0, 2, 3, 5, 6, 12]) for _ in range(picks.choice([3, 11, 14, 25]))] for f in range(40)}
    feeds[40] = [40] * 10 + [20] * 6 + [10] * 3  # a long row of broken answers
    want = {}
    for f, counts in feeds.items():
        for k, n in enumerate(counts):
            usual = median(counts[k - 10 : k]) if k >= 10 else 0
            if not usual or n > usual / 2:
                want[f] = 100 * f + k
    rows = [(f, 100 * f + k, day(k), 200, body(n)) for f, counts in feeds.items() for k, n in enumerate(counts)]
    found = {r.source_id: r.body_id for r in snapshots.newest_sound_bodies(snapshots.count_records(spark.createDataFrame(rows, BODIES))).collect()}
    assert found == want and sum(want[f] % 100 < len(c) - 1 for f, c in feeds.items()) > 3


def test_no_answers_make_an_empty_table(spark, scratch):
    snapshots.sync_snapshot(spark, spark.createDataFrame([], BODIES), f"{scratch}/table")
    assert table(spark, f"{scratch}/table") == {}
