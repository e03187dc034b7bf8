"""Compaction, takedown and repair of stored data; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from prepflow.plans import etl, takedown
from prepflow.plans.tables import HISTORY_SCHEMA
from prepflow.sinks import compaction

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]


def _rows(spark, *rows):
    """Recipes of url, difficulty and run date."""
    return spark.createDataFrame([(None, None, u, None, 1, None, None, 0, None, d, day) for u, d, day in rows], HISTORY_SCHEMA)


def _seen(df):
    return sorted((r.url, r.difficulty, r.date_of_execution) for r in df.collect())


def _versions(path):
    return len(glob.glob(f"{path}/data/version=*"))


def test_compaction_leaves_rows_alone_and_files_few(spark, scratch):
    odd = "ha%rd + b=c"  # a partition value with characters that paths escape
    rows = [(f"u{k % 7}", d, DAYS[k % 3]) for k in range(30) for d in ("easy", odd)]
    for k in range(0, len(rows), 10):
        etl.load(_rows(spark, *rows[k : k + 10]).coalesce(2), scratch)
    read = lambda: compaction.read_compacted(spark, scratch, HISTORY_SCHEMA)
    assert _seen(read()) == sorted(rows)
    files = compaction.live_files(spark, scratch).count()
    assert compaction.compact_files(spark, scratch, HISTORY_SCHEMA, ["difficulty"]) == files
    assert _seen(read()) == sorted(rows)
    assert compaction.live_files(spark, scratch).count() == 2
    assert compaction.compact_files(spark, scratch, HISTORY_SCHEMA, ["difficulty"]) == 0
    # Later runs append as before, and readers that don't know of the compaction see each row once too.
    etl.load(_rows(spark, ("new", "easy", DAYS[0])), scratch)
    more = sorted([*rows, ("new", "easy", DAYS[0])])
    assert _seen(read()) == _seen(etl.read_output(spark, scratch)) == more
    assert compaction.compact_files(spark, scratch, HISTORY_SCHEMA, ["difficulty"]) == 2
    assert _seen(read()) == more and compaction.live_files(spark, scratch).count() == 2


def test_files_get_the_size_aimed_for(spark, scratch):
    rows = [(f"u{k}", "easy", DAYS[0]) for k in range(40)]
    for k in range(0, 40, 5):
        etl.load(_rows(spark, *rows[k : k + 5]).coalesce(1), scratch)
    size = sum(r.length for r in compaction.live_files(spark, scratch).collect())
    compaction.compact_files(spark, scratch, HISTORY_SCHEMA, ["difficulty"], file_bytes=size // 2 + 100)
    assert compaction.live_files(spark, scratch).count() == 2
    assert _seen(compaction.read_compacted(spark, scratch, HISTORY_SCHEMA)) == sorted(rows)


def test_compaction_that_stops_midway_changes_nothing(spark, scratch, monkeypatch):
    rows = [(f"u{k}", "easy", DAYS[k]) for k in range(3)]
    for row in rows:
        etl.load(_rows(spark, row), scratch)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(compaction, "_publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            compaction.compact_files(spark, scratch, HISTORY_SCHEMA, ["difficulty"])
    assert _seen(compaction.read_compacted(spark, scratch, HISTORY_SCHEMA)) == rows
    assert compaction.compact_files(spark, scratch, HISTORY_SCHEMA, ["difficulty"]) == 3
    assert _seen(compaction.read_compacted(spark, scratch, HISTORY_SCHEMA)) == rows


def test_replaced_versions_are_not_read(spark, scratch):
    etl.replace_runs(_rows(spark, ("old", "easy", DAYS[0])), scratch)
    old = glob.glob(f"{scratch}/data/**/*.parquet", recursive=True)
    etl.replace_runs(_rows(spark, ("new", "easy", DAYS[0])), scratch)
    for file in old:  # deliberately damaged: reading any of them would fail
        os.chmod(file, 0o644)
        with open(file, "wb") as broken:
            broken.write(b"no parquet")
    assert _seen(etl.read_runs(spark, scratch)) == [("new", "easy", DAYS[0])]


def test_takedown_of_a_feed(spark, scratch):
    line = lambda feed, fetch, url: (feed, fetch, 1, dt.datetime(2024, 1, fetch), f'{{"url":"{url}"}}')
    lines = [line(1, 1, "mine"), line(1, 2, "shared"), line(2, 3, "shared"), line(2, 4, "kept"), (1, 5, 1, dt.datetime(2024, 1, 5), "no json")]
    rows = [("mine", "easy", DAYS[0]), ("shared", "easy", DAYS[0]), (None, "easy", DAYS[0]), ("mine", "hard", DAYS[1]), ("kept", "hard", DAYS[2]), ("kept", "hard", DAYS[2])]
    history, archive = f"{scratch}/history", f"{scratch}/archive"
    etl.replace_runs(_rows(spark, *rows), history)
    takedown.store_line_archive(spark.createDataFrame(lines, takedown.FEED_LINES_SCHEMA), archive)
    feeds = lambda *ids: spark.createDataFrame([(i,) for i in ids], "source_id bigint")

    takedown.take_down_feeds(spark, feeds(), history, archive)
    assert (_versions(history), _versions(archive)) == (1, 1)
    for _ in range(2):  # the second time there is nothing left to do
        takedown.take_down_feeds(spark, feeds(1), history, archive)
        found = sorted((r.url or "", r.difficulty, r.date_of_execution) for r in etl.read_runs(spark, history).collect())
        assert found == [("", "easy", DAYS[0]), ("kept", "hard", DAYS[2]), ("kept", "hard", DAYS[2]), ("shared", "easy", DAYS[0])]
        assert sorted((r.source_id, r.fetch_id) for r in takedown.read_line_archive(spark, archive).collect()) == [(2, 3), (2, 4)]
        assert (_versions(history), _versions(archive)) == (2, 2)
