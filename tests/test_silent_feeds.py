"""Alerts on silent feeds, on fetches made up for the tests."""

from __future__ import annotations

import datetime as dt

from prepflow.streaming import silent_feeds


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_each_silent_feed_is_alerted_once(spark, scratch):
    sources = spark.createDataFrame(
        [(1, day(0), True), (2, day(0), True), (3, day(0), True), (4, day(0), False), (5, day(9), True)], "source_id bigint, added_at timestamp, active boolean"
    )
    batches = [
        [(1, day(1), 200), (2, day(2), 304), (4, day(1), 200)],
        [(2, day(15), 200), (1, day(14), 500)],  # feed 3 was never fetched
        [(2, day(16), 200)],  # feed 1 becomes silent without a fetch
        [(2, day(17), 200), (1, day(2), 200)],  # a late answer moves its alert
        [(1, day(12), 200)],  # and another one closes it
    ]
    wanted = [
        set(),
        {(3, day(0), False)},
        {(3, day(0), False), (1, day(1), True)},
        {(3, day(0), False), (1, day(2), True)},
        {(3, day(0), False)},
    ]
    out, source = f"{scratch}/alerts", f"{scratch}/in"
    assert silent_feeds.read_open_alerts(spark, out).count() == 0
    for k, (fetches, alerts) in enumerate(zip(batches, wanted)):
        spark.createDataFrame(fetches, silent_feeds.FETCHES_SCHEMA).coalesce(1).write.parquet(f"{source}/{k}")
        # Every batch is a restart from the stored progress.
        silent_feeds.start_silent_feed_alerts(spark, f"{source}/*/*.parquet", sources, out, f"{scratch}/progress").awaitTermination()
        assert {tuple(r) for r in silent_feeds.read_open_alerts(spark, out).collect()} == alerts, k
    changes = sorted((r.batch_id, r.source_id, r.change) for r in silent_feeds.read_alert_changes(spark, out).collect())
    assert changes == [(1, 3, "raised"), (2, 1, "raised"), (3, 1, "moved"), (4, 1, "closed")]


def test_a_batch_that_runs_again_changes_nothing(spark):
    sources = spark.createDataFrame([(1, day(0), True)], "source_id bigint, added_at timestamp, active boolean")
    fetches = spark.createDataFrame([(2, day(30), 200), (None, None, 200)], silent_feeds.FETCHES_SCHEMA)
    none = spark.createDataFrame([], silent_feeds._STATE)
    first, again = (silent_feeds.feed_states(fetches, none, sources, 336).collect() for _ in range(2))
    assert sorted(first, key=str) == sorted(again, key=str)
    assert [(r.source_id, r.change) for r in first if r.open] == [(1, "raised")]
