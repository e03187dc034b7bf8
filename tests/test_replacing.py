"""Writes that replace whole units, merges, and repeats in streams."""

from __future__ import annotations

import datetime as dt

from prepflow.operators.feed_lines import quarantine_lines
from prepflow.plans import current, etl, history_reports, versions
from prepflow.plans.tables import HISTORY_SCHEMA
from prepflow.sinks.catalog import append_table, ensure_external_table
from prepflow.streaming import feed_stream, start_dedup, start_ingest
from prepflow.streaming.feed_stream import date_spans, read_ingested

OLD, NEW = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _rows(spark, *rows):
    """Made-up recipes: url, minutes, difficulty, run date."""
    return spark.createDataFrame([(None, None, u, None, m, None, None, 0, None, d, day) for u, m, d, day in rows], HISTORY_SCHEMA)


def _seen(df):
    return sorted((r.url, r.cookTime, r.difficulty, r.date_of_execution) for r in df.collect())


def test_rerun_replaces_its_whole_date(spark, scratch):
    etl.replace_runs(_rows(spark, ("a", 1, "easy", OLD), ("a", 1, "easy", OLD)), scratch)
    etl.load_run(_rows(spark, ("b", 90, "hard", None), ("c", 5, "easy", None)), scratch, NEW)
    etl.load_run(_rows(spark, ("c", 5, "easy", None)), scratch, NEW)
    kept = [("a", 1, "easy", OLD)] * 2
    assert _seen(etl.read_runs(spark, scratch)) == [*kept, ("c", 5, "easy", NEW)]
    etl.load_run(_rows(spark), scratch, NEW)
    assert _seen(etl.read_runs(spark, scratch)) == kept
    history_reports.remove_repeated_rows(spark, scratch)
    assert _seen(etl.read_runs(spark, scratch)) == kept[:1]


def test_unpublished_rows_stay_invisible(spark, scratch):
    etl.replace_runs(_rows(spark, ("a", 1, "easy", OLD)), scratch)
    _rows(spark, ("x", 1, "easy", OLD)).write.partitionBy("date_of_execution", "difficulty").parquet(f"{scratch}/data/version=stopped")
    assert _seen(etl.read_runs(spark, scratch)) == [("a", 1, "easy", OLD)]


def test_repair_takes_only_agreed_minutes(spark, scratch):
    late = dt.date(2024, 3, 1)
    stored = [("a", 10, "easy", OLD), ("b", 10, "easy", OLD), ("c", 10, "easy", OLD), ("a", 10, "easy", late), (None, 10, "easy", OLD)]
    etl.replace_runs(_rows(spark, *stored), scratch)
    read = [(OLD, "a", "P1DT10M", "PT"), (OLD, "a", "PT1450M", ""), (OLD, "b", "PT1M", "PT"), (OLD, "b", "PT2M", "PT"), (OLD, "c", "oops", "PT"), (late, "a", "P1D", "PT")]
    inputs = spark.createDataFrame(read, "run_date date, url string, cookTime string, prepTime string")
    for _ in range(2):
        history_reports.repair_dropped_days(spark, scratch, inputs)
        found = {(r.url, r.date_of_execution): (r.cookTime, r.difficulty) for r in etl.read_runs(spark, scratch).collect()}
        assert found == {(u, day): (1450, "hard") if (u, day) == ("a", OLD) else (m, d) for u, m, d, day in stored}


def test_merge_writes_only_changed_rows(spark, scratch):
    current.create_current(_rows(spark, ("a", 1, "easy", OLD), ("b", 2, "easy", OLD)), scratch)
    updates = _rows(spark, ("b", 2, "easy", OLD), ("a", 3, "easy", NEW), ("c", 4, "easy", NEW))
    for _ in range(2):
        current.merge_current(spark, scratch, updates)
        assert _seen(current.read_current(spark, scratch)) == [("a", 3, "easy", NEW), ("b", 2, "easy", OLD), ("c", 4, "easy", NEW)]
        assert spark.read.parquet(f"{scratch}/data").count() == 4


def test_stream_drops_repeats_of_any_earlier_batch(spark, scratch):
    line = lambda n, day: (1, 1, n, dt.datetime(2024, 1, day), f"line {n}")
    schema = "source_id bigint, fetch_id bigint, line_no int, fetched_at timestamp, value string"
    for i, batch in enumerate([[line(1, 1), line(1, 1)], [line(2, 28)], [line(3, 2), line(1, 1)], [line(2, 28)]]):
        spark.createDataFrame(batch, schema).write.parquet(f"{scratch}/in/{i}")
        start_dedup(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/out", f"{scratch}/progress").awaitTermination()
        seen = sorted(r.line_no for r in spark.read.parquet(f"{scratch}/out").collect())
        assert seen == [[1], [1, 2], [1, 2, 3], [1, 2, 3]][i]


def test_stream_classifies_each_new_line_once(spark, scratch, monkeypatch):
    # Made-up lines, several of them malformed on purpose.
    values = ['{"name":"a","cookTime":"PT5M","prepTime":"PT5M"}', "", None, '[{"name":"b"}]', '{"name":"c', '\ufeff{"name":null}\r', '{"name":"a"} x']
    lines = [(1, 1, n, dt.datetime(2024, 1, 1), value) for n, value in enumerate(values)]
    schema = "source_id bigint, fetch_id bigint, line_no int, fetched_at timestamp, value string"
    plans = []

    def watched(stored):
        # The plan over the stored lines, without the one that made them.
        bad = quarantine_lines(stored)
        plans.append(bad._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0])
        return bad

    monkeypatch.setattr(feed_stream, "quarantine_lines", watched)
    for i, batch in enumerate([lines[:5], [*lines[2:], lines[0]]]):
        spark.createDataFrame(batch, schema).write.parquet(f"{scratch}/in/{i}")
        paths = [f"{scratch}/{x}" for x in ("out", "bad", "progress")]
        start_ingest(spark, f"{scratch}/in/*/*.parquet", *paths, run_date="2025-01-15").awaitTermination()
    assert len(plans) == 2 and not any("parseJson" in plan for plan in plans)
    assert sorted((r.line_no, r.name, r.difficulty) for r in read_ingested(spark, f"{scratch}/out").collect()) == [(0, "a", "easy"), (5, None, "unknown")]
    bad = sorted((r.line_no, r.value, r.reason) for r in spark.read.parquet(f"{scratch}/bad").collect())
    assert bad == [(n, values[n], reason) for n, reason in ((2, "not_json"), (3, "not_object"), (4, "not_json"), (6, "not_json"))]


def test_table_with_odd_nested_names(spark, scratch):
    rows = spark.sql("SELECT named_struct('a b', array(named_struct('c-d', 1))) AS s, 'easy' AS difficulty")
    spark.sql("DROP TABLE IF EXISTS nesteddb.t")
    ensure_external_table(spark, "nesteddb", "t", rows.schema, f"{scratch}/t")
    append_table(rows, "nesteddb", "t")
    assert spark.table("nesteddb.t").select("s.`a b`").first()[0][0]["c-d"] == 1


def test_versions_open_close_and_return(spark, scratch):
    days = [dt.date(2024, 1, d) for d in range(1, 6)]
    runs = [("a", 1, "easy", days[0]), ("a", 1, "easy", days[1]), ("a", 2, "easy", days[2]), ("b", 9, "easy", days[0]), (None, 1, "easy", days[0])]
    versions.create_versions(_rows(spark, *runs), scratch)
    updates = _rows(spark, ("a", 1, "easy", None), ("b", 9, "easy", None), ("c", 3, "easy", None))
    expected = {("a", 1, days[0], days[2]), ("a", 2, days[2], days[3]), ("a", 1, days[3], None), ("b", 9, days[0], None), ("c", 3, days[3], None)}
    for _ in range(2):
        versions.merge_versions(spark, scratch, updates, days[3])
        rows = versions.read_versions(spark, scratch).collect()
        assert {(r.url, r.cookTime, r.valid_from, r.valid_to) for r in rows} == expected and len(rows) == len(expected)


def test_merged_versions_of_odd_updates(spark, scratch):
    versions.create_versions(_rows(spark, ("a", 1, "easy", OLD), ("b", None, None, OLD), ("c", 3, "easy", OLD)), scratch)
    # Made-up updates: a repeated row, one without a url, an unchanged one with NULLs, and a value that became NULL.
    updates = _rows(spark, ("a", 2, "easy", None), ("a", 2, "easy", None), (None, 5, "easy", None), ("b", None, None, None), ("c", None, "easy", None))
    for merged in (updates, updates, updates.where("false")):
        versions.merge_versions(spark, scratch, merged, NEW)
        rows = versions.read_versions(spark, scratch).collect()
        assert sorted((r.url, r.cookTime, r.valid_from, r.valid_to) for r in rows if r.cookTime) == [("a", 1, OLD, NEW), ("a", 2, NEW, None), ("c", 3, OLD, NEW)]
        assert sorted((r.url, r.valid_from, r.valid_to) for r in rows if not r.cookTime) == [("b", OLD, None), ("c", NEW, None)]


def test_newest_feed_versions_move_rows_once(spark):
    # Made-up lines, one of them delivered twice, one malformed and one missing.
    record = lambda url, name: f'{{"url":{url},"name":"{name}"}}'
    values = [record('"u"', "old"), record('"u"', "new"), record('"u"', "new"), record("null", "x"), record('"v"', "only"), '{"url":"v"', None]
    lines = [(1, 1 + min(n, 1), n - (n == 2), dt.datetime(2024, 1, 1 + min(n, 1)), value) for n, value in enumerate(values)]
    schema = "source_id bigint, fetch_id bigint, line_no int, fetched_at timestamp, value string"
    newest = current.newest_feed_versions(spark, spark.createDataFrame(lines, schema), "2025-01-15")
    assert newest._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.url, r.name) for r in newest.collect()) == [("u", "new"), ("v", "only")]


def test_stream_stores_keys_in_one_file_per_date(spark, scratch):
    lines = [(1, n, n, dt.datetime(2024, 1, 1 + n % 3), f"line {n}") for n in range(60)]
    schema = "source_id bigint, fetch_id bigint, line_no int, fetched_at timestamp, value string"
    spark.createDataFrame(lines, schema).write.parquet(f"{scratch}/in/0")
    start_dedup(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    # The few keys of all three dates fit into one file.
    assert len(spark.read.parquet(f"{scratch}/progress-keys").inputFiles()) == 1
    assert spark.read.parquet(f"{scratch}/out").count() == 60


def test_stream_over_many_dates_stores_few_files(spark, scratch):
    schema = "source_id bigint, fetch_id bigint, line_no int, fetched_at timestamp, value string"
    lines = [(1, n, 1, dt.datetime(2000, 1, 1) + dt.timedelta(days=9 * n), f"line {n}") for n in range(400)]
    for i, batch in enumerate([lines[:300], [*lines[::40], *lines[250:]]]):
        spark.createDataFrame(batch, schema).write.parquet(f"{scratch}/in/{i}")
        start_dedup(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/out", f"{scratch}/progress").awaitTermination()
        assert len(spark.read.parquet(f"{scratch}/progress-keys").inputFiles()) == i + 1
    assert sorted(r.fetch_id for r in spark.read.parquet(f"{scratch}/out").collect()) == list(range(400))


def test_date_spans_hold_every_date_and_part_at_the_widest_gaps():
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    dates = [day(n) for n in (40, 0, 1, 3, 90, 41)]
    assert date_spans(dates, 3) == [(day(0), day(3)), (day(40), day(41)), (day(90), day(90))]
    assert date_spans(dates, 1) == [(day(0), day(90))] and date_spans([]) == []


def test_loads_write_files_by_size_not_by_task(spark, scratch):
    many = _rows(spark, *[(f"u{k}", k, ("easy", "hard")[k % 2], OLD) for k in range(80)]).repartition(20)
    etl.load(many, f"{scratch}/files")
    assert len(spark.read.parquet(f"{scratch}/files").inputFiles()) == 2
    etl.load_table(many, "manydb", "t", f"{scratch}/table", database_location=f"{scratch}/db")
    assert len(spark.read.parquet(f"{scratch}/table").inputFiles()) == 2
    assert spark.table("manydb.t").count() == etl.read_output(spark, f"{scratch}/files").count() == 80
