"""The recipe ETL: extract, transform and load, as stages or as one job.

* extract: JSON Lines files and URLs (declared schema, no inference pass)
  become raw records, registered as a session SQL view.
* transform: durations to minutes, difficulty and run date; projections only.
* load: append to Parquet partitioned by difficulty (or any list of columns),
  or to an external catalog table.

Errors are raised to the caller; the session is left running.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepflow.functions.json_lines import RECIPE_SCHEMA
from prepflow.operators.feed_lines import LINE_KEY, feed_records, quarantine_lines
from prepflow.operators.transforms import filter_keyword, transform_recipes
from prepflow.plans import reference_sql as _R
from prepflow.plans.tables import HISTORY_SCHEMA, OUTPUT_COLUMNS, feed_lines, with_minutes
from prepflow.session import resolve_run_date, work_path
from prepflow.sinks.catalog import add_table_columns, append_table, ensure_external_table
from prepflow.sinks.parquet import append_parquet, read_partitioned
from prepflow.sinks.versions import read_units, replace_units
from prepflow.sources.urls import read_json_urls, read_sources

DEFAULT_VIEW = "recipes"
DEFAULT_PARTITIONS = ("difficulty",)


def register_view(df: DataFrame, name: str = DEFAULT_VIEW) -> DataFrame:
    """Name ``df`` for SQL in this session; registering again replaces the view."""
    df.createOrReplaceTempView(name)
    return df


def extract(
    spark: SparkSession,
    path: str | list[str],
    view_name: str = DEFAULT_VIEW,
    output: str | None = None,
    schema: T.StructType = RECIPE_SCHEMA,
    **fetching,
) -> DataFrame:
    """Raw records of JSON Lines files and URLs, registered as ``view_name``.

    ``fetching`` holds options of :func:`read_sources` for URLs: ``raw_path``, ``fetched_schemes``, ``timeout``.

    With ``output`` the records are also stored there as Parquet, so the
    transform can run as a separate job; the view and result then read the
    stored copy, so the files are parsed once.
    """
    records = read_sources(spark, path, schema, **fetching)
    if output is not None:
        records.hint("rebalance").write.mode("errorifexists").parquet(output)
        records = spark.read.schema(schema).parquet(output)
    return register_view(records, view_name)


def transform(
    df: DataFrame,
    run_date: _dt.date | str | None = None,
    on_invalid: str = "error",
    keyword: str | None = None,
) -> DataFrame:
    """Optional keyword filter, then minutes, difficulty and the run date."""
    if keyword is not None:
        df = filter_keyword(df, keyword)
    return transform_recipes(df, run_date=run_date, on_invalid=on_invalid)


def load(df: DataFrame, path: str, partition_by: Sequence[str] | str | None = DEFAULT_PARTITIONS) -> None:
    """Append to Parquet under ``path``, partitioned by the given columns; earlier rows stay."""
    append_parquet(df, path, partition_by)


def run_pipeline(
    spark: SparkSession,
    source: str | list[str],
    target: str,
    run_date: _dt.date | str | None = None,
    on_invalid: str = "error",
    view_name: str = DEFAULT_VIEW,
    partition_by: Sequence[str] | str | None = DEFAULT_PARTITIONS,
    keyword: str | None = None,
    **fetching,
) -> None:
    """Extract, transform and load in one lazy plan and one write; URLs are fetched before it."""
    run_date = resolve_run_date(spark, run_date)
    raw = extract(spark, source, view_name, **fetching)
    load(transform(raw, run_date, on_invalid, keyword), target, partition_by)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """A loaded folder read back with the output schema."""
    return read_partitioned(spark, path, HISTORY_SCHEMA)


def replace_runs(rows: DataFrame, path: str, dates: DataFrame | None = None) -> None:
    """Store output rows in place of earlier ones of the same run dates (see :func:`replace_units`)."""
    replace_units(rows.select(*OUTPUT_COLUMNS), path, "date_of_execution", ["difficulty"], dates)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of every run date stored by :func:`replace_runs`."""
    return read_units(spark, path, HISTORY_SCHEMA, "date_of_execution")


def rewrite_runs(rows: DataFrame, path: str, affected: Column, change: Callable[[DataFrame], DataFrame]) -> None:
    """Store ``change`` of the runs in ``rows`` that hold an ``affected`` row, in place of these runs; others are not touched.

    Every run date is stored anew as a whole, so the dates are few.
    """
    dates = rows.where(affected).select("date_of_execution").distinct().collect()
    if dates:
        day = F.col("date_of_execution")
        hit = day.isin([d[0] for d in dates if d[0]]) | (day.isNull() if (None,) in dates else F.lit(False))
        replace_runs(change(rows.where(hit)), path, rows.sparkSession.createDataFrame(dates, "date_of_execution date"))


def stage_row_counts(
    spark: SparkSession,
    source: str | list[str],
    target: str,
    keyword: str = "tofu",
    run_date: _dt.date | str | None = None,
    on_invalid: str = "null",
) -> DataFrame:
    """Run extract, keyword filter and transform with one write, counting rows at each stage.

    The counts are observed metrics of the write itself, so they describe
    exactly the rows of this run and cost no extra scan.
    """
    run_date = resolve_run_date(spark, run_date)
    seen = {name: Observation(name) for name in ("extract", "filtered", "transformed")}
    raw = extract(spark, source).observe(seen["extract"], F.count(F.lit(1)).alias("n"))
    kept = filter_keyword(raw, keyword).observe(seen["filtered"], F.count(F.lit(1)).alias("n"))
    out = transform_recipes(kept, run_date=run_date, on_invalid=on_invalid)
    load(out.observe(seen["transformed"], F.count(F.lit(1)).alias("n")), target)
    rows = [(name, int(obs.get.get("n", 0))) for name, obs in seen.items()]
    return spark.createDataFrame(rows, "stage string, row_count bigint")


def archive_replay(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    quarantine: str,
    run_date: _dt.date | str | None = None,
    on_invalid: str = "null",
    partition_by: Sequence[str] | str | None = DEFAULT_PARTITIONS,
) -> None:
    """Rebuild a load from archived lines without refetching.

    Distinct record lines are parsed, transformed and appended to ``target``;
    malformed lines go to the ``quarantine`` table with their origin.
    """
    run_date = resolve_run_date(spark, run_date)
    records = feed_records(lines)
    out = with_minutes(records, on_invalid=on_invalid).drop("total", "fetched_at")
    out = out.withColumn("date_of_execution", F.lit(run_date))
    append_parquet(out, target, partition_by)
    bad = quarantine_lines(lines).dropDuplicates(list(LINE_KEY))
    bad.write.mode("append").parquet(quarantine)


REPLAY_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        *HISTORY_SCHEMA.fields,
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def archive_replay_etl(spark: SparkSession, data_dir: str, run_date: str = "2025-01-15") -> DataFrame:
    """Replay the stored feed archive into a new target and read it back."""
    base = work_path(spark, "archive-replay")
    archive_replay(spark, feed_lines(spark, data_dir), f"{base}/target", f"{base}/quarantine", run_date)
    return read_partitioned(spark, f"{base}/target", REPLAY_SCHEMA)


def json_scan_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return the quarantine table of malformed lines."""
    base = work_path(spark, "quarantine")
    archive_replay(spark, feed_lines(spark, data_dir), f"{base}/target", f"{base}/quarantine", "2025-01-15")
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{base}/quarantine")


def utc_date(ts: F.Column) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400000000)).cast("int"))


def backfill_by_fetch_date(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    dates: Sequence[_dt.date] | None = None,
    on_invalid: str = "null",
) -> None:
    """Load each record as the run of its fetch date (UTC), one run per date.

    The target is partitioned by run date, then difficulty, and every fetch date
    replaces all of its own rows and no others, so a batch of many dates is
    the same as one run per date, and re-running any dates is idempotent.
    ``dates`` restricts the batch to some fetch dates.
    """
    if dates is not None:
        lines = lines.where(utc_date(F.col("fetched_at")).isin(list(dates)))
    out = with_minutes(feed_records(lines), on_invalid=on_invalid)
    out = out.withColumn("date_of_execution", utc_date(F.col("fetched_at")))
    replace_runs(out, target, lines.select(utc_date(F.col("fetched_at")).alias("date_of_execution")))


def backfill_runs_by_fetch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every fetch date into a new target, re-run the earliest date, read back."""
    target = work_path(spark, "backfill")
    lines = feed_lines(spark, data_dir)
    backfill_by_fetch_date(spark, lines, target)
    first = lines.select(F.min(utc_date(F.col("fetched_at")))).first()[0]
    if first is not None:
        backfill_by_fetch_date(spark, lines, target, dates=[first])
    return read_runs(spark, target)


def load_run(
    df: DataFrame,
    target: str,
    run_date: _dt.date | str,
) -> None:
    """Commit one run's rows atomically, replacing any earlier attempt of the same run date.

    A restarted run replaces all rows of its own date, even if it has none for some difficulty
    or none at all, and leaves other runs untouched.  Readers (:func:`read_runs`)
    never see the rows of a run that stops midway.
    """
    date = resolve_run_date(df.sparkSession, run_date)
    stamped = df.withColumn("date_of_execution", F.lit(date))
    replace_runs(stamped, target, df.sparkSession.range(1).select(F.lit(date).alias("date_of_execution")))


def replay_output(spark: SparkSession, lines: DataFrame, on_invalid: str = "null", repeats: bool = False) -> DataFrame:
    """Transformed rows of the distinct archive records, with their origin columns, without run date.

    ``repeats`` keeps the copies of repeated lines (see :func:`feed_records`).
    """
    records = feed_records(lines, repeats=repeats)
    return with_minutes(records, on_invalid=on_invalid).drop("total")


def run_to_catalog_table(
    spark: SparkSession,
    source: str | list[str],
    database: str,
    table: str,
    location: str,
    run_date: _dt.date | str | None = None,
    on_invalid: str = "error",
    partition_by: Sequence[str] = DEFAULT_PARTITIONS,
    database_location: str | None = None,
    view_name: str = DEFAULT_VIEW,
    keyword: str | None = None,
    **fetching,
) -> str:
    """The pipeline into an external catalog table, created (with its database) when absent."""
    run_date = resolve_run_date(spark, run_date)
    out = transform(extract(spark, source, view_name, **fetching), run_date, on_invalid, keyword)
    return load_table(out, database, table, location, partition_by, database_location)


def load_table(
    df: DataFrame,
    database: str,
    table: str,
    location: str,
    partition_by: Sequence[str] = DEFAULT_PARTITIONS,
    database_location: str | None = None,
) -> str:
    """Append to an external catalog table, created (with its database) when absent; returns its quoted name."""
    name = ensure_external_table(df.sparkSession, database, table, df.schema, location, partition_by, database_location)
    append_table(df, database, table)
    return name


def load_with_new_fields(df: DataFrame, database: str, table: str) -> None:
    """Append to an existing catalog table, first adding the columns that it lacks; its earlier rows are NULL there."""
    add_table_columns(df.sparkSession, database, table, df.schema)
    append_table(df, database, table)


def run_from_urls(
    spark: SparkSession,
    urls: DataFrame,
    target: str,
    archive: str,
    work_dir: str,
    run_date: _dt.date | str | None = None,
    on_invalid: str = "error",
    url_col: str = "url",
    timeout: float = 30.0,
) -> None:
    """Fetch feeds by URL, archive each raw body per source, parse, transform and append.

    ``urls`` holds ``url_col``, ``source_id`` and optionally ``fetch_id``.  Each URL is fetched once
    per run into ``work_dir``; the archive and the load both read that copy.  Sources that share a
    URL each get their copy in the archive, and its records are loaded once.
    """
    from prepflow.sinks.archive import archive_lines
    from prepflow.sources.urls import fetch_to_table, parse_fetched

    run_date = resolve_run_date(spark, run_date)
    fetched = fetch_to_table(urls, work_dir, url_col=url_col, timeout=timeout)
    origin = ["source_id"] + (["fetch_id"] if "fetch_id" in urls.columns else [])
    by_url = urls.select(F.col(url_col).alias("feed_url"), *origin).distinct()
    with_origin = fetched.join(by_url, "feed_url")
    if "fetch_id" not in origin:
        with_origin = with_origin.withColumn("fetch_id", F.lit(None).cast("bigint"))
    archive_lines(with_origin, archive, urls.select("source_id"))
    records = parse_fetched(fetched).drop("feed_url", "line_no")
    load(transform(records, run_date, on_invalid), target)


def read_urls(
    spark: SparkSession,
    urls: DataFrame,
    work_dir: str,
    url_col: str = "url",
    timeout: float = 30.0,
) -> DataFrame:
    """Records of JSON Lines URLs with ``feed_url`` and ``line_no`` (fetched once)."""
    return read_json_urls(spark, urls, work_dir, url_col=url_col, timeout=timeout)


# Reference SQL (DuckDB) stating the results of the archive jobs above.

ARCHIVE_REPLAY_ETL_REFERENCE_SQL = f"""WITH {_R.RECIPES}
SELECT source_id, fetch_id, line_no, {_R.OUTPUT_SELECT} FROM recipes"""
JSON_SCAN_QUARANTINE_REFERENCE_SQL = f"""WITH {_R.CLASSIFIED_LINES}
SELECT source_id, fetch_id, line_no, value, k AS reason FROM classified WHERE k IN ('not_json', 'not_object')"""
BACKFILL_RUNS_BY_FETCH_DATE_REFERENCE_SQL = f"""WITH {_R.RECIPES}
SELECT name, ingredients, url, image, "cookTime", "recipeYield", "datePublished", "prepTime", description,
       difficulty, CAST(timezone('UTC', fetched_at) AS DATE) AS date_of_execution
FROM recipes"""
