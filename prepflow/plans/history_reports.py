"""Jobs and reports over the append-only load history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.functions.durations import difficulty, duration_minutes, total_minutes
from prepflow.operators.latest import latest_per_key
from prepflow.plans.etl import read_runs, replace_runs, rewrite_runs
from prepflow.plans.tables import HISTORY_SCHEMA, OUTPUT_COLUMNS, recipe_history
from prepflow.session import read_table, work_path
from prepflow.sinks.parquet import read_partitioned

# Tie-break order among rows of one url loaded on the same date.
VERSION_ORDER = (
    "cookTime",
    "prepTime",
    "description",
    "name",
    "ingredients",
    "image",
    "recipeYield",
    "datePublished",
    "difficulty",
)


def latest_history_rows(history: DataFrame) -> DataFrame:
    """The latest loaded version of each non-NULL url (see ``VERSION_ORDER`` for ties)."""
    return latest_per_key(history, key=["url"], order=["date_of_execution", *VERSION_ORDER]).select(*OUTPUT_COLUMNS)


def history_latest_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_history_rows(recipe_history(spark, data_dir))


def history_difficulty_by_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct recipes and minutes per run date and difficulty, as stored."""
    history = recipe_history(spark, data_dir)
    return history.groupBy("date_of_execution", "difficulty").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("url").alias("recipes"),
        F.sum(F.col("prepTime").cast("bigint") + F.col("cookTime").cast("bigint")).alias("total_minutes"),
    )


def remove_repeated_rows(spark: SparkSession, path: str) -> None:
    """Replace the history stored at ``path`` (by :func:`replace_runs`) by one copy of each of its rows."""
    replace_runs(read_runs(spark, path).distinct(), path)


def history_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay the history out by run date, remove its repeated rows in place and read it back."""
    path = work_path(spark, "history-distinct")
    replace_runs(recipe_history(spark, data_dir), path)
    remove_repeated_rows(spark, path)
    return read_runs(spark, path)


def repair_dropped_days(spark: SparkSession, path: str, inputs: DataFrame, cutoff: str = "2024-03-01") -> None:
    """Correct the minutes of runs before ``cutoff``, which left whole days out, in the history stored at ``path``.

    ``inputs`` holds the duration texts that the runs read: run_date, url, cookTime, prepTime.
    A row changes only if all texts of its date and url give one and the same pair of
    minutes.  Only runs with such a row are stored again, so a second repair
    writes nothing.
    """
    before = F.lit(cutoff).cast("date")
    minutes = inputs.where((F.col("run_date") < before) & F.col("url").isNotNull()).select(
        F.col("run_date").alias("date_of_execution"),
        "url",
        F.struct(*[duration_minutes(c, on_invalid="null").alias(c) for c in ("cookTime", "prepTime")]).alias("read"),
    )
    agreed = (
        minutes.groupBy("date_of_execution", "url")
        .agg(F.min("read").alias("read"), F.max("read").alias("most"))
        .where("read = most AND read.cookTime IS NOT NULL AND read.prepTime IS NOT NULL")
        .drop("most")
    )
    rows = read_runs(spark, path).where(F.col("date_of_execution") < before).join(agreed, ["date_of_execution", "url"], "left")
    repaired = {c: F.col("read")[c] for c in ("cookTime", "prepTime")}
    repaired["difficulty"] = difficulty(total_minutes(F.col("read.cookTime"), F.col("read.prepTime")))
    differs = F.col("read").isNotNull() & ~F.struct(*repaired).eqNullSafe(F.struct(*repaired.values()))
    corrected = {c: F.when(F.col("read").isNull(), F.col(c)).otherwise(value) for c, value in repaired.items()}
    rewrite_runs(rows, path, differs, lambda runs: runs.withColumns(corrected))


def history_duration_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay the history out by run date, repair its early runs in place and read it back."""
    path = work_path(spark, "history-repair")
    replace_runs(recipe_history(spark, data_dir), path)
    repair_dropped_days(spark, path, read_table(spark, data_dir, "run_inputs"))
    return read_runs(spark, path)


def latest_run_dates(history: DataFrame, n: int = 2) -> list[_dt.date]:
    """The ``n`` latest distinct run dates, newest first (a small aggregate)."""
    dates = history.select("date_of_execution").distinct().orderBy(F.col("date_of_execution").desc()).limit(n)
    return [r[0] for r in dates.collect()]


def run_diff(history: DataFrame, older: _dt.date, newer: _dt.date) -> DataFrame:
    """Per url loaded on either date: added, removed, changed or same.

    A url's version on a date is its set of distinct rows (date ignored).  Sets
    are compared by counting which side holds each distinct row.
    """
    cols = [c for c in OUTPUT_COLUMNS if c != "date_of_execution"]
    two = history.where(F.col("date_of_execution").isin(older, newer) & F.col("url").isNotNull())
    per_row = two.groupBy(*cols).agg(
        F.max((F.col("date_of_execution") == older).cast("int")).alias("a"),
        F.max((F.col("date_of_execution") == newer).cast("int")).alias("b"),
    )
    per_url = per_row.groupBy("url").agg(
        F.max("a").alias("a"), F.max("b").alias("b"), F.max((F.col("a") != F.col("b")).cast("int")).alias("d")
    )
    status = (
        F.when(F.col("a") == 0, "added")
        .when(F.col("b") == 0, "removed")
        .when(F.col("d") == 1, "changed")
        .otherwise("same")
    )
    return per_url.select("url", status.alias("status"))


def history_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    history = recipe_history(spark, data_dir)
    dates = latest_run_dates(history, 2)
    if len(dates) < 2:
        newer = dates[0] if dates else _dt.date(1970, 1, 1)
        return run_diff(history, _dt.date(1, 1, 1), newer)
    return run_diff(history, dates[1], dates[0])


def read_history_slice(
    spark: SparkSession,
    path: str,
    difficulty: str,
    start: _dt.date | str,
    end: _dt.date | str,
) -> DataFrame:
    """Rows of one difficulty and a date range from a history partitioned by those columns.

    The conditions are on partition columns only, so the scan reads just the
    matching folders (``PartitionFilters`` in the plan).
    """
    start = _dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = _dt.date.fromisoformat(end) if isinstance(end, str) else end
    history = read_partitioned(spark, path, HISTORY_SCHEMA)
    return history.where(
        (F.col("difficulty") == difficulty) & F.col("date_of_execution").between(F.lit(start), F.lit(end))
    )


# Reference SQL (DuckDB) stating the results of the history queries above.
_ORDER = ", ".join(f'"{c}" DESC NULLS LAST' for c in VERSION_ORDER)
HISTORY_DISTINCT_ROWS_REFERENCE_SQL = "SELECT DISTINCT * FROM recipe_history"
HISTORY_LATEST_PER_URL_REFERENCE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY date_of_execution DESC, {_ORDER}) AS rn
  FROM recipe_history WHERE url IS NOT NULL
) WHERE rn = 1"""
HISTORY_DIFFICULTY_BY_RUN_DATE_REFERENCE_SQL = """
SELECT date_of_execution, difficulty, count(*) AS row_count, count(DISTINCT url) AS recipes,
       CAST(sum(CAST("prepTime" AS BIGINT) + CAST("cookTime" AS BIGINT)) AS BIGINT) AS total_minutes
FROM recipe_history GROUP BY 1, 2"""
HISTORY_RUN_DIFF_REFERENCE_SQL = """
WITH d AS (SELECT DISTINCT date_of_execution AS d FROM recipe_history ORDER BY d DESC LIMIT 2),
b AS (SELECT max(d) AS d FROM d), a AS (SELECT min(d) AS d FROM d),
ra AS (SELECT DISTINCT * EXCLUDE (date_of_execution) FROM recipe_history
       WHERE date_of_execution = (SELECT d FROM a) AND url IS NOT NULL),
rb AS (SELECT DISTINCT * EXCLUDE (date_of_execution) FROM recipe_history
       WHERE date_of_execution = (SELECT d FROM b) AND url IS NOT NULL),
ua AS (SELECT DISTINCT url FROM ra), ub AS (SELECT DISTINCT url FROM rb),
diff AS (SELECT url FROM (SELECT * FROM ra EXCEPT SELECT * FROM rb)
         UNION SELECT url FROM (SELECT * FROM rb EXCEPT SELECT * FROM ra))
SELECT url, CASE WHEN url NOT IN (SELECT url FROM ua) THEN 'added'
                 WHEN url NOT IN (SELECT url FROM ub) THEN 'removed'
                 WHEN url IN (SELECT url FROM diff) THEN 'changed' ELSE 'same' END AS status
FROM (SELECT url FROM ua UNION SELECT url FROM ub)"""
