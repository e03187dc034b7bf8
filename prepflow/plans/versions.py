"""Every version of each recipe, with the run dates between which it was valid.

The table stores a row only where a run changed a recipe, below the date of that
run.  The end of a version is the start of the next one and is worked out when
reading, so a merge closes a version without writing it again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window, WindowSpec

from prepflow.operators.latest import latest_per_key
from prepflow.plans import reference_sql as _R
from prepflow.plans.current import newest_feed_versions
from prepflow.plans.history_reports import VERSION_ORDER
from prepflow.plans.tables import HISTORY_SCHEMA, OUTPUT_COLUMNS, RUN_DATE, feed_lines, recipe_history
from prepflow.session import work_path
from prepflow.sinks.versions import read_units, replace_units

VALUES = [c for c in OUTPUT_COLUMNS if c != "date_of_execution"]
_STORED = T.StructType([*[HISTORY_SCHEMA[c] for c in VALUES], T.StructField("valid_from", T.DateType())])


def _by_url() -> WindowSpec:
    return Window.partitionBy("url").orderBy("valid_from")


def create_versions(history: DataFrame, path: str) -> None:
    """Store the versions that the runs of ``history`` (output columns) opened as a new table.

    Of several rows of a url on one run date, the greatest by ``VERSION_ORDER``
    counts.  Rows without a url or a run date are left out.
    """
    runs = latest_per_key(history, ["url", "date_of_execution"], VERSION_ORDER).withColumnRenamed("date_of_execution", "valid_from")
    values = F.struct(*VALUES)
    opened = runs.withColumn("before", F.lag(values).over(_by_url())).where(~values.eqNullSafe(F.col("before")))
    replace_units(opened.select(*_STORED.names), path, "valid_from")


def merge_versions(spark: SparkSession, path: str, updates: DataFrame, run_date: _dt.date | str) -> None:
    """Open a version for each of the ``updates`` (one row per url, output columns) that differs from the one before.

    ``run_date`` must not be before the newest run in the table.  Updates replace
    what an earlier attempt of the same run stored for their urls, so merging them again
    changes nothing.
    """
    date = F.lit(run_date).cast("date")
    updates = updates.where("url IS NOT NULL").select(*VALUES)
    stored = read_units(spark, path, _STORED, "valid_from")
    before = latest_per_key(stored.where(F.col("valid_from") < date), ["url"], ["valid_from"])
    # Joined by url alone, both sides stay as they are dealt out for every step up to the write.
    compared = updates.join(before.select("url", F.struct(*VALUES).alias("before")), "url", "left")
    changed = compared.where(~F.struct(*VALUES).eqNullSafe(F.col("before"))).select(*VALUES)
    # A repeated update counts once.  Numbering equal rows takes one sort; a distinct would hold them in two hash maps.
    equal = Window.partitionBy(*VALUES).orderBy("url")
    changed = changed.withColumn("copy", F.row_number().over(equal)).where("copy = 1").drop("copy")
    others = stored.where(F.col("valid_from") == date).join(updates.select("url"), "url", "left_anti").select(*VALUES)
    opened = changed.union(others).withColumn("valid_from", date)
    replace_units(opened, path, "valid_from", units=spark.range(1).select(date.alias("valid_from")))


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions with valid_from and valid_to; the latter is NULL for the current one."""
    return read_units(spark, path, _STORED, "valid_from").withColumn("valid_to", F.lead("valid_from").over(_by_url()))


def current_recipes_scd2(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Start the version table from the history, merge the archive's newest versions twice, read back."""
    base = work_path(spark, "versions")
    create_versions(recipe_history(spark, data_dir), f"{base}/table")
    newest_feed_versions(spark, feed_lines(spark, data_dir), run_date).write.parquet(f"{base}/updates")
    updates = spark.read.schema(HISTORY_SCHEMA).parquet(f"{base}/updates")
    for _ in range(2):
        merge_versions(spark, f"{base}/table", updates, run_date)
    return read_versions(spark, f"{base}/table")


# Reference SQL (DuckDB) stating the version table after the merge.
_ORDER = ", ".join(f'"{c}" DESC NULLS LAST' for c in VERSION_ORDER)
_VALUES = ", ".join(f'"{c}"' for c in VALUES)
CURRENT_RECIPES_SCD2_REFERENCE_SQL = f"""WITH {_R.RECIPES},
runs AS (
  SELECT {_VALUES}, date_of_execution AS day, 0 AS updated, row_number() OVER (PARTITION BY url, date_of_execution ORDER BY {_ORDER}) AS rn
  FROM recipe_history WHERE url IS NOT NULL
  UNION ALL
  SELECT {_VALUES}, DATE '2025-01-15', 1, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC, line_no DESC)
  FROM recipes WHERE url IS NOT NULL
),
one AS (SELECT * FROM runs WHERE rn = 1 QUALIFY row_number() OVER (PARTITION BY url, day ORDER BY updated DESC) = 1),
told AS (SELECT *, row({_VALUES}) AS v, lag(row({_VALUES})) OVER (PARTITION BY url ORDER BY day) AS before FROM one),
opened AS (SELECT {_VALUES}, day AS valid_from FROM told WHERE before IS NULL OR v IS DISTINCT FROM before)
SELECT *, lead(valid_from) OVER (PARTITION BY url ORDER BY valid_from) AS valid_to FROM opened"""
