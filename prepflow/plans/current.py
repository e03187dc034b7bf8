"""A current-state table of recipes, one row per url, kept up to date by merges.

A merge adds only new and changed rows, as a layer of its own that becomes
visible in one step; reading takes each url's row from its newest layer.
Rows that a merge does not change are never written again, and merging the
same updates again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepflow.operators.latest import latest_per_key
from prepflow.plans import reference_sql as _R
from prepflow.plans.etl import replay_output
from prepflow.plans.history_reports import latest_history_rows
from prepflow.plans.tables import HISTORY_SCHEMA, OUTPUT_COLUMNS, feed_lines, recipe_history
from prepflow.session import work_path
from prepflow.sinks.versions import read_units, replace_units

LAYER = "layer"
_LAYER_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, T.StructField(LAYER, T.IntegerType())])


def create_current(df: DataFrame, path: str) -> None:
    """Store rows that are already one per url as a new current table."""
    replace_units(df.select(*OUTPUT_COLUMNS).withColumn(LAYER, F.lit(0)), path, LAYER)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """One row per url."""
    return latest_per_key(read_units(spark, path, _LAYER_SCHEMA, LAYER), ["url"], [LAYER]).select(*OUTPUT_COLUMNS)


def merge_current(spark: SparkSession, path: str, updates: DataFrame) -> None:
    """Merge ``updates`` (one row per url, output columns) into the current table at ``path``.

    Rows of urls present in the updates are replaced whole, new urls are
    inserted, all other rows stay.
    """
    layers = read_units(spark, path, _LAYER_SCHEMA, LAYER)
    newest = layers.agg(F.coalesce(F.max(LAYER), F.lit(0))).first()[0]
    changed = updates.select(*OUTPUT_COLUMNS).subtract(read_current(spark, path))
    replace_units(changed.withColumn(LAYER, F.lit(newest + 1)), path, LAYER)


def newest_feed_versions(spark: SparkSession, lines: DataFrame, run_date: str) -> DataFrame:
    """Per url with a record in the archive: its newest record (fetched_at, fetch_id, line_no)."""
    # Copies of a line do not change which record is the newest.
    rows = replay_output(spark, lines, repeats=True).withColumn("date_of_execution", F.lit(run_date).cast("date"))
    rows = rows.where(F.col("url").isNotNull())
    latest = latest_per_key(
        rows.select("fetched_at", "fetch_id", "line_no", *OUTPUT_COLUMNS),
        key=["url"],
        order=["fetched_at", "fetch_id", "line_no"],
    )
    return latest.select(*OUTPUT_COLUMNS)


def current_recipes_upsert(spark: SparkSession, data_dir: str, run_date: str = "2025-01-15") -> DataFrame:
    """Start the current table from the history, merge the archive's newest versions twice, read back."""
    base = work_path(spark, "current")
    create_current(latest_history_rows(recipe_history(spark, data_dir)), f"{base}/table")
    newest_feed_versions(spark, feed_lines(spark, data_dir), run_date).write.parquet(f"{base}/updates")
    updates = spark.read.schema(HISTORY_SCHEMA).parquet(f"{base}/updates")
    merge_current(spark, f"{base}/table", updates)
    merge_current(spark, f"{base}/table", updates)
    return read_current(spark, f"{base}/table")


# Reference SQL (DuckDB) stating the current table after the merge.
_VERSION_ORDER = ", ".join(
    f'"{c}" DESC NULLS LAST'
    for c in ("cookTime", "prepTime", "description", "name", "ingredients", "image", "recipeYield", "datePublished", "difficulty")
)
CURRENT_RECIPES_UPSERT_REFERENCE_SQL = f"""WITH {_R.RECIPES},
upd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {_R.OUTPUT_SELECT},
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC, line_no DESC) AS rn
    FROM recipes WHERE url IS NOT NULL) WHERE rn = 1
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY date_of_execution DESC, {_VERSION_ORDER}) AS rn
    FROM recipe_history WHERE url IS NOT NULL) WHERE rn = 1
)
SELECT * FROM upd
UNION ALL
SELECT * FROM cur WHERE url NOT IN (SELECT url FROM upd)"""
