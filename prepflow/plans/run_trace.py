"""Trace what earlier runs read back to the archived version of each recipe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from prepflow.operators.feed_lines import feed_records
from prepflow.operators.latest import latest_per_key
from prepflow.plans import reference_sql as _R
from prepflow.plans.etl import utc_date
from prepflow.plans.tables import feed_lines
from prepflow.session import read_table

ORIGIN = ("fetched_at", "fetch_id", "line_no")


def versions_at_run(inputs: DataFrame, versions: DataFrame) -> DataFrame:
    """For each of the ``inputs`` (input_id, run_date, url, cookTime, prepTime) the version current on its run date.

    ``versions`` holds url, cookTime, prepTime and where each record came from.  Both tables are
    sorted together by url and date, and each input takes the last version before it, so no
    pairs of rows are formed.  Only a url's last version of each day takes part.
    """
    read = F.struct("cookTime", "prepTime")
    daily = latest_per_key(versions.withColumn("day", utc_date(F.col("fetched_at"))), ["url", "day"], ORIGIN)
    known = daily.select("url", "day", F.lit(None).cast("struct<input_id:bigint,read:struct<cookTime:string,prepTime:string>>").alias("input"), F.struct(*ORIGIN, read.alias("read")).alias("version"))
    asked = inputs.select("url", F.col("run_date").alias("day"), F.struct("input_id", read.alias("read")).alias("input"))
    # An input without a url matches nothing; it gets a group of its own rather than one with all others.
    key = F.coalesce(F.col("input.input_id"), F.lit(0))
    both = known.unionByName(asked, allowMissingColumns=True).withColumn("group", F.when(F.col("url").isNull(), key).otherwise(0))
    before = Window.partitionBy("url", "group").orderBy("day", F.col("input").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    traced = both.withColumn("version", F.last("version", ignorenulls=True).over(before)).where("input IS NOT NULL")
    return traced.select(
        "input.input_id",
        F.col("day").alias("run_date"),
        "url",
        "version.fetch_id",
        "version.line_no",
        "version.fetched_at",
        F.when(F.col("version").isNotNull(), F.col("input.read").eqNullSafe(F.col("version.read"))).alias("durations_match"),
    )


def recipe_version_at_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived version behind every recipe that the stored runs read."""
    versions = feed_records(feed_lines(spark, data_dir), keep=ORIGIN, fields=["url", "cookTime", "prepTime"], where=F.col("url").isNotNull())
    return versions_at_run(read_table(spark, data_dir, "run_inputs"), versions)


#: Reference SQL (DuckDB) with a range join.
RECIPE_VERSION_AT_RUN_REFERENCE_SQL = f"""WITH {_R.RECORDS}
SELECT i.input_id, i.run_date, i.url, r.fetch_id, r.line_no, r.fetched_at,
       CASE WHEN r.fetch_id IS NOT NULL THEN i."cookTime" IS NOT DISTINCT FROM r."cookTime" AND i."prepTime" IS NOT DISTINCT FROM r."prepTime" END AS durations_match
FROM run_inputs i LEFT JOIN records r ON r.url = i.url AND CAST(timezone('UTC', r.fetched_at) AS DATE) <= i.run_date
QUALIFY row_number() OVER (PARTITION BY i.input_id ORDER BY r.fetched_at DESC NULLS LAST, r.fetch_id DESC, r.line_no DESC) = 1"""
