"""Distinct recipes in any period, estimated from small stored summaries of each feed and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepflow.operators.feed_lines import parse_records
from prepflow.plans import reference_sql as _R
from prepflow.plans.etl import utc_date
from prepflow.plans.tables import feed_lines
from prepflow.session import work_path
from prepflow.sinks.versions import read_units, replace_units

SUMMARIES = T.StructType([T.StructField("source_id", T.LongType()), T.StructField("urls", T.BinaryType()), T.StructField("day", T.DateType())])
#: Binary logarithm of a sketch's size.  At 14 a sketch takes 16 KB at most, and estimates are off by 0.8% typically.
SKETCH_SIZE = 14


def summarise_days(lines: DataFrame, path: str) -> None:
    """Store one sketch of the recipe urls per feed and UTC day of the archive ``lines``, in place of those days' earlier ones.

    Repeated lines don't change a sketch, so they are not removed first.
    """
    day = utc_date(F.col("fetched_at")).alias("day")
    urls = parse_records(lines, keep=["source_id", "fetched_at"], fields=["url"]).where("url IS NOT NULL")
    sketches = urls.groupBy("source_id", day).agg(F.hll_sketch_agg("url", SKETCH_SIZE).alias("urls"))
    replace_units(sketches.select(*SUMMARIES.names), path, "day", units=lines.select(day))


def distinct_recipes(spark: SparkSession, path: str, periods: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Estimated distinct urls in each of the ``periods`` (period_start, period_end, both included), from the summaries alone.

    ``sources`` (source_id) restricts the answer to some feeds.
    """
    summaries = read_units(spark, path, SUMMARIES, "day")
    if sources is not None:
        summaries = summaries.join(sources, "source_id", "left_semi")
    per_day = summaries.groupBy("day").agg(F.hll_union_agg("urls").alias("urls"))
    days = periods.distinct().withColumn("day", F.explode(F.sequence("period_start", "period_end")))
    merged = days.join(per_day, "day", "left").groupBy("period_start", "period_end").agg(F.hll_union_agg("urls").alias("urls"))
    return merged.select("period_start", "period_end", F.coalesce(F.hll_sketch_estimate("urls"), F.lit(0)).alias("approx_recipes"))


def calendar_periods(spark: SparkSession, year: int) -> DataFrame:
    """The months, the quarters and the whole of a year."""
    starts = [(f"{year}-{1 + k * months:02d}-01", months) for months in (1, 3, 12) for k in range(12 // months)]
    first = F.to_date("start")
    return spark.createDataFrame(starts, "start string, months int").select(first.alias("period_start"), F.date_sub(F.add_months(first, F.col("months")), 1).alias("period_end"))


def distinct_recipes_any_period(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Summarise the archive by day, then answer all months, quarters and the year."""
    path = work_path(spark, "daily-recipes")
    summarise_days(feed_lines(spark, data_dir), path)
    return distinct_recipes(spark, path, calendar_periods(spark, year))


#: SQL (DuckDB) for the exact counts that the estimates are held against.
DISTINCT_RECIPES_EXACT_SQL = f"""WITH {_R.RECORDS}, delivered AS (SELECT DISTINCT url, CAST(timezone('UTC', fetched_at) AS DATE) AS day FROM records WHERE url IS NOT NULL),
periods AS (SELECT CAST(d AS DATE) AS period_start, CAST(d + to_months(m) AS DATE) - 1 AS period_end
  FROM (VALUES (1), (3), (12)) AS length(m), generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) AS series(d) WHERE (month(d) - 1) % m = 0)
SELECT period_start, period_end, count(DISTINCT url) AS recipes FROM periods LEFT JOIN delivered ON day BETWEEN period_start AND period_end GROUP BY ALL"""
