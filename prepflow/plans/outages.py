"""Periods in which feeds did not answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from prepflow.plans.tables import feed_fetches

ANSWERS = (200, 304)


def outage_periods(fetches: DataFrame) -> DataFrame:
    """One row per longest run of failed fetches of a feed: when it began, when the feed answered again, and its length.

    Successive fetches that ended alike form a group, told apart by how many changes came before.  An
    outage ends with the next fetch of the feed; if none came yet it is still open, and
    lasts until the newest fetch of any feed.
    """
    in_order = Window.partitionBy("source_id").orderBy("requested_at", "fetch_id")
    failed = ~F.col("status").isin(*ANSWERS)
    told = fetches.select("source_id", "fetch_id", "requested_at", failed.alias("failed"))
    marked = told.withColumns({"opens": F.col("failed") & ~F.coalesce(F.lag("failed").over(in_order), F.lit(False)), "next_at": F.lead("requested_at").over(in_order)})
    grouped = marked.withColumn("outage", F.count_if("opens").over(in_order)).where("failed")
    newest = fetches.agg(F.max("requested_at")).first()[0]
    last = F.max(F.struct("requested_at", "fetch_id", "next_at"))["next_at"]
    periods = grouped.groupBy("source_id", "outage").agg(F.min(F.struct("requested_at", "fetch_id")).alias("first"), last.alias("ended_at"), F.count("*").alias("failed_fetches"))
    until = F.coalesce("ended_at", F.lit(newest).cast("timestamp"))
    return periods.select(
        "source_id",
        F.col("first.fetch_id").alias("first_fetch_id"),
        F.col("first.requested_at").alias("started_at"),
        "ended_at",
        "failed_fetches",
        ((F.unix_micros(until) - F.unix_micros("first.requested_at")) / 3_600_000_000).alias("hours"),
    )


def feed_outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """All outages of all feeds."""
    return outage_periods(feed_fetches(spark, data_dir))


#: Reference SQL (DuckDB): a failed fetch belongs to the outage that the last answer before it precedes.
FEED_OUTAGE_PERIODS_REFERENCE_SQL = """
WITH told AS (
  SELECT *, status NOT IN (200, 304) AS failed, row_number() OVER feed AS place, lead(requested_at) OVER feed AS next_at
  FROM feed_fetches WINDOW feed AS (PARTITION BY source_id ORDER BY requested_at, fetch_id)
),
kept AS (SELECT *, place - row_number() OVER (PARTITION BY source_id ORDER BY place) AS answers FROM told WHERE failed)
SELECT source_id, arg_min(fetch_id, place) AS first_fetch_id, min(requested_at) AS started_at,
       CASE WHEN count(*) FILTER (WHERE next_at IS NULL) = 0 THEN max(next_at) END AS ended_at, count(*) AS failed_fetches,
       epoch_us(CASE WHEN count(*) FILTER (WHERE next_at IS NULL) = 0 THEN max(next_at) ELSE (SELECT max(requested_at) FROM feed_fetches) END - min(requested_at)) / 3600000000 AS hours
FROM kept GROUP BY source_id, answers"""
