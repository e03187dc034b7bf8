"""Take the recipes of withdrawn feeds out of everything that is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.operators.feed_lines import FEED_LINES_SCHEMA, feed_records
from prepflow.plans import reference_sql as _R
from prepflow.plans.etl import read_runs, replace_runs, rewrite_runs
from prepflow.plans.tables import feed_lines, feed_sources, recipe_history
from prepflow.session import work_path
from prepflow.sinks.versions import read_units, replace_units


def store_line_archive(lines: DataFrame, path: str) -> None:
    """Store archive lines in place of those of the same feeds."""
    replace_units(lines.select(*FEED_LINES_SCHEMA.names), path, "source_id")


def read_line_archive(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all feeds that the archive holds."""
    return read_units(spark, path, FEED_LINES_SCHEMA, "source_id")


def withdrawn_urls(lines: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Urls of the records that only ``withdrawn`` feeds (source_id) delivered."""
    records = feed_records(lines, keep=["source_id"], fields=["url"]).where("url IS NOT NULL")
    feeds = withdrawn.select("source_id").distinct().withColumn("gone", F.lit(True))
    seen = records.select("source_id", "url").distinct().join(feeds, "source_id", "left")
    return seen.groupBy("url").agg(F.bool_and(F.coalesce("gone", F.lit(False))).alias("gone")).where("gone").select("url")


def take_down_feeds(spark: SparkSession, withdrawn: DataFrame, history: str, archive: str) -> None:
    """Delete what ``withdrawn`` feeds (source_id) brought into the stored ``history`` and the line ``archive``.

    The history loses the rows of every url that only these feeds delivered; only run
    dates that hold such a row are stored again.  The archive then loses the feeds' lines, so that
    a replay can't bring the recipes back.  Since the archive tells which urls to delete,
    it goes last: a run that stops midway is finished by running it again,
    and a second run changes nothing.
    """
    lines = read_line_archive(spark, archive)
    urls = work_path(spark, "withdrawn-urls")
    withdrawn_urls(lines, withdrawn).write.parquet(urls)
    gone = spark.read.schema("url string").parquet(urls)
    marked = read_runs(spark, history).join(gone.withColumn("gone", F.lit(True)), "url", "left")
    rewrite_runs(marked, history, F.col("gone"), lambda rows: rows.where("gone IS NULL"))
    feeds = lines.select("source_id").distinct().join(withdrawn, "source_id", "left_semi")
    if not feeds.isEmpty():
        replace_units(lines.limit(0), archive, "source_id", units=feeds)


def withdrawn_feed_takedown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store history and archive, take down the feeds that are no longer active, and read the history back."""
    history, archive = work_path(spark, "takedown-history"), work_path(spark, "takedown-archive")
    replace_runs(recipe_history(spark, data_dir), history)
    store_line_archive(feed_lines(spark, data_dir), archive)
    take_down_feeds(spark, feed_sources(spark, data_dir).where("NOT active").select("source_id"), history, archive)
    return read_runs(spark, history)


#: Reference SQL (DuckDB) stating the history that is left.
WITHDRAWN_FEED_TAKEDOWN_REFERENCE_SQL = f"""WITH {_R.RECORDS}
SELECT * FROM recipe_history WHERE url IS NULL OR url NOT IN (
  SELECT r.url FROM records r LEFT JOIN feed_sources s ON r.source_id = s.source_id
  WHERE r.url IS NOT NULL GROUP BY 1 HAVING NOT bool_or(coalesce(s.active, true)))"""
