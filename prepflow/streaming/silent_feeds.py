"""Alerts on feeds that have stopped answering, from the stream of fetches.

Each batch of fetches leaves one table of feeds: when each last answered,
whether an alert on it is open, and what the batch changed about that.  It is
made from the table of the batch before, so a feed can become silent without
any fetch of its own, only because time has passed for the others.  A batch that
runs again after a stop replaces its own table, so every alert is raised once.
Fetches may arrive in any order and after any delay, since only the latest
times count.  What is kept grows with the number of feeds, not of fetches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prepflow.session import read_table
from prepflow.sinks.parquet import overwrite_partitions

FETCHES_SCHEMA = "source_id bigint, requested_at timestamp, status int"
#: HTTP statuses that count as an answer: a body, or word that nothing has changed.
ANSWERS = (200, 304)

RAISED, MOVED, CLOSED = "raised", "moved", "closed"
_STATE = (
    "source_id bigint, last_answer timestamp, last_request timestamp, silent_since timestamp, "
    "ever_answered boolean, open boolean, change string, batch_id bigint"
)


def _states(spark: SparkSession, path: str) -> DataFrame:
    """The tables of all batches; none before the first."""
    spark.createDataFrame([], _STATE).write.mode("ignore").partitionBy("batch_id").parquet(path)
    return spark.read.schema(_STATE).parquet(path)


def feed_states(fetches: DataFrame, before: DataFrame, sources: DataFrame, hours: int) -> DataFrame:
    """The table of feeds after some more ``fetches``, from the one ``before`` them.

    ``sources`` has source_id (unique), added_at and active.  An alert is open while an
    active feed's last answer, or its registration if it never answered, lies more than ``hours``
    before the newest request to any feed.  ``change`` tells what the fetches did to it.
    """
    answered = F.when(F.col("status").isin(*ANSWERS), F.col("requested_at"))
    met = fetches.groupBy("source_id").agg(F.max(answered).alias("last_answer"), F.max("requested_at").alias("last_request"))
    was = before.select("source_id", "last_answer", "last_request", F.when(F.col("open"), F.col("silent_since")).alias("was_silent_since"))
    feeds = met.unionByName(was, allowMissingColumns=True).groupBy("source_id").agg(
        *[F.max(c).alias(c) for c in ("last_answer", "last_request", "was_silent_since")]
    )
    now = feeds.agg(F.max("last_request")).first()[0]
    feeds = feeds.join(sources.select("source_id", "added_at", "active"), "source_id", "full_outer")
    since = F.coalesce("last_answer", "added_at")
    is_open = F.coalesce(F.col("active") & (since < F.lit(now).cast("timestamp") - F.make_dt_interval(hours=F.lit(hours))), F.lit(False))
    was_open = F.col("was_silent_since").isNotNull()
    change = (
        F.when(is_open & ~was_open, F.lit(RAISED))
        .when(~is_open & was_open, F.lit(CLOSED))
        .when(is_open & (since != F.col("was_silent_since")), F.lit(MOVED))
    )
    return feeds.select(
        "source_id", "last_answer", "last_request", since.alias("silent_since"),
        F.col("last_answer").isNotNull().alias("ever_answered"), is_open.alias("open"), change.alias("change"),
    )


def start_silent_feed_alerts(
    spark: SparkSession,
    source_dir: str,
    sources: DataFrame,
    out: str,
    checkpoint: str,
    hours: int = 14 * 24,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Watch fetches arriving as Parquet files in ``source_dir`` and keep the alerts at ``out``.

    See :func:`read_open_alerts` and :func:`read_alert_changes` for what can be read there.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = _states(session, out).where(F.col("batch_id") == batch_id - 1)
        after = feed_states(batch, before, sources, hours)
        overwrite_partitions(after.withColumn("batch_id", F.lit(batch_id).cast("bigint")), out, "batch_id")

    reader = spark.readStream.schema(FETCHES_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(source_dir).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_open_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts open after the newest batch: source_id, silent_since, ever_answered."""
    states = _states(spark, out)
    newest = states.agg(F.max("batch_id")).first()[0]
    return states.where((F.col("batch_id") == F.lit(newest)) & F.col("open")).select("source_id", "silent_since", "ever_answered")


def read_alert_changes(spark: SparkSession, out: str) -> DataFrame:
    """Every alert raised, moved to another time or closed, with the batch that did it."""
    return _states(spark, out).where("change IS NOT NULL").select("batch_id", "source_id", "change", "silent_since", "ever_answered")


def registered_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feeds to watch."""
    return read_table(spark, data_dir, "feed_sources").select("source_id", "added_at", "active")
