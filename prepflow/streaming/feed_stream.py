"""Structured Streaming over the feed line archive.

The archive arrives as Parquet files of lines, some of them delivered again
later.  Each micro-batch drops the lines that earlier batches have handled: it
looks their keys up in a table on disk, reading only about the fetch dates that
the batch holds, since all copies of a line share their fetch time.  So a repeat is
recognised after any length of time, a line is never too late, and no memory
grows with the stream.  Keys are stored in order of their dates, not in a folder for
each, so that their files are as many as their size asks for, however many dates there are.

Progress is kept in a checkpoint folder.  Outputs and keys are partitioned by
batch id: a batch that runs again after a failure ignores its own earlier
keys and replaces its own earlier output, so every line counts exactly once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prepflow.functions.json_lines import RECORD, clean_line, line_class
from prepflow.operators.feed_lines import FEED_LINES_SCHEMA, LINE_KEY, classify_lines, parse_records, quarantine_lines
from prepflow.plans.etl import utc_date
from prepflow.plans.tables import OUTPUT_COLUMNS, with_minutes
from prepflow.sinks.parquet import overwrite_partitions

_KEYS = "fetch_id bigint, line_no int, fetch_date date, batch_id bigint"
#: Spans of fetch dates that a batch's keys are looked up in.
_SPANS = 16


def line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines arriving as Parquet files in ``source_dir``, oldest file first."""
    reader = spark.readStream.schema(FEED_LINES_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def date_spans(dates: Sequence[_dt.date], most: int = _SPANS) -> list[tuple[_dt.date, _dt.date]]:
    """First and last dates of at most ``most`` spans that hold all ``dates``, parted where these lie furthest apart."""
    days = sorted(dates)
    widest = sorted(range(1, len(days)), key=lambda i: days[i] - days[i - 1], reverse=True)[: most - 1]
    return [(days[a], days[b - 1]) for a, b in pairwise(sorted({0, *widest, len(days)}))]


def new_lines(batch: DataFrame, batch_id: int, keys: str) -> DataFrame:
    """The lines of ``batch``, once each, whose keys no other batch has stored at ``keys``."""
    spark = batch.sparkSession
    dated = batch.withColumn("fetch_date", utc_date(F.col("fetched_at")))
    dates = [x.fetch_date for x in dated.select("fetch_date").where("fetch_date IS NOT NULL").distinct().collect()]
    held = reduce(lambda a, b: a | b, [F.col("fetch_date").between(*span) for span in date_spans(dates)], F.lit(False))
    spark.createDataFrame([], _KEYS).write.mode("ignore").partitionBy("batch_id").parquet(keys)
    known = spark.read.schema(_KEYS).parquet(keys).where(held & (F.col("batch_id") != batch_id))
    return dated.dropDuplicates(list(LINE_KEY)).join(known.select(*LINE_KEY), list(LINE_KEY), "left_anti")


def _start(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    outputs: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]],
    available_now: bool,
    max_files_per_trigger: int | None,
    prepare: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> StreamingQuery:
    """Write a function of every batch's new lines to each output path, partitioned by the given columns and the batch.

    ``prepare`` adds to the new lines what several outputs need, once for all of them.
    """
    keys = f"{checkpoint}-keys"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = prepare(new_lines(batch, batch_id, keys)).persist()
        made = {path: (of(lines.drop("fetch_date")), columns) for path, (of, columns) in outputs.items()}
        # Each file holds the keys of a few dates, so that later batches pass over the others by their statistics.
        stored = lines.select(*LINE_KEY, "fetch_date").repartitionByRange("fetch_date", *LINE_KEY)
        for path, (rows, columns) in (made | {keys: (stored, [])}).items():
            overwrite_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, [*columns, "batch_id"])
        lines.unpersist()

    writer = line_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(handle)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def start_dedup(
    spark: SparkSession,
    source_dir: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every distinct line once to Parquet at ``out``."""
    return _start(spark, source_dir, checkpoint, {out: (lambda lines: lines, [])}, available_now, max_files_per_trigger)


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    run_date: _dt.date | str,
    on_invalid: str = "null",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append records to ``target`` (by difficulty) and malformed lines to ``quarantine``.

    Records are transformed like the batch load: minutes, difficulty and the run date.
    """
    date = _dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date

    def recipes(lines: DataFrame) -> DataFrame:
        records = parse_records(lines, keep=("source_id", "fetch_id", "line_no"))
        return with_minutes(records, on_invalid=on_invalid).drop("total").withColumn("date_of_execution", F.lit(date))

    def classified(lines: DataFrame) -> DataFrame:
        return classify_lines(lines).drop("_clean")

    outputs = {target: (recipes, ["difficulty"]), quarantine: (quarantine_lines, [])}
    return _start(spark, source_dir, checkpoint, outputs, available_now, max_files_per_trigger, classified)


def difficulty_deltas(batch: DataFrame) -> DataFrame:
    """Records per difficulty in one batch of distinct lines."""
    records = parse_records(batch, keep=(), fields=("prepTime", "cookTime"))
    return with_minutes(records).groupBy("difficulty").agg(F.count(F.lit(1)).alias("recipes"))


def hourly_deltas(batch: DataFrame) -> DataFrame:
    """Lines and records per feed and UTC hour of fetch time in one batch of distinct lines."""
    classified = batch.withColumn("_record", (line_class(clean_line("value")) == RECORD).cast("int"))
    hourly = classified.groupBy("source_id", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_record").cast("bigint").alias("records")
    )
    return hourly.select("source_id", F.col("w.start").alias("window_start"), "lines", "records")


def start_difficulty_counts(
    spark: SparkSession,
    source_dir: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running record counts per difficulty (deltas at ``out``; see :func:`read_difficulty_counts`)."""
    return _start(spark, source_dir, checkpoint, {out: (difficulty_deltas, [])}, available_now, max_files_per_trigger)


def read_difficulty_counts(spark: SparkSession, out: str) -> DataFrame:
    deltas = spark.read.schema("difficulty string, recipes bigint, batch_id bigint").parquet(out)
    return deltas.groupBy("difficulty").agg(F.sum("recipes").alias("recipes"))


def start_hourly_line_counts(
    spark: SparkSession,
    source_dir: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Distinct lines and records per feed and hour; late lines add to their own hour."""
    return _start(spark, source_dir, checkpoint, {out: (hourly_deltas, [])}, available_now, max_files_per_trigger)


def read_hourly_line_counts(spark: SparkSession, out: str) -> DataFrame:
    deltas = spark.read.schema(
        "source_id bigint, window_start timestamp, lines bigint, records bigint, batch_id bigint"
    ).parquet(out)
    return deltas.groupBy("source_id", "window_start").agg(
        F.sum("lines").alias("lines"), F.sum("records").alias("records")
    )


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingest target read back."""
    cols = ["source_id", "fetch_id", "line_no", *OUTPUT_COLUMNS]
    return spark.read.parquet(target).select(*cols)
