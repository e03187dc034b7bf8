"""Operators over archived feed lines: classify, parse, quarantine, de-duplicate.

The archive holds one row per received line (``source_id``, ``fetch_id``,
``line_no``, ``fetched_at``, ``value``); re-delivered lines repeat exactly.

Parsing is a narrow, per-row step, so it runs before de-duplication: the
shuffle that removes repeated ``(fetch_id, line_no)`` then moves only the
columns a job keeps, not the raw text, and the map-side partial aggregate
drops repeats that land in the same task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepflow.functions.json_lines import (
    NOT_JSON,
    NOT_OBJECT,
    RECIPE_FIELDS,
    RECIPE_SCHEMA,
    RECORD,
    clean_line,
    decode_record,
    line_class,
)

LINE_KEY = ("fetch_id", "line_no")
ORIGIN_COLUMNS = ("source_id", "fetch_id", "line_no", "fetched_at")

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


def classify_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``line_class`` ('record', 'blank', 'not_json', 'not_object') and the cleaned text.

    Lines that have a ``line_class`` keep it, so stored lines are checked once for all that is made of them.
    """
    cleaned = lines.withColumn("_clean", clean_line(value_col))
    return cleaned if "line_class" in lines.columns else cleaned.withColumn("line_class", line_class("_clean"))


def parse_records(
    lines: DataFrame,
    keep: Sequence[str] = ORIGIN_COLUMNS,
    fields: Sequence[str] = RECIPE_FIELDS,
    schema: T.StructType = RECIPE_SCHEMA,
    value_col: str = "value",
) -> DataFrame:
    """One row per record line: the ``keep`` columns and the decoded recipe fields.

    Blank and malformed lines give no row.  Only the listed ``fields`` are
    decoded.
    """
    classified = classify_lines(lines, value_col).where(F.col("line_class") == RECORD)
    wanted = T.StructType([f for f in schema.fields if f.name in set(fields)])
    decoded = classified.withColumn("_rec", decode_record("_clean", wanted))
    return decoded.select(*keep, *[F.col("_rec")[f].alias(f) for f in fields])


def quarantine_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Malformed lines with their origin and reason ('not_json' or 'not_object')."""
    classified = classify_lines(lines, value_col)
    return classified.where(F.col("line_class").isin(NOT_JSON, NOT_OBJECT)).select(
        "source_id", "fetch_id", "line_no", F.col(value_col).alias("value"), F.col("line_class").alias("reason")
    )


def distinct_lines(df: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """One row per line key; repeated deliveries of a line are exact copies."""
    return df.dropDuplicates(list(key))


def feed_records(
    lines: DataFrame,
    keep: Sequence[str] = ORIGIN_COLUMNS,
    fields: Sequence[str] = RECIPE_FIELDS,
    where: Column | None = None,
    repeats: bool = False,
) -> DataFrame:
    """Distinct record lines of the archive, decoded: parse first, then de-duplicate.

    ``where``, a condition on the decoded fields, is applied before the
    de-duplicating shuffle, so rows it drops are never moved.  ``repeats`` keeps
    the copies of a line, for jobs whose result they do not change, and needs no shuffle.
    """
    key_cols = list(dict.fromkeys([*LINE_KEY, *keep]))
    parsed = parse_records(lines, keep=key_cols, fields=fields)
    if where is not None:
        parsed = parsed.where(where)
    # Copies of a line are equal in every column, so a distinct over the kept
    # columns (key included) removes them; grouping on the values themselves
    # runs as a hash aggregate, with no sort.
    return (parsed if repeats else parsed.distinct()).select(*keep, *fields)


def line_report_classes(lines: DataFrame) -> DataFrame:
    """Distinct lines with their source and class only (small rows to aggregate)."""
    classified = classify_lines(lines).select("source_id", *LINE_KEY, "line_class")
    return distinct_lines(classified)
