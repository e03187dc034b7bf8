"""The stored tables the jobs read, and the recipe records derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepflow.functions.durations import difficulty, duration_minutes, total_minutes
from prepflow.functions.json_lines import RECIPE_FIELDS
from prepflow.operators.feed_lines import ORIGIN_COLUMNS, feed_records
from prepflow.session import read_table

#: The run date that reports over stored tables stamp unless told another, so that they can be repeated.
RUN_DATE = "2025-01-15"

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("ingredients", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("cookTime", T.IntegerType()),
        T.StructField("recipeYield", T.StringType()),
        T.StructField("datePublished", T.StringType()),
        T.StructField("prepTime", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("difficulty", T.StringType()),
        T.StructField("date_of_execution", T.DateType()),
    ]
)
OUTPUT_COLUMNS = tuple(HISTORY_SCHEMA.names)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def feed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_fetches")


def feed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_sources")


def recipe_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recipe_exports")


def recipe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recipe_history").select(*OUTPUT_COLUMNS)


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_terms")


def with_minutes(
    records: DataFrame,
    wrap_days: bool = False,
    on_invalid: str = "null",
) -> DataFrame:
    """Durations to minutes, then ``total`` (bigint) and ``difficulty``.

    The conversion sits in its own projection so that the optimizer keeps
    each regular expression evaluated once per row.
    """
    converted = records.withColumns(
        {
            "prepTime": duration_minutes("prepTime", wrap_days=wrap_days, on_invalid=on_invalid),
            "cookTime": duration_minutes("cookTime", wrap_days=wrap_days, on_invalid=on_invalid),
        }
    )
    total = total_minutes("prepTime", "cookTime")
    return converted.withColumn("total", total).withColumn("difficulty", difficulty("total"))


def archive_recipes(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = ORIGIN_COLUMNS,
    fields: Sequence[str] = RECIPE_FIELDS,
    wrap_days: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Distinct record lines of the feed archive with minutes, ``total`` and ``difficulty``.

    ``where`` filters decoded records before they are de-duplicated.
    """
    fields = list(dict.fromkeys([*fields, "prepTime", "cookTime"]))
    records = feed_records(feed_lines(spark, data_dir), keep=keep, fields=fields, where=where)
    return with_minutes(records, wrap_days=wrap_days)
