"""Expressions and steps that several training-data operators share."""

from __future__ import annotations

import atexit
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.session import work_path


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it.

    An expression that a lambda refers to is otherwise evaluated again for
    every element the lambda visits.
    """
    return F.transform(F.array(value), body)[0]


def fold_of(doc_id: Column, folds: int = 5) -> Column:
    """The document's fold from 0 to ``folds - 1``: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def hashed_share(key: Column, share: float) -> Column:
    """True for about ``share`` of the keys, and always the same ones."""
    return F.pmod(F.xxhash64(key, F.lit("share")), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))


def packed(rows: DataFrame, name: str = "row") -> DataFrame:
    """Every input column inside one struct, so that added columns cannot clash with them."""
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias(name))


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def word_shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order; none when there are fewer words."""
    run = lambda start: F.xxhash64(*[F.get(words, start + k) for k in range(size)])
    return F.when(F.size(words) < size, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(words) - size), run)
    )


def broadcast_if_small(rows: DataFrame, row_bytes: int, most: int = 32 * 2**20) -> DataFrame:
    """Mark ``rows`` (already stored) for broadcasting when its counted rows fit in ``most`` bytes.

    Beyond that it is left to a shuffled join.
    """
    return F.broadcast(rows) if rows.count() * row_bytes <= most else rows


def _delete(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is not None:  # else the session ended first, and its files stay
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to a new folder of the shared one and read again, which cuts their lineage.

    Takes far less disk than a checkpoint.  The folder is deleted when the Python process ends.
    """
    spark = rows.sparkSession
    path = work_path(spark, label)
    atexit.register(_delete, spark, path)
    rows.write.parquet(path)
    return spark.read.parquet(path)
