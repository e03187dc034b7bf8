"""Partitioned Parquet folders: append, replace own partitions, read back by schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _partition_list(partition_by: Sequence[str] | str | None) -> list[str]:
    if partition_by is None:
        return []
    if isinstance(partition_by, str):
        return [partition_by]
    return list(partition_by)


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | str | None = ("difficulty",)) -> None:
    """Append ``df`` below ``path``, one folder level per partition column, in the given order.

    Earlier rows stay, so running the same batch twice stores it twice.  Rows of
    one partition come together in as few tasks as their size allows, so the number of
    files follows the data's size, not the number of input files.
    """
    cols = _partition_list(partition_by)
    writer = df.hint("rebalance", *cols).write.mode("append")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str] | str) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    The job stages its files and moves them into place at commit, so an
    attempt that stops midway leaves nothing visible and a re-run replaces its
    own partitions and no others.
    """
    cols = _partition_list(partition_by)
    if not cols:
        raise ValueError("overwrite_partitions needs at least one partition column")
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned folder with a declared schema, columns chosen by name.

    With the schema given, partition values are parsed to their declared types
    (``'007'`` stays text) and an empty folder reads as zero rows.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.names)
