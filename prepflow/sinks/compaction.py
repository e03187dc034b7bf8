"""Fewer, larger files for a partitioned Parquet folder that many small appends have grown.

Nothing is moved or deleted.  The rows of small files are written once more, as
large files, below ``_compacted`` in the folder, and count only once a
single small file names the files that they stand for.  :func:`read_compacted` reads large
files in place of those, so each row is read once, also when a run stops midway and while
others append.  Readers that don't know about compaction skip ``_compacted`` and see the
small files, which stay until the storage's own clean-up removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PUBLISHED = "name string, version string"


def _published(spark: SparkSession, path: str) -> DataFrame:
    """Names of files that large ones stand for, and the versions these belong to; created if absent."""
    folder = f"{path}/_compacted/published"
    spark.createDataFrame([], PUBLISHED).write.mode("ignore").parquet(folder)
    return spark.read.schema(PUBLISHED).parquet(folder)


def _name(file: Column) -> Column:
    """A file's name with the ``key=value`` folders above it, which is the same by whatever path the folder is reached."""
    return F.regexp_extract(file, "((/[^/=]+=[^/]*)*/[^/]*)$", 1)


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    """Path, name and length of the Parquet files below a folder; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return files.load(folder).select(F.col("path").alias("file"), _name(F.col("path")).alias("name"), "length")


def live_files(spark: SparkSession, path: str) -> DataFrame:
    """The files that hold the folder's rows now: file, name, length, compacted (whether it was written here)."""
    published = _published(spark, path)
    files = _listed(spark, path).withColumn("compacted", F.lit(False))
    if not published.isEmpty():
        large = _listed(spark, f"{path}/_compacted/data").withColumn("version", F.regexp_extract("name", "/_version=([^/]+)/", 1))
        files = files.union(large.join(published.select("version").distinct(), "version", "left_semi").select("file", "name", "length", F.lit(True)))
    return files.join(published, "name", "left_anti")


def _rows(spark: SparkSession, path: str, schema: T.StructType, files: list[tuple[str, bool]], *more: Column) -> DataFrame:
    """Rows of some live files (path, compacted), with the partition columns that their folders name, and ``more`` columns."""
    parts = []
    for compacted, base in ((False, path), (True, f"{path}/_compacted/data")):
        if chosen := [file for file, large in files if large == compacted]:
            parts.append(spark.read.schema(schema).option("basePath", base).parquet(*chosen).select(*schema.names, *more))
    return parts[0] if len(parts) == 1 else parts[0].union(parts[1])


def read_compacted(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row of the folder once, from as few files as there are."""
    if _published(spark, path).isEmpty():
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    return _rows(spark, path, schema, live_files(spark, path).select("file", "compacted").collect())


def compact_files(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str], file_bytes: int = 256 * 2**20) -> int:
    """Write the small files of each partition once more as files of about ``file_bytes``; returns how many these stand for.

    Files of three quarters of that size or more stay as they are, and so does a
    partition that would not get fewer files.  No row changes, repeats included, and
    later appends go to the same folder as before.
    """
    small = live_files(spark, path).where(F.col("length") < 0.75 * file_bytes)
    # The folders of a version and a bin come before the partition's own in files written here.
    small = small.withColumn("folder", F.regexp_replace(F.regexp_replace("name", "/[^/]*$", ""), "^/_version=[^/]*/_bin=[^/]*", ""))
    sized = small.select("*", F.expr("sum(length) OVER (PARTITION BY folder)").alias("total"), F.expr("count(*) OVER (PARTITION BY folder)").alias("files"))
    middle = F.expr("sum(length) OVER (PARTITION BY folder ORDER BY name) - length / 2")
    plan = (
        sized.withColumn("bins", F.ceil(F.col("total") / file_bytes))
        .withColumn("part", F.floor(middle * F.col("bins") / F.col("total")))
        .where("files > bins")
        .select("file", "compacted", "name", F.xxhash64("folder", "part").alias("bin"))
        .collect()
    )
    if not plan:
        return 0
    version = uuid.uuid4().hex
    bins = spark.createDataFrame([(r["name"], r["bin"]) for r in plan], "name string, bin bigint")
    # Spark tells a row's file as a URI, in which special characters are escaped.
    origin = _name(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))).alias("_name")
    rows = _rows(spark, path, schema, [(r["file"], r["compacted"]) for r in plan], origin).join(bins.toDF("_name", "_bin"), "_name").drop("_name")
    rows.repartition("_bin").write.partitionBy("_bin", *partition_by).parquet(f"{path}/_compacted/data/_version={version}")
    _publish(bins.select("name", F.lit(version).alias("version")), path)
    return len(plan)


def _publish(replaced: DataFrame, path: str) -> None:
    """Make the large files count, in one step."""
    replaced.coalesce(1).write.mode("append").parquet(f"{path}/_compacted/published")
