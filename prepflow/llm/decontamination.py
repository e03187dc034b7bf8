"""Keep benchmark items out of training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.llm.common import packed, words_of
from prepflow.llm.passages import find_contained
from prepflow.session import read_table


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) found in documents (doc_id, text).

    One row per document and item of which at least 0.8 of the five-word
    shingles stand together in the document: doc_id, item_id, containment, first_word.
    Items of fewer than five words must stand there whole.  Items with null ids, null texts or
    without words are never found.
    """
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").alias("known_id"), "text")
    return find_contained(docs, items).withColumnRenamed("known_id", "item_id")


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return benchmark_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 5) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without an id stay.

    Items of fewer than ``min_words`` words are left out: such phrases stand in many clean documents.
    """
    telling = benchmark.where(F.size(words_of(F.col("text"))) >= min_words)
    leaks = benchmark_leaks(docs, telling).where("doc_id IS NOT NULL").select("doc_id").distinct()
    return packed(docs).withColumn("doc_id", F.col("row.doc_id")).join(leaks, "doc_id", "left_anti").select("row.*")
