"""Exact copies of whole texts: counting quotient filters find repeated fingerprints, bytes decide."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.llm.common import packed, stored
from prepflow.session import read_table

#: Fingerprints in one filter of a partition, and about as many in a part of the merged filter.
FILTER_SIZE = 2**20
#: A key held by more than this share of all rows is hot, so there are fewer than 4,096 hot keys.
HOT_SHARE = 1 / 4096
FILTER = "part bigint, quotient_bits int, occupied binary, run_ends binary, remainders binary, counts binary"


def _filter(prints: np.ndarray, counts: np.ndarray, part_bits: int) -> tuple:
    """Counting quotient filter of sorted, distinct fingerprints that share their first ``part_bits`` bits.

    The next bits are the quotient, one for about every fingerprint.  A bitmap
    tells which quotients occur, another where the run of each ends, and the runs
    hold the sorted remainders (as few bytes as they need) with their counts.
    """
    quotient_bits = max(1, int(len(prints) - 1).bit_length())
    rest = 64 - part_bits - quotient_bits
    quotients = (prints << np.uint64(part_bits)) >> np.uint64(64 - quotient_bits)
    occupied = np.zeros(2**quotient_bits, bool)
    occupied[quotients] = True
    ends = np.append(quotients[1:] != quotients[:-1], True)
    remainders = (prints & np.uint64(2**rest - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-rest // 8)]
    return quotient_bits, np.packbits(occupied).tobytes(), np.packbits(ends).tobytes(), remainders.tobytes(), counts.astype("<u4").tobytes()


def _entries(part: int, part_bits: int, quotient_bits: int, occupied: bytes, run_ends: bytes, remainders: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of a filter and their counts, exactly as they went in."""
    number = np.frombuffer(counts, "<u4").astype(np.int64)
    ends = np.unpackbits(np.frombuffer(run_ends, np.uint8), count=len(number)).astype(np.int64)
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(occupied, np.uint8)))[np.cumsum(ends) - ends]
    rest = 64 - part_bits - quotient_bits
    wide = np.zeros((len(number), 8), np.uint8)
    wide[:, : -(-rest // 8)] = np.frombuffer(remainders, np.uint8).reshape(len(number), -1)
    first = np.uint64(part << (64 - part_bits) if part_bits else 0)
    return first | quotients.astype(np.uint64) << np.uint64(rest) | wide.view("<u8").ravel(), number


def _merged(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, with the sum of their counts; stable sorting merges sorted runs."""
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    starts = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])) if len(prints) else np.zeros(0, np.int64)
    return prints[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """(key, copies) of every 64-bit value in ``prints`` (one column, key) that occurs more than once.

    Every partition builds counting quotient filters, cut by the values' first
    bits into parts; the filters of a part are merged in the order of their remainders.
    A value takes one entry in each filter, however often it occurs.
    """
    part_bits = max(0, int(prints.count() // FILTER_SIZE).bit_length())

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch["key"].to_numpy(np.int64).view(np.uint64))
            size += len(batch)
            if size >= FILTER_SIZE:
                yield parts(np.concatenate(waiting))
                waiting, size = [], 0
        if size:
            yield parts(np.concatenate(waiting))

    def parts(values: np.ndarray) -> pd.DataFrame:
        values, counts = _merged(values, np.ones(len(values), np.int64))
        part = (values >> np.uint64(64 - part_bits)).astype(np.int64) if part_bits else np.zeros(len(values), np.int64)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        rows = [(part[a], *_filter(values[a:b], counts[a:b], part_bits)) for a, b in zip(starts, [*starts[1:], len(values)])]
        return pd.DataFrame(rows, columns=[x.split()[0] for x in FILTER.split(", ")])

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        found = [_entries(row[0], part_bits, *row[1:]) for row in filters.itertuples(index=False)]
        values, counts = _merged(np.concatenate([v for v, _ in found]), np.concatenate([c for _, c in found]))
        return pd.DataFrame({"key": values[counts > 1].view(np.int64), "copies": counts[counts > 1]})

    return prints.mapInPandas(build, FILTER).groupBy("part").applyInPandas(merge, "key bigint, copies bigint")


def _looked_up(rows: DataFrame, key: Column, table: DataFrame, total: int) -> DataFrame:
    """``rows`` with the entries of ``table`` (key, copies, ...) for their keys, null where there is none.

    Rows with a hot key meet it by broadcast (there are fewer than 1 / HOT_SHARE such
    keys); the others are shuffled, and the rows already served are spread evenly meanwhile.
    """
    values = [c for c in table.columns if c != "key"]
    hot = F.broadcast(table.where(F.col("copies") > total * HOT_SHARE).select(F.col("key").alias("hot_key"), F.struct(*values).alias("hot")))
    rest = table.where(F.col("copies") <= total * HOT_SHARE).select(F.col("key").alias("rest_key"), F.lit(0).cast("bigint").alias("rest_spread"), F.struct(*values).alias("rest"))
    served = F.col("hot").isNotNull()
    rows = rows.join(hot, key == F.col("hot_key"), "left").withColumns(
        {"open_key": F.when(~served, key), "spread": F.when(served, F.xxhash64("doc_id")).otherwise(0)}
    )
    found = rows.join(rest, (F.col("open_key") == F.col("rest_key")) & (F.col("spread") == F.col("rest_spread")), "left")
    return found.withColumn("found", F.coalesce("hot", "rest")).drop("hot_key", "hot", "open_key", "spread", "rest_key", "rest_spread", "rest")


def _marked(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (document) with the columns that :func:`exact_copies` describes."""
    rows = packed(docs, "document").select("document", F.col("document.doc_id").alias("doc_id"), F.coalesce("document.text", F.lit("")).alias("body"))
    prints = rows.select(F.xxhash64("body").alias("key"))
    total = rows.count()
    repeated = stored(repeated_fingerprints(prints), "repeated-fingerprints")
    suspects = _looked_up(rows.select("doc_id", "body"), F.xxhash64("body"), repeated, total).where("found IS NOT NULL")
    # Grouping by the text itself compares bytes, and each task sends a text once.
    groups = suspects.groupBy("body").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies")).where("copies > 1")
    groups = stored(groups.select(F.sha2("body", 256).alias("key"), "copies", "keep_id"), "exact-copies")
    found = _looked_up(rows.select("document", "doc_id", F.sha2("body", 256).alias("text_sha256")), F.col("text_sha256"), groups, total)
    keep_id = F.when(F.col("found").isNull(), F.col("doc_id")).otherwise(F.col("found.keep_id"))
    return found.select("document", "doc_id", keep_id.alias("keep_id"), F.coalesce("found.copies", F.lit(1)).cast("bigint").alias("group_size"), keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def exact_copies(docs: DataFrame) -> DataFrame:
    """Which of the ``docs`` (doc_id, text) have the same text, byte for byte.

    One row per document: doc_id, keep_id (the largest id of its group, whose row
    stays), group_size, kept, text_sha256.  A null text counts as empty.  Rows
    without an id stay only if no row of their group has one.  Repeated
    rows with the same id and text are one document, and are marked alike.
    """
    return _marked(docs).drop("document")


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with all their columns, less the rows that :func:`exact_copies` doesn't keep."""
    return _marked(docs).where("kept").select("document.*")


def exact_document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return exact_copies(read_table(spark, sf_dir, "documents"))


#: Reference SQL (DuckDB) stating the same groups.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""
