"""Near-duplicate documents by SimHash and a Gray-order hierarchical index."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.llm.common import packed
from prepflow.llm.components import connected_components
from prepflow.session import read_table

#: Groups of the index that all executors hold a summary of (24 bytes each).
MAX_GROUPS = 16_384
#: Fingerprints of a group at least, and children of an upper node.
LEAST_GROUP, FANOUT = 1024, 32
#: Shingles whose bits are counted at once, which bounds memory for very long texts.
_BLOCK = 65_536


def _fingerprint(text: str | None, size: int) -> int:
    """The majority bits of the XXH64 hashes of all ``size``-word shingles, as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= size:
        return int(np.uint64(xxhash.xxh64_intdigest(joined, 42)).astype(np.int64))
    edges = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) + 1 for w in words], out=edges[1:])
    starts, ends = edges[: len(words) - size + 1].tolist(), (edges[size:] - 1).tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), _BLOCK):
        hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def fingerprint(text: Column, size: int = 3) -> Column:
    """64-bit SimHash of a text over runs of ``size`` words.

    ASCII letters are lower-cased and words are what ASCII white space
    separates.  A text of fewer words is one shingle; one without words
    (or null) has the fingerprint zero.
    """

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(x, size) for x in texts], dtype="int64")

    return of(text)


def gray_rank(value: Column) -> Column:
    """Position of a bit pattern in the Gray order, in which neighbours differ by one bit.

    The sign bit is flipped so that signed comparison follows the unsigned rank.
    """
    for k in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, k))
    return value.bitwiseXOR(F.lit(-(2**63)))


def _shared(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run that begins at ``starts``: the bits on which all its values agree, and their pattern."""
    ones, zeros = np.bitwise_and.reduceat(values, starts), np.bitwise_and.reduceat(~values, starts)
    return ones | zeros, ones


def _pairs(probes: np.ndarray, members: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (probe, member) of all pairs that differ in at most ``bits`` bits.

    ``members`` are in Gray order.  Upper nodes hold the bits that their runs
    share; a probe enters a node only while the differences on those bits stay
    within the limit, so whole runs drop out after one comparison.
    """
    if not len(probes) or not len(members):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    steps = [FANOUT**k for k in range(1, 1 + max(1, math.ceil(math.log(max(len(members), 2), FANOUT)) - 1))]
    levels = [(s, *_shared(members, np.arange(0, len(members), s))) for s in reversed(steps)]
    found = []
    for at in range(0, len(probes), 2048):
        part = probes[at : at + 2048]
        top = len(levels[0][1])
        probe, node = np.repeat(np.arange(len(part)), top), np.tile(np.arange(top), len(part))
        for k, (step, mask, pattern) in enumerate(levels):
            near = np.bitwise_count((part[probe] ^ pattern[node]) & mask[node]) <= bits
            probe, node = probe[near], node[near]
            below = levels[k + 1][0] if k + 1 < len(levels) else 1
            count = math.ceil(len(members) / below)
            child = (node[:, None] * (step // below) + np.arange(step // below)).ravel()
            probe = np.repeat(probe, step // below)[child < count]
            node = child[child < count]
        near = np.bitwise_count(part[probe] ^ members[node]) <= bits
        found.append((probe[near] + at, node[near]))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def near_pairs(prints: DataFrame, bits: int = 2) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints (column fingerprint) that differ in at most ``bits`` bits.

    Fingerprints are sorted by Gray rank over the whole cluster and cut into
    groups of neighbours.  Every executor gets the groups' shared bit patterns
    (at most a few hundred KB) and sends fingerprints only to the groups whose
    pattern they can still match; the index inside a group does the rest.
    """
    prints = prints.select("fingerprint").distinct()
    size = max(LEAST_GROUP, math.ceil(prints.count() / MAX_GROUPS))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = np.zeros(0, np.int64)
        for last, batch in [*((False, b["fingerprint"].to_numpy()) for b in batches), (True, rest)]:
            rest = np.concatenate([rest, batch])
            while len(rest) >= size or last and len(rest):
                run, rest = rest[:size], rest[size:]
                mask, pattern = _shared(run, np.array([0]))
                yield pd.DataFrame({"group_id": run[:1], "mask": mask, "pattern": pattern, "members": [run]})

    groups = (
        prints.repartitionByRange(gray_rank(F.col("fingerprint")))
        .sortWithinPartitions(gray_rank(F.col("fingerprint")))
        .mapInPandas(cut, "group_id bigint, mask bigint, pattern bigint, members array<bigint>")
        .checkpoint()
    )
    top = groups.select("group_id", "mask", "pattern").toPandas()
    shared = prints.sparkSession.sparkContext.broadcast(tuple(top[c].to_numpy(np.int64) for c in top.columns))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, masks, patterns = shared.value
        for batch in batches:
            for own, mask, pattern, members in zip(batch["group_id"], batch["mask"], batch["pattern"], batch["members"]):
                near = np.bitwise_count((patterns ^ pattern) & masks & mask) <= bits
                for k in np.flatnonzero(near & (ids >= own)):
                    out = members[np.bitwise_count((members ^ patterns[k]) & masks[k]) <= bits]
                    if len(out):
                        yield pd.DataFrame({"group_id": ids[k : k + 1], "probes": [out]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for probes, members in zip(batch["probes"], batch["members"]):
                p, m = _pairs(np.asarray(probes), np.asarray(members), bits)
                a, b = np.asarray(probes)[p], np.asarray(members)[m]
                yield pd.DataFrame({"a": a[a != b], "b": b[a != b]})

    return (
        groups.mapInPandas(send, "group_id bigint, probes array<bigint>")
        .join(groups.select("group_id", "members"), "group_id")
        .select("probes", "members")
        .mapInPandas(search, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, size: int = 3, bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``bits``
    bits; component_id is the smallest doc_id reachable over links, the
    document's own included.  Texts without words share the fingerprint zero and are
    linked like any other.  Null ids are never a component's id, unless no
    member has one.  Repeated rows are kept.
    """
    marked = docs.select("doc_id", fingerprint(F.col("text"), size).alias("fingerprint")).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_pairs(classes, bits)).withColumnRenamed("node", "fingerprint")
    merged = classes.join(roots, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = merged.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = merged.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its SimHash and the smallest id among its near copies."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows without an id have nothing to be told apart by and all stay.  Rows that
    repeat the kept id stay as well.
    """
    found = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    rows = packed(docs).withColumn("doc_id", F.col("row.doc_id"))
    return rows.join(found, "doc_id", "left_anti").select("row.*")
