"""Merkle manifest of a dataset: one digest that stands for all rows, and a proof for each row.

The rows of each group (such as a language) are the leaves of a binary hash tree in a
fixed order, and the groups' roots are the leaves of one more tree.  Nodes are stored by
digest with their descendants a few levels down, so a proof is found by going
down from the root, whatever the number of rows.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepflow.llm.common import broadcast_if_small, packed, stored

#: Levels between a stored node and its stored descendants, at most.
LEVELS = 12
#: Bytes of one step of a proof: the side of the sibling (0 none, 1 left, 2 right) and its digest.
STEP = 33
SEGMENT = "tree string, height int, place bigint, child binary, above bigint, digest binary, path binary"


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lowercase hex) of a row: each value as its length in bytes, a colon and its text; a null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def _segments(height: Column) -> Column:
    """Into how many segments a tree's levels are cut."""
    return F.greatest(F.lit(1), F.ceil(height / LEVELS)).cast("int")


def _cut(height: Column, k: int) -> Column:
    """The level, counted from the leaves, at which segment ``k`` begins."""
    return F.floor(height * k / _segments(height)).cast("int")


def _up(place: Column, levels: Column) -> Column:
    """Position of a node's ancestor so many levels up."""
    return F.call_function("shiftright", place, levels)


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` (tree, digest, ...) with their rank in the tree, from 0, and the tree's height.

    Sorted over the whole cluster, so that one large tree is spread over many tasks.
    """
    by = [F.col(c).asc_nulls_first() for c in ["tree", *order, "digest"]]
    rows = leaves.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    rows = stored(rows, "manifest-leaves").withColumn("task", F.shiftright("at", 33))
    sizes = rows.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    in_tree = "PARTITION BY tree"
    sizes = sizes.select(
        "tree",
        "task",
        (F.expr(f"sum(n) OVER ({in_tree} ORDER BY task)") - F.col("n") - F.col("first")).alias("shift"),
        F.expr(f"sum(n) OVER ({in_tree})").alias("leaves"),
    )
    height = F.when(F.col("leaves") == 1, 0).otherwise(F.length(F.bin(F.col("leaves") - 1)))
    rows = rows.join(sizes, ["tree", "task"]).withColumns({"rank": F.col("at") + F.col("shift"), "height": height})
    return rows.drop("at", "task", "shift", "leaves")


def _segment(rows: pd.DataFrame) -> pd.DataFrame:
    """Hash the nodes below one node, and note every one's siblings on the way up."""
    rows = rows.sort_values("place")
    nodes, levels = list(rows["child"]), int(rows["levels"].iloc[0])
    paths = [[] for _ in nodes]
    for level in range(levels):
        texts = [n.hex().encode() for n in nodes]
        steps = [(b"\1" + nodes[i - 1]) if i % 2 else (b"\2" + nodes[i + 1]) if i + 1 < len(nodes) else bytes(STEP) for i in range(len(nodes))]
        for i, path in enumerate(paths):
            path.append(steps[i >> level])
        nodes = [hashlib.sha256(b"".join(texts[i : i + 2])).digest() for i in range(0, len(nodes), 2)]
    rows = rows.assign(digest=nodes[0], path=[b"".join(p) for p in paths])
    return rows[[x.split()[0] for x in SEGMENT.split(", ")]]


def _grown(ranked: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The stored segments of all trees, lowest first, and the root (tree, digest) of each."""
    height = F.col("height")
    nodes = ranked.select("tree", "height", F.col("rank").alias("place"), F.col("digest").alias("child"))
    segments, roots = [], []
    for k in range(ranked.agg(F.max(_segments(height))).first()[0] or 1):
        levels = _cut(height, k + 1) - _cut(height, k)
        below = nodes.where(_segments(height) > k).withColumn("levels", levels).withColumn("above", _up(F.col("place"), F.col("levels")))
        segments.append(stored(below.groupBy("tree", "above").applyInPandas(_segment, SEGMENT), "manifest-nodes"))
        tops = segments[k].where(F.call_function("shiftleft", "above", levels) == F.col("place"))  # the first of those below each
        nodes = tops.select("tree", "height", F.col("above").alias("place"), F.col("digest").alias("child"))
        roots.append(tops.where(_segments(height) == k + 1).select("tree", "digest"))
    top = roots[0]
    for more in roots[1:]:
        top = top.union(more)
    return segments, top


def _descended(requests: DataFrame, segments: list[DataFrame]) -> DataFrame:
    """Follow ``requests`` (tree, rank, height, node, path, ...) from the ``node`` at the top down to their leaves.

    The digits of the rank choose the child; the children not chosen are put before the path
    collected so far, since a proof starts at the leaf.
    """
    state = None
    for k in reversed(range(len(segments))):
        begin = requests.where(_segments(F.col("height")) == k + 1)
        state = (begin if state is None else state.union(begin)).withColumn("place", _up(F.col("rank"), _cut(F.col("height"), k)))
        below = segments[k].select("tree", "place", F.col("digest").alias("node"), "child", F.col("path").alias("others"))
        state = state.join(below, ["tree", "node", "place"]).withColumn("path", F.concat("others", "path")).withColumn("node", F.col("child")).select(*requests.columns)
    return state


def build_manifest(rows: DataFrame, digest: Column, group: str, order: str, carry: list[str] = ()) -> DataFrame:
    """Proofs that each of the ``rows`` belongs to the dataset.

    ``digest`` is a row's own digest (see :func:`row_digest`).  Rows are put in
    trees by their ``group`` and sorted there by ``order``, nulls first; rows
    alike in both are sorted by digest.  Returns ``order``, ``carry``, leaf, subroot (of
    the group), root (of the dataset) and proof (see :func:`folded`), one row for each given.
    """
    source = packed(rows.withColumn("own digest", digest))
    tree = F.coalesce(F.concat(F.lit("="), F.col("row")[group].cast("string")), F.lit(""))  # null first
    leaves = stored(source.select(tree.alias("tree"), F.struct(*[F.col("row")[c].alias(c) for c in (order, *carry)]).alias("kept"), F.unhex(F.col("row")["own digest"]).alias("digest")), "manifest-rows")
    ranked = stored(_ranked(leaves.withColumn("key", F.col("kept")[order]), ["key"]).drop("key"), "manifest-ranks")
    segments, subroots = _grown(ranked)
    groups = stored(_ranked(subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("group")), ["group"]), "manifest-groups")
    upper, root = _grown(groups)
    of_group = groups.join(root.select("tree", F.col("digest").alias("root")), "tree").select("tree", "group", "rank", "height", F.col("digest").alias("subroot"), "root", F.col("root").alias("node"), F.lit(b"").alias("path"))
    of_group = stored(_descended(of_group, upper).select(F.col("group").alias("tree"), "subroot", "root", F.col("node"), "path"), "manifest-subroots")
    requests = ranked.join(broadcast_if_small(of_group, 1024), "tree").select("tree", "kept", "rank", "height", "digest", "subroot", "root", "node", "path")
    text = lambda c: F.lower(F.hex(c)).alias(c if c != "digest" else "leaf")
    return _descended(requests, segments).select("kept.*", text("digest"), text("subroot"), text("root"), F.col("path").alias("proof"))


def _steps(proof: Column) -> Column:
    """The steps of a proof, leaf first."""
    count = (F.octet_length(proof) / STEP).cast("int")
    return F.when(count == 0, F.array().cast("array<binary>")).otherwise(F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(proof, i * STEP + 1, F.lit(STEP))))


def _sibling(step: Column) -> Column:
    """Digest of the sibling in hex; empty where a node has none."""
    return F.when(F.substring(step, 1, 1) == F.lit(b"\0"), "").otherwise(F.lower(F.hex(F.substring(step, 2, STEP - 1))))


def siblings(proof: Column) -> Column:
    """Digests that a proof holds, from the leaf up, as one text."""
    return F.array_join(F.transform(_steps(proof), _sibling), "")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to; it equals the dataset's only if the row is unchanged."""

    def up(node: Column, step: Column) -> Column:
        left = F.substring(step, 1, 1) == F.lit(b"\1")
        return F.sha2(F.when(left, F.concat(_sibling(step), node)).otherwise(F.concat(node, _sibling(step))), 256)

    return F.aggregate(_steps(proof), leaf, up)
