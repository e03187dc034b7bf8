"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_minimum(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang neighbours of every node on the smallest of them.

    With ``both_ways`` only the larger neighbours of a node move, otherwise the
    node and its smaller neighbours do.  Alternating the two keeps components
    and ends in stars.  Rows are (a, b) with a > b.
    """
    seen = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    least = seen.groupBy("a").agg(F.min("b").alias("low"))
    least = least.select("a", F.least("a", "low").alias("low"))
    moved = seen.join(least, "a")
    if both_ways:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    kept = moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return kept.union(least.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b), the root being its component's smallest node.

    Each round is two joins and two aggregations over the remaining links, and
    the number of rounds grows with the logarithm of the longest chain.  Rounds
    are checkpointed, so that a lost executor repeats one round at most.
    Links with a null end or from a node to itself are ignored.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = found
        edges = _towards_minimum(_towards_minimum(edges, True), False).checkpoint()
