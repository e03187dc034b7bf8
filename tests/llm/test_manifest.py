"""The Merkle manifest against a tree hashed by hand, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from prepflow.llm import manifest

ROWS = "id bigint, lang string, text string, tree string, digest string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def by_hand(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a binary tree, and the siblings of every leaf on the way up."""
    nodes, proofs, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for i, proof in enumerate(proofs):
            other = at[i] ^ 1
            proof += nodes[other : other + 1]
            at[i] //= 2
        nodes = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs_match_a_tree_hashed_by_hand(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(i, lang, f"é text {i}", "t", "d") for lang, n in (("en", 21), ("de", 8), ("Zz", 1), (None, 3), ("", 2)) for i in range(n)]
    rows += [(None, "en", None, None, None), (5, "en", "é text 5", "t", "d"), (900, "fr", "", "t", "d")]
    table = spark.createDataFrame(rows, ROWS).repartition(5)
    digest = manifest.row_digest(F.col("id"), F.col("text"))
    found = manifest.build_manifest(table.withColumn("row", F.lit(1)), digest, "lang", "id", carry=["text"])
    found = found.withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).withColumn("all", manifest.siblings(F.col("proof")))
    found = found.withColumn("forged", manifest.folded(F.sha2(F.lit("other"), 256), F.col("proof"))).collect()

    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, lang, text, *_ in rows:
        groups.setdefault(lang, []).append((i is not None, i or 0, sha(part(i) + part(text))))
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = [by_hand([leaf for *_, leaf in sorted(groups[lang])]) for lang in langs]
    root, upper = by_hand([t[0] for t in trees])
    want = sorted((leaf, subroot, root, "".join(proof + above)) for lang, (subroot, proofs), above in zip(langs, trees, upper) for (*_, leaf), proof in zip(sorted(groups[lang]), proofs))
    got = sorted((r.leaf, r.subroot, r.root, r.all) for r in found)
    assert got == want
    assert all(r.folded == r.root != r.forged for r in found)


def test_manifest_of_one_row_and_of_none(spark):
    table = spark.createDataFrame([(1, "en", "one", "t", "d")], ROWS)
    build = lambda rows: manifest.build_manifest(rows, manifest.row_digest(F.col("text")), "lang", "id")
    only = build(table).withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).first()
    assert only.leaf == only.subroot == only.root == only.folded == sha("3:one") and only.proof == b""
    assert build(table.limit(0)).count() == 0
