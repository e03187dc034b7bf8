"""Ranked search for words: exact inner-product search in ball trees over sparse document vectors."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from prepflow.llm.common import stored
from prepflow.session import read_table

#: Documents of one ball tree, and of a leaf at most.
TREE_SIZE, LEAF_SIZE = 8192, 64
#: Characters of the items that are searched for at once.
ITEM_BLOCK = 4 * 2**20
VECTORS = "doc_id bigint, n bigint, terms binary, counts binary"
#: Every byte of a text: ASCII letters lower-cased, digits and all beyond ASCII as they are, the rest blank.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased."""
    return (text or b"").translate(_TERM_BYTES).split()


class _Ball:
    """Documents around a centroid, none farther away than ``radius``.

    Coordinates are impacts times the root of the term's weight.  A vector is
    held by its entries: ``row`` (of the document), ``term`` and ``value``.
    """

    def __init__(self, docs: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray, scale: np.ndarray) -> None:
        value, n = impact * scale[term], len(docs)
        total = np.bincount(term, value, len(scale)) / n
        self.terms = np.flatnonzero(total)
        self.centroid = total[self.terms]
        norms = np.bincount(row, value * value, n)
        away = norms - 2 * np.bincount(row, value * total[term], n) + self.centroid @ self.centroid
        # Rounding may make a distance too small; what is added is far beyond that error.
        self.radius = math.sqrt(max(away.max(), 0) + 1e-9 * (norms.max() + self.centroid @ self.centroid))
        self.children = None
        if n <= LEAF_SIZE:
            self.docs, self.term, self.impact = docs, term, impact
            self.starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            return
        # Two documents far apart, and the half of the others that lies nearer to each.
        apart = []
        for _ in range(2):
            far = int(away.argmax())
            pivot = np.zeros(len(scale))
            pivot[term[row == far]] = value[row == far]
            apart.append(np.bincount(row, value * pivot[term], n) - pivot @ pivot / 2)
            away = norms - 2 * apart[-1]
        right = np.zeros(n, bool)
        right[np.argsort(apart[0] - apart[1], kind="stable")[: n // 2]] = True
        self.children = []
        for side in (right, ~right):
            inside = side[row]
            self.children.append(_Ball(docs[side], (np.cumsum(side) - 1)[row[inside]], term[inside], impact[inside], scale))

    def most(self, query: np.ndarray, length: float) -> float:
        """A score that no document of the ball exceeds, rounded up."""
        return (self.centroid @ query[self.terms] + length * self.radius) * (1 + 1e-9) + 1


def _search(ball: _Ball, weights: np.ndarray, scaled: np.ndarray, best: list[tuple[int, int]], top: int) -> None:
    """Add a tree's documents to the ``best`` (a heap of score and negative id), nearest balls first.

    Balls whose bound is below the worst of the best are never opened.
    """
    length = float(np.sqrt(scaled @ scaled))
    queue, opened = [(-ball.most(scaled, length), 0, ball)], 1
    while queue:
        bound, _, ball = heapq.heappop(queue)
        if len(best) == top and -bound < best[0][0]:
            return
        if ball.children:
            for child in ball.children:
                heapq.heappush(queue, (-child.most(scaled, length), opened, child))
                opened += 1
            continue
        scores = np.add.reduceat(weights[ball.term] * ball.impact, ball.starts)
        for i in np.flatnonzero(scores >= (best[0][0] if len(best) == top else 1)):
            found = (int(scores[i]), -int(ball.docs[i]))
            if len(best) < top:
                heapq.heappush(best, found)
            elif found > best[0]:
                heapq.heapreplace(best, found)


def _vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and which of the numbered terms it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in batches:
            rows = []
            for text in batch["text"]:
                terms = terms_of(text)
                held = np.unique(np.fromiter((i for i in map(number, terms) if i is not None), np.int32), return_counts=True)
                rows.append((len(terms), held[0].tobytes(), held[1].astype(np.int32).tobytes()))
            yield pd.concat([batch[["doc_id"]].astype("Int64"), pd.DataFrame(rows, columns=["n", "terms", "counts"])], axis=1)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(read, VECTORS)


def _holders(vectors: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of the ``size`` numbered terms occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"]), np.int32), minlength=size)
        yield pd.DataFrame({"term": np.flatnonzero(total), "docs": total[total > 0]})

    found = vectors.select("terms").mapInPandas(count, "term int, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs")).toPandas()
    total = np.zeros(size, np.int64)
    total[found["term"].to_numpy(np.int64)] = found["docs"]
    return total


def _block(docs: DataFrame, items: list, top: int) -> DataFrame:
    """The best documents of each task for some items (item_id, text)."""
    wanted = [Counter(terms_of(i["text"])) for i in items]
    numbers = {t: k for k, t in enumerate(sorted(set().union(*wanted)))}
    vectors = stored(_vectors(docs, numbers), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in _holders(vectors, len(numbers)).tolist()], np.int64)
    queries = []
    for counts in wanted:
        term = np.array([numbers[t] for t in counts], np.int64)
        queries.append((term, weights[term] * np.array(list(counts.values()), np.int64)))
    shared = docs.sparkSession.sparkContext.broadcast((weights, queries))

    def grow(rows: pd.DataFrame) -> _Ball:
        terms = [np.frombuffer(t, np.int32) for t in rows["terms"]]
        row, count = np.repeat(np.arange(len(rows)), [len(t) for t in terms]), np.frombuffer(b"".join(rows["counts"]), np.int32).astype(np.int64)
        length = 25 + 75 * rows["n"].to_numpy(np.int64) * n_docs // n_terms
        impact = 1_000_000_000 * count // (1000 * count + 8 * length[row])
        return _Ball(rows["doc_id"].to_numpy(np.int64), row, np.concatenate(terms), impact, np.sqrt(shared.value[0]))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, queries = shared.value
        best, scale = [[] for _ in queries], np.sqrt(weights)
        for rows in _gathered(batches, TREE_SIZE):
            ball = grow(rows)
            exact, scaled = np.zeros(len(weights), np.int64), np.zeros(len(weights))
            for (term, weight), found in zip(queries, best):
                # Of a term's weight one root lies in the documents' coordinates, and the rest here.
                exact[term], scaled[term] = weight, np.divide(weight, scale[term], out=np.zeros(len(term)), where=scale[term] > 0)
                _search(ball, exact, scaled, found, top)
                exact[term], scaled[term] = 0, 0
        rows = [(k, -i, score) for k, found in enumerate(best) for score, i in found]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"])

    found = vectors.where("doc_id IS NOT NULL AND length(terms) > 0").mapInPandas(search, "item int, doc_id bigint, score bigint")
    first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ids = docs.sparkSession.createDataFrame([(k, i["item_id"]) for k, i in enumerate(items)], "item int, item_id bigint")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top).join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def _gathered(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The same rows in frames of about ``size`` rows."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += len(batch)
        if rows >= size:
            yield pd.concat(waiting, ignore_index=True)
            waiting, rows = [], 0
    if rows:
        yield pd.concat(waiting, ignore_index=True)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each of the ``items`` (item_id, text) by the words they share.

    Returns item_id, rank (from 1), doc_id and score, a whole number above 0.
    A term counts the more, the fewer documents hold it, the oftener it
    stands in the document, and the shorter the document is; a term that an item repeats counts each time.
    Ties go to the smaller doc_id.

    Documents become vectors over the terms of the items.  Each task builds ball trees of
    them and searches these for all items, which are taken in blocks of bounded size.
    Null texts hold no terms.  Documents without an id count for the weights, but are not
    returned.  Repeated documents are ranked each; repeated items once.
    """
    items = items.select("item_id", F.col("text").cast("binary").alias("text")).where("length(text) > 0").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_BLOCK
    found = None
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        ranked = _block(docs, part, top)
        found = ranked if found is None else found.union(ranked)
    return found


def documents_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents nearest in words to each benchmark item."""
    return rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


#: Reference SQL (DuckDB) stating the same ranking.
RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
  SELECT 'd' AS kind, doc_id AS id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents
  UNION ALL
  SELECT 'i', item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) FROM benchmark
),
counted AS (SELECT kind, id, term, count(*)::BIGINT AS tf FROM words GROUP BY ALL),
lengths AS (SELECT id, sum(tf)::BIGINT AS n FROM counted WHERE kind = 'd' GROUP BY id),
totals AS (SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS terms FROM lengths),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counted, totals WHERE kind = 'd' GROUP BY term),
scored AS (
  SELECT i.id AS item_id, d.id AS doc_id, sum(i.tf * w * ((1000000000 * d.tf) // (1000 * d.tf + 8 * (25 + (75 * n * docs) // terms))))::BIGINT AS score
  FROM counted i JOIN counted d ON i.kind = 'i' AND d.kind = 'd' AND i.term = d.term
  JOIN weights ON weights.term = i.term JOIN lengths ON lengths.id = d.id CROSS JOIN totals GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10"""
