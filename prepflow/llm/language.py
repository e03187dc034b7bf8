"""Identify the language of texts with Bloom filters that hold all languages at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.llm.common import fold_of, hashed_share
from prepflow.session import read_table

#: Letters of an n-gram, slots of the filters, hash functions, and characters worked on at once.
SIZE, SLOTS, HASHES, BLOCK = 3, 2**20, 3, 1_000_000
_letters: np.ndarray | None = None


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the letter n-grams of all texts, the text each comes from, and the letters of each text.

    Whatever is no letter counts as a blank, and n-grams without letters are left out.
    """
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    codes = np.frombuffer("".join(f"  {t} " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 3 for t in texts])
    letter = _letters[codes]
    codes = np.where(letter, codes, 32).astype(np.uint64)
    gram = codes[2:] | codes[1:-1] << np.uint64(21) | codes[:-2] << np.uint64(42)
    # n-grams with a letter in the middle or at the end, within one text
    use = (letter[1:-1] | letter[2:]) & (owner[2:] == owner[:-2])
    return gram[use], owner[2:][use], np.bincount(owner[letter], minlength=len(texts))


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    mixed = (grams ^ grams >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return [(mixed >> np.uint64(20 * k + 1)) % np.uint64(SLOTS) for k in range(HASHES)]


def _blocks(texts: pd.Series) -> Iterator[tuple[list[int], list[str]]]:
    """Positions and pieces of the texts, about BLOCK characters at a time; pieces overlap by SIZE - 1."""
    rows, parts, total = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(len(text or ""), 1), BLOCK):
            piece = (text or "")[at : at + BLOCK + SIZE - 1].lower()
            rows.append(i), parts.append(piece)
            total += len(piece)
            if total >= BLOCK:
                yield rows, parts
                rows, parts, total = [], [], 0
    if rows:
        yield rows, parts


class LanguageModel:
    """Bit-sliced Bloom filters: bit k % 64 of a slot in row k // 64 belongs to the filter of ``languages[k]``."""

    def __init__(self, languages: list[str], filters: np.ndarray) -> None:
        self.languages, self.filters = languages, filters
        bits = [(filters[k // 64], np.uint64(1) << np.uint64(k % 64)) for k in range(len(languages))]
        self.false = np.array([np.count_nonzero(row & b) / SLOTS for row, b in bits]) ** HASHES

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language and score (its share of all languages' matches) of each text."""
        n, k = len(texts), len(self.languages)
        found, grams_of, letters = np.zeros((n, k)), np.zeros(n), np.zeros(n)
        for rows, parts in _blocks(texts):
            grams, owner, count = _grams(parts)
            where = np.asarray(rows)
            slots = _slots(grams)
            np.add.at(letters, where, count)
            np.add.at(grams_of, where, np.bincount(owner, minlength=len(parts)))
            for j in range(k):
                if j % 64 == 0:
                    masks = np.bitwise_and.reduce([self.filters[j // 64][s] for s in slots])
                np.add.at(found[:, j], where, np.bincount(owner, (masks >> np.uint64(j % 64)) & np.uint64(1), minlength=len(parts)))
        if not k:
            return pd.DataFrame({"lang_pred": ["und"] * n, "score": np.zeros(n)})
        right = np.maximum((found - grams_of[:, None] * self.false) / (1 - self.false), 0)
        best = right.argmax(axis=1)
        score = right[np.arange(n), best] / np.maximum(right.sum(axis=1), 1e-9)
        names = np.array(self.languages, dtype=object)[best]
        return pd.DataFrame({"lang_pred": np.where(letters > 0, names, "und"), "score": np.where(letters > 0, np.minimum(score, 1.0), 0.0)})


def fit_languages(docs: DataFrame, max_rows: int = 8_000) -> LanguageModel:
    """Learn the n-grams of each language from ``docs`` (doc_id, text, lang).

    At most about ``max_rows`` documents, chosen by a hash of their id, are read.  A language's filter holds the n-grams that are about as frequent there as in the
    language that uses them most.  Rows with a null text or language teach nothing.
    """
    docs = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    docs = docs.where(hashed_share(F.col("doc_id"), min(1.0, max_rows / max(docs.count(), 1))))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for _, parts in _blocks(rows["text"]):
                    gram, n = np.unique(_grams(parts)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n})

    counts = docs.select("text", "lang").mapInPandas(count, "lang string, gram bigint, n bigint")
    table = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).where("n > 2").toPandas()
    languages = sorted(table["lang"].unique())
    table["share"] = table["n"] / table.groupby("lang")["n"].transform("sum")
    table = table[table["share"] >= 0.5 * table.groupby("gram")["share"].transform("max")]
    filters = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    for k, lang in enumerate(languages):
        for slots in _slots(table.loc[table["lang"] == lang, "gram"].to_numpy(np.int64).astype(np.uint64)):
            np.bitwise_or.at(filters[k // 64], slots, np.uint64(1) << np.uint64(k % 64))
    return LanguageModel(languages, filters)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score (0 to 1).

    Learns from documents outside the held-out fold.  Null texts and texts without a letter are ``und`` with score 0.
    """
    held = F.coalesce(fold_of(F.col("doc_id")) == 0, F.lit(False))
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(docs.where(~held)))

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return model.value.predict(texts)

    return docs.select("doc_id", held.alias("held_out"), predicted("text").alias("p")).select("doc_id", "held_out", "p.*")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, sf_dir, "documents"))
