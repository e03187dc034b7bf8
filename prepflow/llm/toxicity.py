"""Score documents for toxicity with gradient-boosted trees over dense text features."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.llm.common import fold_of, hashed_share, packed
from prepflow.session import read_table

#: Pronouns that address the reader, in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine euch ihr tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros tus".split()
_WORDS = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[a-z][0-9@$*#%!]+[a-z]")
_UPPER, _LETTER, _MARKS, _SIGNS = ([c for c in range(128) if test(chr(c))] for test in (str.isupper, str.isalpha, "!?".__contains__, "@$*#%&".__contains__))


def _terms(text: Column) -> Column:
    """The distinct words of a text and, marked by an asterisk, the first four and five letters of longer ones."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))
    stem = lambda k: F.transform(F.filter(words, lambda w: F.length(w) > k), lambda w: F.concat(F.substring(w, 1, k), F.lit("*")))
    return F.array_distinct(F.concat(words, stem(4), stem(5)))


def learn_lexicon(labelled: DataFrame, size: int = 400) -> set[str]:
    """At most ``size`` terms that toxic documents (column label) hold far more often than others."""
    toxic, total = labelled.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    share = toxic / max(total, 1)
    expected = F.col("n") * share
    found = (
        labelled.select("label", F.explode_outer(_terms(F.col("text"))).alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
        .where((F.length("term") > 1) & (F.col("toxic") >= max(5, 0.01 * toxic)) & (F.col("toxic") >= 0.7 * F.col("n")))
        .orderBy(((F.col("toxic") - expected) / F.sqrt(expected)).desc(), "term")
        .limit(size)
    )
    return {x.term for x in found.collect()}


def _features(text: str | None, lexicon: set[str], second: set[str]) -> list[float]:
    lower = (text or "").lower()
    words = _WORDS.findall(lower)
    hits = [i for i, w in enumerate(words) if w in lexicon or w[:4] + "*" in lexicon and len(w) > 4 or w[:5] + "*" in lexicon and len(w) > 5]
    near = sum(not second.isdisjoint(words[max(0, i - 5) : i + 6]) for i in hits)
    bytes_ = np.bincount(np.frombuffer((text or "").encode(), np.uint8), minlength=256)
    n, size = max(len(words), 1), max(int(bytes_.sum()), 1)
    return [
        len(hits) / n,
        math.log1p(len(hits)),
        near / n,
        bytes_[_UPPER].sum() / max(int(bytes_[_LETTER].sum()), 1),
        bytes_[_MARKS].sum() / size,
        bytes_[_SIGNS].sum() / size,
        sum(1 for _ in _DISGUISED.finditer(lower)) / n,
    ]


def dense_features(text: Column, lexicon: set[str]) -> Column:
    """Per text: share and number (log) of lexicon words, share near a second-person pronoun, rates of capitals,
    of exclamation and question marks, of disguising signs, and of words with signs or digits inside."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        second = set(SECOND_PERSON)
        return pd.Series([_features(x, lexicon, second) for x in texts])

    return of(text)


class ToxicityModel:
    """Lexicon, trees and calibration; without both labels among the training rows, a constant score."""

    def __init__(self, lexicon: set[str], trees, calibration, base: float) -> None:
        self.lexicon, self.trees, self.calibration, self.base = lexicon, trees, calibration, base

    def score(self, rows: DataFrame, text: str) -> DataFrame:
        """``rows`` with a column toxicity from 0 to 1 for the text column; they must not have the columns features to prediction of Spark ML."""
        if self.trees is None:
            return rows.withColumn("toxicity", F.lit(self.base))
        marked = rows.withColumn("features", array_to_vector(dense_features(F.col(text), self.lexicon)))
        marked = self.trees.transform(marked).withColumn("raw", vector_to_array("probability")[1]).drop("prediction")
        scored = self.calibration.transform(marked)
        return scored.select(*rows.columns, F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("toxicity"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most about ``max_rows`` labelled documents, chosen by a hash of their id, are
    used.  Four fifths of them grow the trees and the rest calibrate their scores.
    Rows with a null id or label teach nothing.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("double").alias("label"))
    chosen = labels.where(hashed_share(F.col("doc_id"), min(1.0, max_rows / max(labels.count(), 1))))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").checkpoint()
    lexicon = learn_lexicon(rows)
    known = rows.select("label", (fold_of(F.concat(F.lit("c"), F.col("doc_id"))) == 0).alias("held"), array_to_vector(dense_features(F.col("text"), lexicon)).alias("features")).coalesce(4).checkpoint()
    counts = {(x.held, x.label): x["count"] for x in known.groupBy("held", "label").count().collect()}
    if len(counts) < 4:
        total = sum(counts.values())
        return ToxicityModel(lexicon, None, None, sum(n for (_, label), n in counts.items() if label) / total if total else 0.0)
    trees = GBTClassifier(maxIter=12, maxDepth=3, seed=7).fit(known.where("NOT held"))
    raw = trees.transform(known.where("held")).select("label", vector_to_array("probability")[1].alias("raw"))
    return ToxicityModel(lexicon, trees, IsotonicRegression(featuresCol="raw", labelCol="label").fit(raw), 0.0)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from a score of 0.5).

    Learns from labelled documents outside the held-out fold.  Null and empty texts are scored as texts without words.
    """
    held = F.coalesce(fold_of(F.col("doc_id")) == 0, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held))
    scored = model.score(docs.select("doc_id", "text"), "text")
    return scored.select("doc_id", held.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those whose toxicity reaches ``threshold``."""
    rows = packed(docs, "document").withColumn("text", F.col("document.text"))
    return fit_toxicity(docs, labels).score(rows, "text").where(F.col("toxicity") < threshold).select("document.*")
