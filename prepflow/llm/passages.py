"""Find short known texts inside long documents, with DataFrame functions only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepflow.llm.common import bound, broadcast_if_small, word_shingles, words_of

#: Sizes of one partition of the known texts differ by this factor at most.
_STEP = 1.5
#: Bytes of a candidate row, for the check before it is broadcast.
_CANDIDATE_BYTES = 64


def bands_for(share: float, miss: float) -> int:
    """Number of one-row MinHash bands that miss a text contained to ``share`` with probability ``miss`` at most.

    A window is at most _STEP * 1.5 times as long as the text, which bounds
    their Jaccard similarity from below.
    """
    similarity = share / (1.5 * _STEP + 1 - share)
    return math.ceil(math.log(miss) / math.log(1 - similarity))


def _order(shingle: Column, band: Column) -> Column:
    """Rank of a shingle hash in the band's own random order."""
    return shingle.bitwiseXOR(F.xxhash64(band))


def _text_shingles(words: Column, size: int) -> Column:
    return F.array_distinct(
        F.when(F.size(words) < size, F.array().cast("array<string>")).otherwise(
            F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.array_join(F.slice(words, i, size), " "))
        )
    )


def _find_short(rows: DataFrame, known: DataFrame, size: int) -> DataFrame | None:
    """Which known texts of fewer than ``size`` words the ``rows`` (row_key, doc_id, text) contain; None if there are none.

    The one shingle of such a text is as long as the text and is its own MinHash in
    every band, so each run of that many words is a window to look up.  The words found are
    then compared as text.
    """
    short = known.select("known_id", words_of(F.col("text")).alias("phrase")).where(F.size("phrase").between(1, size - 1))
    lengths = sorted(r[0] for r in short.select(F.size("phrase")).distinct().collect())  # fewer than ``size``
    if not lengths:
        return None
    whole = F.coalesce(*[F.when(F.size("phrase") == k, F.get(word_shingles(F.col("phrase"), k), F.lit(0))) for k in lengths])
    short = short.withColumn("shingle", whole).checkpoint()
    runs = lambda words: F.concat(
        *[F.transform(word_shingles(words, k), lambda h, at: F.struct(at.alias("at"), h.alias("shingle"))) for k in lengths]
    )
    places = rows.select("row_key", F.explode_outer(bound(words_of(F.col("text")), runs)).alias("p")).select("row_key", "p.at", "p.shingle")
    hits = (
        places.join(broadcast_if_small(short.select("known_id", "shingle", F.size("phrase").alias("length")), 32), "shingle")
        .groupBy("row_key", "known_id", "length").agg(F.min("at").alias("at"))
        .groupBy("row_key").agg(F.collect_list(F.struct("known_id", "length", "at")).alias("hits"))
        .checkpoint()
    )
    said = lambda words: F.transform("hits", lambda h: F.struct(h["known_id"].alias("known_id"), h["at"].alias("first_word"), F.slice(words, h["at"] + 1, h["length"]).alias("phrase")))
    read = rows.join(hits, "row_key").select("doc_id", F.explode(bound(words_of(F.col("text")), said)).alias("s"))
    return (
        read.select("doc_id", "s.*").join(short.select("known_id", "phrase"), ["known_id", "phrase"])
        .groupBy("doc_id", "known_id").agg(F.lit(1.0).alias("containment"), F.min("first_word").alias("first_word"))
    )


def find_contained(docs: DataFrame, known: DataFrame, size: int = 5, share: float = 0.8, miss: float = 1e-4) -> DataFrame:
    """Which of the ``known`` texts (known_id, text) the ``docs`` (doc_id, text) contain.

    Returns one row per document and known text of which at least ``share`` of
    the distinct ``size``-word shingles stand together in the document:
    doc_id, known_id, containment, first_word (the position, from 0, of the
    first window that holds it).

    Known texts are partitioned by their number of shingles.  For each
    partition a document is read as overlapping windows that are little longer
    than its texts, and a window is a candidate when it has the same MinHash as
    a text in at least one band.  Only windows that hold some text's minimum can
    collide, so signatures are computed for those alone.  Candidates are then
    compared shingle by shingle, as text.

    A text of fewer than ``size`` words must stand there whole.  ``known`` may have a
    column share with a higher one for some texts.

    Words are runs of letters and digits, without regard to case.  Texts without words,
    null texts and empty tables match nothing.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    short = _find_short(rows, known, size)
    own_share = F.coalesce("share", F.lit(0.0)) if "share" in known.columns else F.lit(0.0)
    bands = F.explode(F.sequence(F.lit(1), F.lit(bands_for(share, miss)))).alias("band")
    known = known.select(
        "known_id",
        F.greatest(F.lit(share), own_share).alias("least"),
        bound(words_of(F.col("text")), lambda words: _text_shingles(words, size)).alias("wanted"),
        bound(words_of(F.col("text")), lambda words: word_shingles(words, size)).alias("hashes"),
    )
    known = known.where(F.size("wanted") > 0).withColumn(
        "longest", F.floor(F.pow(F.lit(_STEP), F.floor(F.log(F.size("wanted")) / math.log(_STEP) + 1e-9) + 1)).cast("int")
    )
    minima = (
        known.select("known_id", "longest", "hashes", bands)
        .select("known_id", "longest", "band", F.explode_outer("hashes").alias("shingle"))
        .groupBy("known_id", "longest", "band")
        .agg(F.min_by("shingle", _order(F.col("shingle"), F.col("band"))).alias("shingle"))
        .checkpoint()
    )
    places = (
        # The outer form, since Spark would compute all shingles once more to skip documents without any.
        rows.select("row_key", bound(words_of(F.col("text")), lambda words: word_shingles(words, size)).alias("hashes"))
        .select("row_key", F.posexplode_outer("hashes").alias("at", "shingle"))
    )
    # Windows of length longest + half start at every multiple of half, so that two or three of them cover a place.
    half = F.ceil(F.col("longest") / 2).cast("int")
    hits = (
        places.join(broadcast_if_small(minima.select("shingle").distinct().checkpoint(), 32), "shingle", "left_semi")
        .join(broadcast_if_small(minima, _CANDIDATE_BYTES), "shingle")
        .select("row_key", "known_id", "longest", "band", "shingle", half.alias("half"), (F.col("at") / half).cast("int").alias("last"))
        .select("row_key", "known_id", "longest", "band", "shingle", "half", F.explode(F.sequence(F.greatest(F.col("last") - 2, F.lit(0)), "last")).alias("window"))
        .distinct()
        .checkpoint()
    )
    wanted = hits.groupBy("row_key", "half", "longest", "window").agg(F.collect_set(F.struct("known_id", "band", "shingle")).alias("found"))
    wanted = wanted.groupBy("row_key").agg(F.collect_list(F.struct("half", "longest", "window", "found")).alias("windows"))
    small = hits.count() * _CANDIDATE_BYTES <= 32 * 2**20
    read = rows.join(F.broadcast(wanted) if small else wanted, "row_key")
    cut = lambda words, w: F.struct(
        w["found"].alias("found"),
        (w["half"] * w["window"]).alias("first_word"),
        F.slice(words, w["half"] * w["window"] + 1, w["half"] + w["longest"] + size - 1).alias("signed"),
        F.slice(words, w["half"] * w["window"] + 1, 2 * (w["half"] + w["longest"]) + size - 1).alias("words"),
    )
    collides = lambda hashes: F.filter(
        F.col("w.found"),
        lambda f: F.array_min(F.transform(hashes, lambda h: _order(h, f["band"]))) == _order(f["shingle"], f["band"]),
    )
    candidates = (
        read.select("doc_id", bound(words_of(F.col("text")), lambda words: F.transform("windows", lambda w: cut(words, w))).alias("ws"))
        .select("doc_id", F.explode_outer("ws").alias("w"))
        .select("doc_id", "w.first_word", "w.words", bound(word_shingles(F.col("w.signed"), size), collides).alias("same"))
        .select("doc_id", "first_word", "words", F.explode_outer(F.array_distinct(F.transform("same", lambda f: f["known_id"]))).alias("known_id"))
    )
    common = F.size(F.array_intersect("wanted", _text_shingles(F.col("words"), size)))
    texts = known.select("known_id", "wanted", "least").checkpoint()
    text_bytes = texts.agg(F.sum(F.octet_length(F.array_join("wanted", " ")))).first()[0] or 0
    found = (
        candidates.join(F.broadcast(texts) if text_bytes <= 32 * 2**20 else texts, "known_id")
        .select("doc_id", "known_id", "first_word", "least", (common / F.size("wanted")).alias("containment"))
        .where(F.col("containment") >= F.col("least"))
        .groupBy("doc_id", "known_id")
        .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
    )
    return found if short is None else found.unionByName(short)
