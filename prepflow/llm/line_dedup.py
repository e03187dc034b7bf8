"""Remove passages of lines that other documents already hold, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from prepflow.llm.common import bound, broadcast_if_small, packed, stored
from prepflow.session import read_table

#: A word with the white space around it: what white space separates, or one ideograph or kana.
_WORD = r"\s*+(?:[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]|[^\s\p{IsHan}\p{IsHiragana}\p{IsKatakana}]++)\s*+"


def _lines(text: Column) -> Column:
    """Lines of a text, each with the blank lines after it; joined by line ends they give the text again."""
    return F.split(text, r"\n(?=[^\S\n]*\S)")


def _chunks(text: Column, min_words: int, reach: int) -> Column:
    """Content-defined chunks of a text: start, length, key, before, after.

    A chunk is the shortest run of lines with ``min_words`` words from a boundary on.  The hash that rolls
    over the line hashes has a value for the run from each line on, and its least value among those that begin and end in
    ``reach`` words makes a boundary.  It depends on these lines alone, so a passage of so many words holds
    the same chunks wherever it stands.  ``before`` and ``after`` are the hashes of the lines around, nearest first, ``reach`` words of them.
    """
    most = reach + 1  # lines that it can take: only a text's first line is blank
    mark = lambda line: F.struct(F.xxhash64(line).alias("hash"), F.when(F.btrim(line, F.lit(" \t\r\f\v")) == "", 0).otherwise(F.length(F.regexp_replace(line, _WORD, "x"))).alias("words"))

    def needed(run: Column, words: int) -> Column:
        """Lines of the run that it takes to reach the words; null if it has too few."""
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"))
        add = lambda a, x: F.when(a["words"] >= words, a).otherwise(F.struct((a["n"] + 1).alias("n"), (a["words"] + x["words"]).alias("words")))
        return F.aggregate(run, start, add, lambda a: F.when(a["words"] >= words, a["n"]))

    def rolled(lines: Column) -> Column:
        """For each line: the hash of the run from it on, its start and length, and the lines that ``reach`` words take."""

        def at(i: Column) -> Column:
            ahead = F.slice(lines, i + 1, most)
            key = lambda n: F.struct(F.when(n.isNotNull(), F.xxhash64(F.transform(F.slice(ahead, 1, F.coalesce(n, F.lit(0))), lambda x: x["hash"]))).alias("key"), i.alias("start"), n.alias("length"))
            return F.struct(bound(needed(ahead, min_words), key).alias("run"), needed(ahead, reach).alias("window"))

        return F.transform(F.sequence(F.lit(0), F.size(lines) - 1), at)

    def boundaries(runs: Column) -> Column:
        least = lambda x: F.array_min(
            F.transform(F.filter(F.slice(runs, x["run"]["start"] + 1, x["window"]), lambda y: y["run"]["start"] + y["run"]["length"] <= x["run"]["start"] + x["window"]), lambda y: y["run"])
        )
        return F.array_distinct(F.transform(F.filter(runs, lambda x: x["window"].isNotNull()), least))

    def around(lines: Column) -> Column:
        near = lambda run: F.transform(F.slice(run, 1, F.coalesce(needed(run, reach), F.size(run))), lambda x: x["hash"])
        before = lambda c: F.reverse(F.slice(lines, F.greatest(c["start"] + 1 - most, F.lit(1)), F.least(c["start"], F.lit(most))))
        after = lambda c: F.slice(lines, c["start"] + c["length"] + 1, most)
        chunk = lambda c: F.struct(c["start"].alias("start"), c["length"].alias("length"), c["key"].alias("key"), bound(before(c), near).alias("before"), bound(after(c), near).alias("after"))
        return F.transform(bound(rolled(lines), boundaries), chunk)

    return bound(F.transform(_lines(text), lambda line: bound(F.substring_index(line, "\n", 1), mark)), around)


def _text_of(lines: Column, start: Column, length: Column) -> Column:
    """Text of some lines without the blank ones after each."""
    return F.array_join(F.transform(F.slice(lines, start + 1, length), lambda line: F.substring_index(line, "\n", 1)), "\n")


def _alike(a: str, b: str) -> Column:
    """How many elements at the beginning of two arrays are equal."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def repeated_passages(rows: DataFrame, min_words: int, reach: int) -> DataFrame:
    """Passages of ``rows`` (row_key, doc_id, text) that stand earlier elsewhere, by the hashes of their lines.

    row_key, start and length (in lines) of the passage, and ``first`` (row_key,
    start, length), where its chunks stand first by document id.
    """
    chunks = stored(
        rows.select("row_key", "doc_id", F.explode_outer(_chunks(F.col("text"), min_words, reach)).alias("c"))
        .where("c.key IS NOT NULL")
        .select("c.key", F.struct("doc_id", "row_key", "c.start", "c.before", "c.after").alias("place"), "c.length"),
        "line-chunks",
    )
    first = chunks.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    same = (F.col("place.row_key") == F.col("first.row_key")) & (F.col("place.start") == F.col("first.start"))
    # Chunks are anchors: as far as the lines before and after are alike, they belong to the passage too.
    repeats = chunks.join(first.select("key", "first"), "key").where(~same).select(
        "place.row_key",
        (F.col("place.start") - _alike("place.before", "first.before")).alias("start"),
        (F.col("place.start") + F.col("length") + _alike("place.after", "first.after")).alias("end"),
        F.col("first.row_key").alias("other"),
        (F.col("place.start") - F.col("first.start")).alias("offset"),
    )
    # What overlaps in both texts becomes one passage, so that its text is fetched once.
    in_order = Window.partitionBy("row_key", "other", "offset").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    passages = (
        repeats.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
        .withColumn("passage", F.sum("opens").over(in_order))
        .groupBy("row_key", "other", "offset", "passage")
        .agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
    )
    first = F.struct(F.col("other").alias("row_key"), (F.col("start") - F.col("offset")).alias("start"), "length")
    return stored(passages.select("row_key", "start", "length", first.alias("first")), "repeated-passages")


def _texts(rows: DataFrame, places: DataFrame) -> DataFrame:
    """The texts (place, kept) of ``places`` (place: row_key, start, length) in the ``rows`` (row_key, text)."""
    wanted = places.distinct().groupBy(F.col("place.row_key").alias("row_key")).agg(F.collect_list("place").alias("places"))
    texts = lambda lines: F.transform("places", lambda p: F.struct(p.alias("place"), _text_of(lines, p["start"], p["length"]).alias("kept")))
    found = rows.join(broadcast_if_small(stored(wanted, "passage-places"), 64), "row_key")
    return found.select(F.explode_outer(bound(_lines(F.col("text")), texts)).alias("f")).select("f.*")


def remove_repeated_lines(docs: DataFrame, min_words: int = 30, reach: int = 50) -> DataFrame:
    """``docs`` without passages that an earlier document (or place) already holds.

    A passage is a run of whole lines, blank lines between them or not.  With ``reach`` words or more it is always
    found; with fewer, but ``min_words`` at least, only if a chunk of the text falls into it.  What white space separates is a word, and so
    is each Chinese or Japanese character.  Of every line that goes an earlier copy stays, by
    document id, so no text is lost.  A passage goes only if the bytes of its lines equal those of the first
    occurrence.  Documents keep their rows and columns, even if no text remains; n_chars, where present,
    follows the new text.  Shorter repeated lines, null and empty texts stay as they are.  Rows alike
    in id and text count as one document.
    """
    rows = packed(docs, "document").select(
        "document", F.col("document.doc_id").alias("doc_id"), F.col("document.text").alias("text")
    ).withColumn("row_key", F.xxhash64("doc_id", "text"))
    repeats = repeated_passages(rows.where("text IS NOT NULL").select("row_key", "doc_id", "text"), min_words, reach)
    own = F.struct("row_key", "start", "length").alias("place")
    texts = stored(_texts(rows.select("row_key", "text"), repeats.select(own).union(repeats.select("first"))).dropDuplicates(["place"]), "passage-texts")
    side = lambda place, text: texts.select(F.col("place").alias(place), F.col("kept").alias(text))
    equal = repeats.select(own, "first").join(side("place", "text"), "place").join(side("first", "kept"), "first").where("text = kept")
    removals = equal.groupBy(F.col("place.row_key").alias("row_key")).agg(F.collect_list("place").alias("removals"))

    def without(lines: Column) -> Column:
        gone = F.flatten(F.transform("removals", lambda r: F.sequence(r["start"], r["start"] + r["length"] - 1)))
        return F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)), "\n")

    cleaned = rows.select("row_key", "document").join(broadcast_if_small(stored(removals, "passage-removals"), 64), "row_key", "left").select(
        "document", F.when(F.col("removals").isNull(), F.col("document.text")).otherwise(bound(_lines(F.col("document.text")), without)).alias("cleaned")
    )
    changed = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("bigint")}
    return cleaned.select(
        *[F.when(F.col("document.text") == F.col("cleaned"), F.col(f"document.`{c}`")).otherwise(F.coalesce(changed[c], F.col(f"document.`{c}`"))).alias(c) if c in changed else F.col(f"document.`{c}`") for c in docs.columns]
    )


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents hold."""
    return remove_repeated_lines(read_table(spark, sf_dir, "documents"))
