"""Score texts with a language model that mixes bit predictors over hashed contexts."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepflow.llm.common import fold_of, hashed_share, stored
from prepflow.session import read_table

#: Contexts of a byte: the 1, 2, 3 and 5 bytes before it, the word so far, and that with the word before.
ORDERS = 6
#: Rows of a context's table (a power of 2), each with a counter for the 16 values of a half byte; counters per context.
ROWS = 2**18
SLOTS = ROWS * 16
#: Rows a table is sent in.
SLICES = 32
#: Words of the documents that share one numbering (a longer document has its own).
GROUP_WORDS = 3_000_000
#: Documents that are scored at once.
SHARE = 200
#: Words of a group's list that one row holds.
LIST_WORDS = 30_000
#: Bytes of a long text that are read at once, bytes that are worked on at once (few enough for a processor's cache), and bytes that are read again where a long text is cut.
BLOCK, STEP, LEAD = 250_000, 16_384, 64
#: Share of the training documents that the mixing weights are learned from.
ASIDE = 0.05
#: Ends every text and stands before it; no UTF-8 text has this byte.
_END = b"\xff"
_PRIME = np.uint64(0x100000001B3)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.array([chr(b).isalpha() if b < 128 else b < 255 for b in range(256)])
#: The last contexts, each of which sets a bit of the gate's number if it was met before.
GATING = 4
#: Steps of a stored leaning.
_SCALE = 10


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _leanings(counts: np.ndarray) -> np.ndarray:
    """Log odds of a 1 at each of the 15 places that the bits of a half byte can be at, in steps of 1 / _SCALE.

    ``counts`` has the 16 values of the half byte on its last axis.  The place of a bit is 1, with the
    bits before it appended; place 0 is not used.
    """
    lean = np.zeros(counts.shape, np.int8)
    for first in (8, 4, 2, 1):
        pairs = counts.reshape(*counts.shape[:-1], first, 2)
        odds = np.log((pairs[..., 1] + 0.05) / (pairs[..., 0] + 0.05))
        lean[..., first : 2 * first] = np.rint(np.clip(odds * _SCALE, -127, 127))
        counts = pairs.sum(axis=-1)
    return lean


class _Numbers(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _blocks(texts: Iterable[bytes], size: int = 2 * STEP) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of the texts, each closed by an end, at least ``size`` at a time: the text each is from, its value, its contexts."""
    parts, leads, owners, total = [], [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text) + 1, BLOCK):
            lead = _END * 8 + text[max(at - LEAD, 0) : at]
            body = text[at : at + BLOCK] + (_END if at + BLOCK > len(text) else b"")
            parts.append(lead + body), leads.append(len(lead)), owners.append(i)
            total += len(body)
            if total >= size:
                yield _contexts(parts, leads, owners)
                parts, leads, owners, total = [], [], [], 0
    if parts:
        yield _contexts(parts, leads, owners)


@lru_cache(maxsize=8)
def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(count, np.uint64(base)))


def _contexts(parts: list[bytes], leads: list[int], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, value and hashed contexts of every byte of the parts that comes after the part's lead."""
    joined = b"".join(parts)
    data = np.frombuffer(joined, np.uint8)
    bodies = np.array([len(p) for p in parts]) - leads
    use = np.flatnonzero(np.repeat(np.tile([False, True], len(parts)), np.stack([leads, bodies], axis=1).ravel()))
    places = np.arange(len(data))
    # The 8 bytes before each byte as one number, the nearest byte lowest.
    before = np.ndarray(len(data), ">u8", bytes(8) + joined, strides=(1,)).astype(np.uint64)
    found = [before & np.uint64(2 ** (8 * k) - 1) for k in (1, 2, 3, 5)]
    # The hash of the letters so far, as a difference of running sums that is shifted to the word's start.
    letter = _LETTER.take(data)
    after = np.concatenate([[False], letter[:-1]])
    first = np.maximum.accumulate(np.where(after, 0, places))
    count = 1 << len(data).bit_length()
    powers, back = _powers(int(_PRIME), count), _powers(pow(int(_PRIME), -1, 2**64), count)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * powers[: len(data)], dtype=np.uint64)[:-1]])
    word = (sums - sums.take(first)) * back.take(first)
    ended = np.maximum.accumulate(np.where(after & ~letter | (data == 255), places, 0))
    found += [word, word * _SPREAD + word.take(np.concatenate([[0], ended[:-1]]))]
    mixed = np.empty((ORDERS, len(use)), np.uint64)
    for k in range(ORDERS):
        found[k].take(use, mode="clip", out=mixed[k])
    mixed += np.arange(1, ORDERS + 1, dtype=np.uint64)[:, None]
    mixed *= _SPREAD
    mixed ^= mixed >> np.uint64(32)
    return np.repeat(owners, bodies), data.take(use), mixed


def _halves(data: np.ndarray, contexts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The values of each byte's two half bytes, and their rows in the tables."""
    for half, known in ((data >> 4, np.uint64(0)), (data & 15, (data >> 4).astype(np.uint64) + np.uint64(1))):
        rows = contexts + known * np.uint64(0xD6E8FEB86659FD93)
        rows *= _SPREAD
        rows >>= np.uint64(46)
        yield half, rows.view(np.int64)


class ContextMixer:
    """Logistic mixing of the predictions that the bit counts of each context give, for every bit of a text.

    The weights are those of a gate: the bit's place and which of the longer contexts were
    met before.  They are learned online, one small batch of bytes after
    the other.  An adaptive map then corrects the mixed probability by what
    followed such predictions.
    """

    def __init__(self, lean: np.ndarray) -> None:
        """``lean``: for each context its table of leanings (see ``_leanings``)."""
        self.lean = lean.reshape(ORDERS, ROWS, 16)
        self.weights = np.full((ORDERS, 8 * 2**GATING), 0.3 / _SCALE, np.float32)
        self.map = np.tile(_squash(np.linspace(-8, 8, 33, dtype=np.float32)), (8 * 2**GATING, 1))
        self.seen = np.full(self.map.shape, 30.0, np.float32)

    def _bits(self, data: np.ndarray, contexts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """For each half of the bytes, their first bits, then their second ones and so on: values, what the contexts say, the gate, the mixed prediction, and its cell in the map."""
        places = np.arange(len(data)) * 16
        near = np.empty((ORDERS, len(data), 16), np.int8)
        nth = np.arange(4, dtype=np.uint8)[:, None]
        for upper, (half, rows) in enumerate(_halves(data, contexts)):
            # A half byte's places lie side by side, so the large tables are read once for its four bits.
            # Every index is within its table, and "clip" takes without a check of each.
            for k in range(ORDERS):
                self.lean[k].take(rows[k], axis=0, mode="clip", out=near[k])
            lean = near.reshape(ORDERS, -1).take((places + ((half | 16) >> (4 - nth))).ravel(), axis=1, mode="clip")
            met = (lean[-GATING:] != 0).view(np.uint8)
            met <<= np.arange(GATING, dtype=np.uint8)[:, None]
            gate = np.bitwise_or.reduce(met, axis=0).reshape(4, -1) + (4 * upper + nth.astype(np.int64)) * 2**GATING
            gate = gate.ravel()
            lean = lean.astype(np.float32)
            mixed = np.einsum("kn,kn->n", lean, self.weights.take(gate, axis=1, mode="clip"))
            np.clip(mixed, -12, 12, out=mixed)
            cell = np.rint((mixed + 8) * 2)
            cell = np.clip(cell, 0, 32, out=cell).astype(np.int64)
            cell += gate * 33
            yield (half >> (3 - nth) & 1).ravel(), lean, gate, mixed, cell

    def learn(self, texts: Iterable[bytes], batch: int = 2048, rate: float = 0.002) -> int:
        """Go through the texts once, adapting the weights and the map after each batch; returns the bytes read."""
        total, gates = 0, self.weights.shape[1]
        for _, data, contexts in _blocks(texts, BLOCK):
            total += len(data)
            for at in range(0, len(data), batch):
                for bit, lean, gate, mixed, cell in self._bits(data[at : at + batch], contexts[:, at : at + batch]):
                    error = bit - _squash(mixed)
                    size = np.sqrt(np.bincount(gate, minlength=gates) + 1)
                    for k in range(ORDERS):
                        self.weights[k] += rate / _SCALE**2 * np.bincount(gate, error * lean[k], gates) / size
                    n = np.bincount(cell, minlength=self.map.size).reshape(self.map.shape)
                    self.seen += n
                    self.map += (np.bincount(cell, bit, self.map.size).reshape(self.map.shape) - n * self.map) / self.seen
        return total

    def score(self, texts: list[bytes]) -> np.ndarray:
        """log10 of the probability of each text with its end."""
        found = np.zeros(len(texts))
        for owner, data, contexts in _blocks(texts):
            for at in range(0, len(data), STEP):
                part = slice(at, at + STEP)
                total = np.zeros(len(data[part]), np.float32)
                for bit, _, _, mixed, cell in self._bits(data[part], contexts[:, part]):
                    p = _squash(mixed)
                    p += self.map.take(cell, mode="clip")
                    p /= 2
                    np.clip(p, 1e-6, 1 - 1e-6, out=p)
                    # The probability of the bit that came: p for a 1, else 1 - p.
                    p -= bit ^ 1
                    for share in np.log10(np.abs(p, out=p), out=p).reshape(4, -1):
                        total += share
                first = owner[part][0]
                sums = np.bincount(owner[part] - first, total)
                found[first : first + len(sums)] += sums
        return found


def _encoded(batches: Iterator[pd.DataFrame]) -> Iterator[bytes]:
    """The texts, read as UTF-8 bytes, with A-Z in lower case."""
    return ((text or b"").lower() for batch in batches for text in batch["text"])


def _numbered(batches: Iterator[pd.DataFrame], mixer: ContextMixer) -> Iterator[pd.DataFrame]:
    """Documents with their scores and as numbers of words, and for each group of documents its words with their counts in training documents.

    A group's words come in rows without a document, ``first`` being the number of a row's first word.
    """
    groups = 0
    numbers, rows, train, size = _Numbers(), [], [], 0

    def group() -> Iterator[pd.DataFrame]:
        columns = ["doc_id", "held_out", "n_tokens", "score", "bits_per_byte", "numbers", "first", "words", "learned"]
        types = {"doc_id": "Int64", "held_out": "boolean", "n_tokens": "Int64", "score": "float64", "bits_per_byte": "float64", "first": "Int32"}
        key = (TaskContext.get().partitionId() << 24) + groups
        frame = lambda rows: pd.DataFrame(rows, columns=columns).astype(types).assign(group_id=key)
        yield frame(rows)
        learned = np.bincount(np.concatenate([*train, np.zeros(0, np.int32)]), minlength=len(numbers))
        words = iter(numbers)
        for first in range(0, len(numbers), LIST_WORDS):
            part = [w.decode() for w in islice(words, LIST_WORDS)]
            yield frame([(None, None, None, None, None, None, first, part, learned[first : first + len(part)])])

    # A batch can hold many long texts, so copies are made of a few at a time.
    for batch in (batch.iloc[at : at + SHARE] for batch in batches for at in range(0, len(batch), SHARE)):
        texts = list(_encoded([batch]))
        for doc_id, text, held, score in zip(batch["doc_id"].astype("Int64"), texts, batch["held_out"], mixer.score(texts)):
            words = [*text.split(), b""]
            if rows and size + len(words) > GROUP_WORDS:
                yield from group()
                groups += 1
                numbers, rows, train, size = _Numbers(), [], [], 0
            found = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
            bits = -score * np.log2(10) / (len(text) + 1)
            rows.append((None if pd.isna(doc_id) else doc_id, bool(held), len(words), score, bits, zlib.compress(found.tobytes(), 1), None, None, None))
            if not held:
                train.append(found)
            size += len(words)
    if rows:
        yield from group()


def _count_halves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each half byte followed each hashed context, in slices of the tables."""
    tables = np.zeros((ORDERS, SLOTS), np.int32)
    for _, data, contexts in _blocks(_encoded(batches)):
        for half, rows in _halves(data, contexts):
            for k in range(ORDERS):
                np.add.at(tables[k], rows[k] * 16 + half, np.int32(1))
    if tables.any():
        for i, part in enumerate(tables.reshape(ORDERS * SLICES, -1)):
            yield pd.DataFrame({"slice": [i], "counts": [zlib.compress(part.tobytes(), 1)]})


def _add_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, counts in zip(batch["slice"], batch["counts"]):
            total[i] = total.get(i, 0) + np.frombuffer(zlib.decompress(counts), np.int32).astype(np.int64)
    for i, counts in total.items():
        lean = _leanings(counts.reshape(-1, 16))
        yield pd.DataFrame({"slice": [i], "counts": [zlib.compress(np.minimum(counts, 2**31 - 1).astype(np.int32).tobytes(), 1)], "lean": [lean.tobytes()]})


def _mixer_of(tables: DataFrame) -> ContextMixer:
    lean = np.zeros((ORDERS * SLICES, SLOTS // SLICES), np.int8)
    for i, part in tables.select("slice", "lean").toPandas().itertuples(index=False):
        lean[i] = np.frombuffer(part, np.int8)
    return ContextMixer(lean)


def fit_mixer(docs: DataFrame) -> ContextMixer:
    """Learn to foretell the bytes of texts like those of ``docs`` (text).

    A share ASIDE of the texts stays out of the context tables until the mixing weights are learned from it, as
    from texts never met.  Each partition learns its own weights; their mean, by bytes read, is used.
    """
    context = docs.sparkSession.sparkContext
    # Every task sends whole tables, so there are no more tasks than keep the cluster busy.
    tasks = 2 * context.defaultParallelism
    aside = hashed_share(F.coalesce("text", F.lit("")), ASIDE)
    # Python holds texts as bytes, since its strings take up to four bytes for each character.
    texts = F.col("text").cast("binary").alias("text")
    counted = lambda rows: rows.select(texts).coalesce(tasks).mapInPandas(_count_halves, "slice int, counts binary")
    added = lambda slices: slices.repartition("slice").mapInPandas(_add_slices, "slice int, counts binary, lean binary")
    main = stored(added(counted(docs.where(~aside))), "context-counts")
    start = context.broadcast(_mixer_of(main))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer = ContextMixer(start.value.lean)
        if size := mixer.learn(_encoded(batches)):
            yield pd.DataFrame({"size": [size], "weights": [mixer.weights.tobytes()], "map": [mixer.map.tobytes()]})

    learned = docs.where(aside).select(texts).coalesce(tasks).mapInPandas(learn, "size bigint, weights binary, map binary").toPandas()
    mixer = _mixer_of(added(main.select("slice", "counts").unionByName(counted(docs.where(aside)))))
    if len(learned):
        mean = lambda column, like: np.average([np.frombuffer(x, np.float32) for x in learned[column]], axis=0, weights=learned["size"]).astype(np.float32).reshape(like.shape)
        mixer.weights, mixer.map = mean("weights", mixer.weights), mean("map", mixer.map)
    start.unpersist()
    return mixer


def score_texts(docs: DataFrame, held_fold: int = 1) -> DataFrame:
    """log10 probability of every text of ``docs`` (doc_id, text), learned from the documents outside ``held_fold``.

    doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.  score is that of a
    ``ContextMixer``, which foretells every bit of the text's UTF-8 bytes (A-Z lower-cased) and of one end per text from the bytes and words before.

    base_score is that of smoothed word counts, for comparison.  Its tokens are the words between
    ASCII white space and the end.  A null text is empty: its end is all there is to foretell.
    """
    held = F.coalesce(fold_of(F.col("doc_id")) == held_fold, F.lit(False))
    mixer = docs.sparkSession.sparkContext.broadcast(fit_mixer(docs.where(~held)))
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, score double, bits_per_byte double, numbers binary, first int, words array<string>, learned array<bigint>, group_id bigint"
    groups = docs.select("doc_id", F.col("text").cast("binary").alias("text"), held.alias("held_out")).mapInPandas(lambda batches: _numbered(batches, mixer.value), schema)
    groups = stored(groups, "numbered-texts")
    counted = F.transform("words", lambda w, i: F.struct((F.col("first") + i).alias("number"), w.alias("word"), F.get("learned", i).alias("learned")))
    lists = groups.where("words IS NOT NULL").select("group_id", F.explode_outer(counted).alias("w")).select(F.col("group_id").alias("table_id"), "w.*")
    # A word stands once in each table, so the first table that learned it counts it as a distinct word.
    word = Window.partitionBy("word")
    first = F.min(F.when(F.col("learned") > 0, F.col("table_id"))).over(word)
    words = lists.select("table_id", "number", F.col("learned").alias("own"), F.sum("learned").over(word).alias("learned"), (F.col("table_id") == first).alias("is_first"))
    words = stored(words, "word-counts")
    distinct, total = words.agg(F.count_if("is_first"), F.coalesce(F.sum("own"), F.lit(0))).first()
    looked_up = words.select("table_id", "number", "learned")

    def add_up(texts: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        learned = table.sort_values("number")["learned"].to_numpy()
        base = np.log10((learned + 0.5) / (total + 0.5 * (distinct + 1)))
        found = []
        for numbers in texts["numbers"]:
            at = np.frombuffer(zlib.decompress(numbers), np.int32)
            found.append((np.count_nonzero(learned[at]), base[at].sum()))
        return pd.concat([texts.drop(columns=["group_id", "numbers"]).reset_index(drop=True), pd.DataFrame(found, columns=["n_known", "base_score"])], axis=1).assign(train_tokens=total)

    texts = groups.where("words IS NULL").select("group_id", "doc_id", "held_out", "n_tokens", "score", "bits_per_byte", "numbers")
    result = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, bits_per_byte double"
    return texts.groupBy("group_id").cogroup(looked_up.groupBy("table_id")).applyInPandas(add_up, result)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document."""
    return score_texts(read_table(spark, sf_dir, "documents"))
