"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.session import read_table

#: Words whose ids a Python worker remembers (about 200 bytes each).
_REMEMBERED = 800_000
_PUNCTUATION = b".,;:!?"
PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, closed boolean"


class _Ids(dict):
    """Token ids, as little-endian 32-bit bytes, of what stands between white space.

    The tokenizer splits at white space before anything else, so each word is encoded once.
    """

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_str(tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        head = word.rstrip(_PUNCTUATION)
        if head != word and (text := head.decode()).isalpha() and max(text) < "԰":
            ids = self[head] + self[word[len(head) :]]  # letters and the marks after them are separate tokens
        else:
            ids = b"".join(i.to_bytes(4, "little") for i in self.encoder.encode(word.decode(), add_special_tokens=False).ids)
        self[word] = ids
        return ids


class _Packer:
    """Online packing with a fixed number of open windows."""

    def __init__(self, size: int, windows: int, base: int) -> None:
        self.size, self.limit, self.next_id = size, windows, base
        self.open: list[list] = []  # [tokens, pieces] of each window
        self.rows: list[tuple] = []

    def close(self, window: list, closed: bool = True) -> None:
        at = 0
        for piece in window[1]:
            self.rows.append((*piece, self.next_id, at, closed))
            at += piece[2]
        self.next_id += 1

    def fit(self, length: int) -> list | None:
        return max((w for w in self.open if w[0] + length <= self.size), key=lambda w: w[0], default=None)

    def put(self, piece: tuple) -> None:
        """Place a whole piece where it leaves least room; the fullest window makes way if it fits nowhere."""
        window = self.fit(piece[2])
        if window is None:
            if len(self.open) >= self.limit:
                self.open.remove(fullest := max(self.open, key=lambda w: w[0]))
                self.close(fullest)
            self.open.append(window := [0, []])
        window[0] += piece[2]
        window[1].append(piece)
        if window[0] == self.size:
            self.open.remove(window)
            self.close(window)

    def add(self, doc_id: int | None, ids: bytes, least: int) -> None:
        """Cut a document where it fills windows, and place its pieces."""
        total, at = len(ids) // 4, 0
        piece = lambda a, b: (doc_id, a, b - a, zlib.crc32(memoryview(ids)[4 * a : 4 * b]), total)
        while at < total:
            left = total - at
            if left < self.size and self.fit(left) is None and len(self.open) >= self.limit:
                room = self.size - max(w[0] for w in self.open)
                if room >= least:
                    left = room
            self.put(piece(at, at := at + min(left, self.size)))

    def take(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=[x.split()[0] for x in PIECES.split(", ")]).astype({"doc_id": "Int64"})


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, size: int = 4096, end_id: int = 2, windows: int = 16, least: int = 32) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    Returns the pieces: doc_id, start and length in the document's tokens, ids_crc32
    (of the piece's ids as little-endian 32-bit numbers), doc_tokens (with the
    closing ``end_id``), sequence_id and offset in the sequence.

    Every partition keeps ``windows`` open sequences.  A piece goes where it
    leaves least room; if it fits nowhere, the fullest sequence is filled with a
    part of it (unless fewer than ``least`` tokens fit) and closed.  What is
    still open at the end of the partitions is packed once more, 64 partitions together.
    A null or empty text is the closing token alone.  Repeated rows are packed each.
    """
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, packer, end = _Ids(tokenizer.value), _Packer(size, windows, TaskContext.get().partitionId() << 32), end_id.to_bytes(4, "little")
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                if len(ids) > _REMEMBERED:
                    ids.clear()
                packer.add(None if pd.isna(doc_id) else doc_id, b"".join([*map(ids.__getitem__, (text or "").encode().lower().split()), end]), least)
            yield packer.take()
        for window in packer.open:
            packer.close(window, closed=False)
        yield packer.take()

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = _Packer(size, windows, (2**30 + TaskContext.get().partitionId()) << 32)
        for batch in batches:
            for row in batch.astype({"doc_id": "Int64"}).itertuples(index=False):
                packer.put((None if pd.isna(row[0]) else row[0], *row[1:5]))
            yield packer.take()
        for window in packer.open:
            packer.close(window)
        yield packer.take()

    placed = docs.select("doc_id", "text").mapInPandas(fill, PIECES).checkpoint()
    rest = placed.where("NOT closed").coalesce(max(1, placed.rdd.getNumPartitions() // 64)).mapInPandas(merge, PIECES)
    return placed.where("closed").union(rest).drop("closed")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"))
