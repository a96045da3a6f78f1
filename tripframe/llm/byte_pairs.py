"""Byte-pair encoding from a file of ranks, and decoding.

A text is split into words by a pattern; each word starts as single bytes, and the neighbouring pair
with the lowest rank is joined, the leftmost first, until no pair has a rank. Pairs wait in one bucket
per rank, and a two-level bitmap of filled buckets tells the next rank in constant time. The work is thus
in proportion to the bytes: runs without white space of any length are encoded as they are, and
all new words of many texts are merged as one long run.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.text import column, read_documents, text_chunks

#: How texts are split before merging: English endings, letters, digits, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class RankQueue:
    """Positions by rank, in one bucket per rank; a bitmap of bitmaps tells which buckets are filled."""

    def __init__(self, ranks: int, width: int = 256) -> None:
        self._width, self._filled, self._bits = width, 0, [0] * (ranks // width + 1)
        self._buckets: list[list[np.ndarray]] = [[] for _ in range(ranks)]

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket of its rank; those without a rank (-1) are left out."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = [*np.flatnonzero(np.diff(ranks, prepend=-1)).tolist(), len(ranks)]
        for rank, start, end in zip(ranks[starts[:-1]].tolist(), starts, starts[1:]):
            self._buckets[rank].append(positions[start:end])
            self._bits[rank // self._width] |= 1 << rank % self._width
            self._filled |= 1 << rank // self._width

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank and all its positions in ascending order, or None."""
        if not self._filled:
            return None
        word = (self._filled & -self._filled).bit_length() - 1
        bits = self._bits[word]
        rank = word * self._width + (bits & -bits).bit_length() - 1
        self._bits[word] = bits & (bits - 1)
        if not self._bits[word]:
            self._filled &= self._filled - 1
        positions, self._buckets[rank] = np.sort(np.concatenate(self._buckets[rank])), []
        return rank, positions


class BytePairs:
    """Encodes and decodes with the ranks of a file of lines ``base64 rank``.

    Each distinct word is merged once and then remembered, up to ``remember`` words of 64 characters.
    """

    def __init__(self, path: str, split: str = SPLIT, remember: int = 300_000) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._size = max(self.tokens) + 1
        self._queue = RankQueue(self._size)
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)])
        halves = (
            (self.ranks[token[:i]] * self._size + self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        )
        self._pairs, self._joined = np.array(sorted(halves)).T.copy()
        self._words = regex.compile(split)
        self._memory: dict[str, bytes] = {}
        self._remember = remember

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of pairs of tokens; -1 for pairs that are never joined."""
        pairs = left * self._size + right
        found = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[found] == pairs, self._joined[found], -1)

    def _merge(self, run: bytes) -> np.ndarray:
        """The ids of a run of bytes that starts and ends with the byte 255, which is never joined.

        All pairs of the lowest rank are joined at once, up to the first that makes a pair of a still lower rank.
        """
        ids = self._bytes[np.frombuffer(run, np.uint8)]
        following, previous = np.arange(1, len(run) + 1), np.arange(-1, len(run))
        # The rank for which the token at a position waits to be joined with the next; other entries are stale.
        waiting = np.append(self._rank(ids[:-1], ids[1:]), -1)
        starts = np.flatnonzero(waiting >= 0)
        self._queue.push(waiting[starts], starts)
        while entry := self._queue.pop():
            rank, starts = entry
            starts = starts[waiting[starts] == rank]
            if not len(starts):
                continue
            # Where pairs overlap, as in a run of one letter, every other one is joined.
            place = np.arange(len(starts))
            apart = np.append(True, following[starts[:-1]] != starts[1:])
            starts = starts[(place - np.maximum.accumulate(np.where(apart, place, 0))) % 2 == 0]
            ends = following[following[starts]]
            touching = np.append(False, ends[:-1] == starts[1:])
            left = self._rank(np.where(touching, rank, ids[previous[starts]]), rank)
            right = self._rank(rank, ids[ends])
            lower = ((left >= 0) & (left < rank)) | ((right >= 0) & (right < rank))
            if lower.any():
                stop = int(lower.argmax()) + 1
                self._queue.push(np.full(len(starts) - stop, rank), starts[stop:])
                starts, ends, touching, left, right = (a[:stop] for a in (starts, ends, touching, left, right))
            right[:-1][touching[1:]] = left[1:][touching[1:]]
            joined = following[starts]
            following[starts], previous[ends] = ends, starts
            ids[starts], ids[joined], waiting[joined] = rank, -1, -1
            before = previous[starts]
            waiting[before], waiting[starts] = left, right
            changed = np.concatenate([before[~touching], starts])
            changed = changed[waiting[changed] >= 0]
            self._queue.push(waiting[changed], changed)
        return ids[ids >= 0].astype("<u4")

    def _learn(self, words: set[str]) -> None:
        new = words - self._memory.keys()
        if len(self._memory) + len(new) > self._remember:
            self._memory, new = {}, words
        whole, parted = [], []
        for word in new:
            token = word.encode()
            if token in self.ranks:
                self._memory[word] = self.ranks[token].to_bytes(4, "little")
            else:
                whole.append(word)
                parted.append(token)
        if whole:
            ids = self._merge(b"\xff" + b"\xff".join(parted) + b"\xff")
            ends = (4 * np.flatnonzero(ids == self._bytes[255])).tolist()
            merged = ids.tobytes()
            self._memory.update((word, merged[a + 4 : b]) for word, a, b in zip(whole, ends, ends[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._words.findall(text) for text in texts]
        words = set().union(*split)
        self._learn(words)
        ids = self._memory.__getitem__
        encoded = [b"".join(map(ids, words)) for words in split]
        for word in words:
            if len(word) > 64:
                del self._memory[word]
        return encoded

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def byte_pairs(path: str, split: str) -> BytePairs:
    """One encoder per worker process, so that later tasks find the words of earlier ones."""
    return BytePairs(path, split)


def _encoding(path: str, split: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pairs(path, split).encode
        for ids, texts in text_chunks(batches, chars=3_000_000):
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(encode(texts), pa.binary())], names=["doc_id", "ids"])

    return run


def _decoding(path: str, split: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = byte_pairs(path, split).decode
        for batch in batches:
            texts = pa.array((decode(ids.as_py()) for ids in batch.column("ids")), pa.binary())
            yield pa.record_batch([batch.column("doc_id"), batch.column("ids"), texts], names=["doc_id", "ids", "decoded"])

    return run


def encode_documents(docs: DataFrame, ranks: str, split: str = SPLIT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids) of every document; ``ids`` are little-endian unsigned 32-bit integers.

    ``ranks`` is a path that every executor can open. Ids of documents must be whole numbers or null and may
    repeat. A null or empty text has no ids; other columns are left out; an empty table gives an empty one.
    """
    named = docs.select(column(doc_id).cast("long").alias("doc_id"), column(text).alias("text"))
    return named.mapInArrow(_encoding(ranks, split), "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks: str, split: str = SPLIT) -> DataFrame:
    """``encoded`` (doc_id, ids) with a column ``decoded``: the bytes of each text."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoding(ranks, split), "doc_id long, ids binary, decoded binary")


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text read back from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return decode_documents(encode_documents(read_documents(spark, tables_dir), ranks), ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
