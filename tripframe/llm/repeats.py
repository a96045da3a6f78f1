"""Passages that occur again in a later document, found exactly and without comparing pairs.

A window is a fixed number of consecutive symbols (bytes or words). Documents are dealt, in the order
of their ids, to chunks of a few megabytes. Each chunk sorts fingerprints of its passages into a run,
front-codes the run (a fingerprint is stored as what it adds to the one before) and sends it, cut by
ranges, to the tasks that merge the ranges. They answer with a code per fingerprint, so that texts,
ids and positions never travel. This happens twice:

1. Neighbouring windows that contain the same anchor form a unit. An anchor is chosen by the content
   of the window alone, so equal windows have equal anchors. If an anchor has the same unit everywhere,
   the unit is settled as a whole: every occurrence but the first is a repeat.
2. Where an anchor has different units (at the edges of repeated passages), single windows are sent.

A chunk sends each fingerprint once, however many of its documents hold it. A passage found in a third
of all documents therefore weighs no more than the number of chunks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.llm.text import column
from tripframe.session import shuffle_partitions

CHUNK_BYTES = 2_000_000
RUN = "chunk int, range int, run binary"
FIRST_SEEN, REPEATED, UNSETTLED = 0, 1, 2

#: Anchors and units are told apart by their upper 48 bits. Anchors that meet there by chance have
#: different units, whose windows are then settled one by one.
_UPPER = np.uint64(0xFFFF_FFFF_FFFF_0000)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    return np.cumprod(np.full(1 << bits, _ODD)), np.cumprod(np.full(1 << bits, _ODD_INVERSE))


class Fingerprints:
    """Fingerprints of any stretch of a sequence of 64-bit symbols, from sums over its prefixes."""

    def __init__(self, symbols: np.ndarray) -> None:
        powers, self._inverse = _powers(max(len(symbols).bit_length(), 21))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.multiply(symbols, powers[: len(symbols)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def stretches(self, first: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Fingerprints of the stretches [first, end)."""
        return mix((self._sums[end] - self._sums[first]) * self._inverse[first])

    def all(self, length: int) -> np.ndarray:
        """Fingerprints of all stretches of ``length`` symbols."""
        n = max(len(self._sums) - length, 0)
        return self.stretches(slice(0, n), slice(length, length + n))


@dataclass
class Windows:
    """The windows of a chunk: fingerprint, anchor, number of the document, first symbol."""

    prints: np.ndarray
    anchors: np.ndarray
    document: np.ndarray
    first: np.ndarray


def _pack(sorted_values: np.ndarray, *others: np.ndarray) -> bytes:
    """Front-coded bytes: differences of sorted values in as few bytes as the largest needs."""
    if not len(sorted_values):
        return b""
    steps = np.diff(sorted_values)
    width = max(1, -(-int(steps.max(initial=0)).bit_length() // 8))
    planes = steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T  # by byte, which compresses best
    head = np.array([len(sorted_values), width, sorted_values[0]], "<u8").tobytes()
    return head + planes.tobytes() + b"".join(x.tobytes() for x in others)


def _unpack(run: bytes, other: np.dtype | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    n, width, start = (int(x) for x in np.frombuffer(run, "<u8", 3))
    steps = np.zeros((n, 8), np.uint8)
    steps[1:, :width] = np.frombuffer(run, np.uint8, (n - 1) * width, 24).reshape(width, -1).T
    values = steps.view("<u8").ravel()
    values[0] = start
    rest = np.frombuffer(run, other, n, 24 + (n - 1) * width) if other else None
    return np.cumsum(values, dtype=np.uint64), rest


def _ranges(values: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of the equal ranges of 64-bit values begins in sorted ``values``."""
    return np.searchsorted(values, np.array([(i << 64) // ranges for i in range(ranges)], np.uint64))


def _cut(chunk: int, ranges: int, values: np.ndarray, *others: np.ndarray) -> pa.Table:
    edges = [*_ranges(values, ranges).tolist(), len(values)]
    kept = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    runs = [_pack(values[s], *(x[s] for x in others)) for _, s in kept]
    return pa.table({
        "chunk": pa.array([chunk] * len(kept), pa.int32()), "range": pa.array([i for i, _ in kept], pa.int32()), "run": pa.array(runs, pa.binary()),
    })


def _merged(table: pa.Table, other: np.dtype | None) -> tuple[list, np.ndarray, np.ndarray, np.ndarray | None, np.ndarray]:
    """All runs of one range in one order: equal values together, earlier chunks first."""
    table = table.sort_by("chunk")
    runs = [_unpack(x.as_buffer(), other) for x in table["run"]]
    values = np.concatenate([v for v, _ in runs])
    order = np.argsort(values, kind="stable")  # merges runs that are sorted already
    values = values[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    others = np.concatenate([o for _, o in runs])[order] if other else None
    return [len(v) for v, _ in runs], order, new, others, table["chunk"].to_numpy()


def _answers(table: pa.Table, sizes: list[int], order: np.ndarray, codes: np.ndarray) -> pa.Table:
    back = np.empty(len(codes), np.uint8)
    back[order] = codes
    ends = np.cumsum(sizes)
    table = table.sort_by("chunk")
    parts = [back[e - n : e].tobytes() for e, n in zip(ends.tolist(), sizes)]
    return pa.table({"chunk": table["chunk"], "range": table["range"], "run": pa.array(parts, pa.binary())})


def _merge_units(table: pa.Table) -> pa.Table:
    sizes, order, new, units, _ = _merged(table, np.dtype("<u8"))
    start = np.flatnonzero(new)
    mixed = (np.minimum.reduceat(units, start) != np.maximum.reduceat(units, start)) | (units[start] == 0)
    codes = np.where(np.repeat(mixed, np.diff([*start, len(new)])), UNSETTLED, np.where(new, FIRST_SEEN, REPEATED))
    return _answers(table, sizes, order, codes.astype(np.uint8))


def _merge_windows(table: pa.Table) -> pa.Table:
    sizes, order, new, _, _ = _merged(table, None)
    return _answers(table, sizes, order, np.where(new, FIRST_SEEN, REPEATED).astype(np.uint8))


class Chunk:
    """The units of a chunk's windows, and what becomes of each window."""

    def __init__(self, windows: Windows, ids: np.ndarray) -> None:
        """``ids`` are the sorted ids of the rows; rows that share an id become one document."""
        w = self.windows = windows
        w.anchors = w.anchors & _UPPER
        n = len(w.prints)
        new = np.ones(n, bool)
        new[1:] = (w.anchors[1:] != w.anchors[:-1]) | (w.document[1:] != w.document[:-1])
        start = np.flatnonzero(new)
        self.sizes = np.diff([*start, n])
        w.document = np.unique(ids, return_inverse=True)[1][w.document]
        self.document = w.document[start]
        content = (np.add.reduceat(w.prints, start) if n else w.prints) + self.sizes.astype(np.uint64) * _ODD
        content = mix(content) & _UPPER | np.uint64(1 << 16)
        # the anchors in order, each with the fingerprint of its unit, or 0 if it has several
        order = np.argsort(w.anchors[start], kind="stable")
        anchors = w.anchors[start][order]
        first = np.concatenate([[True], anchors[1:] != anchors[:-1]]) if n else np.empty(0, bool)
        at = np.flatnonzero(first)
        self.anchors, content = anchors[at], content[order]
        self.number = np.empty(len(order), np.int64)
        self.number[order] = np.cumsum(first) - 1
        if n:
            same = np.minimum.reduceat(content, at) == np.maximum.reduceat(content, at)
            self.units = np.where(same, content[at], np.uint64(0))
            self.first_document = self.document[order][at]  # documents stand in order
        else:
            self.units, self.first_document = content, self.document

    def unsettled(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the windows to settle one by one, their distinct prints, and each one's number there."""
        places = np.flatnonzero(np.repeat(codes[self.number] == UNSETTLED, self.sizes))
        prints, number = np.unique(self.windows.prints[places], return_inverse=True)
        return places, prints, number

    def repeated(self, codes: np.ndarray, window_codes: np.ndarray) -> np.ndarray:
        """For each window whether it also starts in an earlier document."""
        later = (codes[self.number] == REPEATED) | (self.document != self.first_document[self.number])
        out = np.repeat(later, self.sizes)
        places, prints, number = self.unsettled(codes)
        document = self.windows.document[places]
        first = np.full(len(prints), np.iinfo(np.int64).max)
        np.minimum.at(first, number, document)
        out[places] = (window_codes[number] == REPEATED) | (document != first[number])
        return out


def _joined(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.sort_by("range")["run"].to_pylist()), np.uint8)


def remove_repeats(
    docs: DataFrame, read: Callable[[list[bytes]], tuple[Windows, Callable]], schema: T.StructType, doc_id: str, text: str
) -> DataFrame:
    """Apply ``read`` to the texts of each chunk and hand it back what is repeated.

    ``read(texts)`` returns the chunk's windows and a function (repeated, ids) -> Arrow table of
    ``schema``, which makes the output rows. Null texts are empty and rows without an id left out.
    """
    spark = docs.sparkSession
    named = docs.select(column(doc_id).cast("long").alias("doc_id"), column(text).alias("text")).filter("doc_id IS NOT NULL")
    rows, size = named.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    chunks = max(1, -(-(size or 0) // CHUNK_BYTES))
    ids = named.select("doc_id").approxQuantile("doc_id", [i / chunks for i in range(1, chunks)], 0.1 / chunks) if rows and chunks > 1 else []
    bounds, ranges = np.array(ids, np.int64), shuffle_partitions(spark)

    @F.arrow_udf(T.IntegerType())
    def chunk_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    def load(table: pa.Table) -> tuple[Chunk, Callable, pa.ChunkedArray]:
        table = table.sort_by("doc_id")
        windows, finish = read([(x.as_py() or "").encode() for x in table["text"]])
        return Chunk(windows, table["doc_id"].to_numpy()), finish, table["doc_id"]

    def send_units(key: tuple, table: pa.Table) -> pa.Table:
        chunk, _, _ = load(table)
        return _cut(key[0].as_py(), ranges, chunk.anchors, chunk.units)

    def send_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, _, _ = load(table)
        return _cut(key[0].as_py(), ranges, chunk.unsettled(_joined(answers))[1])

    def finish(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, output, ids = load(table)
        of_windows = pa.compute.greater_equal(answers["range"], ranges)
        codes = [_joined(answers.filter(x)) for x in (pa.compute.invert(of_windows), of_windows)]
        return output(chunk.repeated(*codes), ids)

    dealt = named.withColumn("chunk", chunk_of("doc_id")).groupBy("chunk")
    merge = lambda runs, how: runs.groupBy("range").applyInArrow(how, RUN)
    units = merge(dealt.applyInArrow(send_units, RUN), _merge_units)
    windows = merge(dealt.cogroup(units.groupBy("chunk")).applyInArrow(send_windows, RUN), _merge_windows)
    answers = units.union(windows.withColumn("range", F.col("range") + ranges))
    return dealt.cogroup(answers.groupBy("chunk")).applyInArrow(finish, schema)
