"""Removal of byte strings that an earlier document already has.

The text of the corpus is treated as a suffix array would: what counts is how long a prefix two
suffixes share. Only sampled suffixes are compared. Of the short strings in a window of ``LENGTH``
bytes, the one with the least hash is its anchor; windows that share an anchor are settled together.
Sorted, front-coded runs of suffix fingerprints are exchanged and merged (see ``repeats``).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripframe.llm.repeats import Fingerprints, Windows, mix, remove_repeats
from tripframe.llm.text import read_documents

LENGTH, ANCHOR = 50, 24
_BYTES = np.random.default_rng(50).integers(0, 1 << 64, 256, dtype=np.uint64)
REMOVED = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
    T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType()),
])


def least_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    span = 1
    while 2 * span <= size:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (size - span)], values[size - span :]) if size > span else values


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in a stretch of ``length`` from one of ``starts``."""
    change = np.zeros(total + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def _read(texts: list[bytes]) -> tuple[Windows, Callable]:
    run = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    prints = Fingerprints(_BYTES[run])
    document = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    first = np.flatnonzero(document[: max(len(run) - LENGTH + 1, 0)] == document[LENGTH - 1 :]) if len(run) >= LENGTH else np.empty(0, np.int64)
    anchors = least_in_windows(prints.all(ANCHOR), LENGTH - ANCHOR + 1) if len(first) else np.empty(0, np.uint64)
    windows = Windows(prints.all(LENGTH)[first], mix(anchors[first]), document[first], first)

    def output(repeated: np.ndarray, ids: pa.ChunkedArray) -> pa.Table:
        gone = covered(first[repeated], LENGTH, len(run))
        rows = []
        for doc, end, text in zip(ids.to_pylist(), ends.tolist(), texts):
            mask = gone[end - len(text) : end]
            spans = np.count_nonzero(mask[1:] & ~mask[:-1]) + int(mask[:1].sum())
            kept = np.frombuffer(text, np.uint8)[~mask].tobytes() if spans else text
            rows.append((doc, len(text), len(text) - len(kept), spans, kept))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=REMOVED.names)

    return windows, output


_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def remove_repeated_substrings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the bytes that repeated strings cover.

    A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts in a document with a
    smaller id; strings are judged on the input and never cross documents. Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed stretches) and kept (the bytes left; a cut may fall inside a
    character). Null texts are empty; rows without an id are left out; an empty table gives none.
    """
    return remove_repeats(docs, _read, REMOVED, doc_id, text)


def documents_without_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated byte strings take from every document, with a checksum of the rest."""
    return remove_repeated_substrings(read_documents(spark, tables_dir)).selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256"
    )
