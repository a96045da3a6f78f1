"""Removal of word passages that an earlier document already has, found by recompression.

Recompression replaces, round by round, runs of one symbol and neighbouring pairs by new symbols.
Whether two neighbours are joined depends on these two alone, so equal passages are cut into equal
symbols but for their edges. A new symbol is named by a fingerprint of its words: the same name
everywhere, without a table of names. Each window of ``LENGTH`` words is represented by one of the
symbols whose surroundings lie inside it; windows of the same symbol are settled together, and the
sorted runs of names are exchanged and merged (see ``repeats``).
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripframe.llm.repeats import Fingerprints, Windows, mix, remove_repeats
from tripframe.llm.substrings import covered
from tripframe.llm.text import read_documents

LENGTH, ROUNDS = 13, 2
_BYTES = np.random.default_rng(13).integers(0, 1 << 64, 256, dtype=np.uint64)
REMOVED = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
    T.StructField("kept", T.BinaryType()),
])
_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def recompress(words: np.ndarray, document: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """The surroundings [low, high) of each symbol after ``rounds`` rounds, in words.

    They hold all words that decide where the symbol begins and ends. Next to the edge of a document
    they reach beyond it, so that no window holds them.
    """
    prints, n = Fingerprints(words), len(words)
    start, end = np.arange(n), np.arange(1, n + 1)
    low, high, names = start, end, words
    for r in range(rounds):
        left = mix(names + np.uint64(r + 1)) >> np.uint64(63) == 0
        inside = document[start[1:]] == document[start[:-1]]
        joined = inside & ((names[1:] == names[:-1]) | (left[:-1] & ~left[1:]))
        first = np.flatnonzero(np.concatenate([[True], ~joined]))
        last = np.append(first[1:], len(names)) - 1
        alone = np.concatenate([[True], ~inside, [True]])  # the edge of a document stands before symbol i
        low = np.where(alone[first], start[first] - 1, low[first - 1])
        high = np.where(alone[last + 1], end[last] + 1, high[np.minimum(last + 1, len(high) - 1)])
        start, end = start[first], end[last]
        names = prints.stretches(start, end)
    return low, high


def anchors(words: np.ndarray, document: np.ndarray, first: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """For each window the least name among the symbols it holds; its own fingerprint if it holds none."""
    low, high = recompress(words, document)
    whole = low < high
    whole &= (low >= 0) & (high <= len(words))
    names = np.where(whole, Fingerprints(words).stretches(np.maximum(low, 0), np.minimum(high, len(words))), np.iinfo(np.uint64).max)
    least = [names]  # of 1, 2, 4 and 8 neighbouring symbols
    while len(least) < LENGTH.bit_length():
        step = 1 << len(least) - 1
        least.append(np.minimum(least[-1], np.append(least[-1][step:], np.full(min(step, len(names)), names.max(initial=0), np.uint64))))
    a = np.searchsorted(low, first)
    count = np.searchsorted(high, first + LENGTH, side="right") - a
    out = prints.copy()
    for level, table in enumerate(least):
        here = np.flatnonzero((count >= 1 << level) & (count < 2 << level))
        out[here] = np.minimum(table[a[here]], table[a[here] + count[here] - (1 << level)])
    return out


def _read(texts: list[bytes]) -> tuple[Windows, Callable]:
    run = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    gap = np.concatenate([[True], (run == 32) | ((run >= 9) & (run <= 13))])
    edges = np.flatnonzero(gap[1:] != gap[:-1])  # words begin and end in turn
    start, end = edges[::2], edges[1::2]
    words = Fingerprints(_BYTES[run]).stretches(start, end)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    document = np.searchsorted(text_ends, start, side="right")
    n = max(len(words) - LENGTH + 1, 0)
    first = np.flatnonzero(document[:n] == document[len(words) - n :])
    prints = Fingerprints(words).all(LENGTH)[first]
    windows = Windows(prints, mix(anchors(words, document, first, prints)) if len(first) else prints, document[first], first)
    word_ends = np.cumsum(np.bincount(document, minlength=len(texts)))

    def output(repeated: np.ndarray, ids: pa.ChunkedArray) -> pa.Table:
        stays = ~covered(first[repeated], LENGTH, len(words))
        rows, at = [], 0
        for doc, end, text in zip(ids.to_pylist(), word_ends.tolist(), texts):
            mask, at = stays[at:end], end
            kept = text.split() if mask.all() else list(compress(text.split(), mask))
            rows.append((doc, len(mask), len(mask) - len(kept), b" ".join(kept)))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=REMOVED.names)

    return windows, output


def remove_repeated_phrases(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the words that repeated passages cover.

    A word (a run of anything but ASCII white space) is removed if it lies in ``LENGTH`` consecutive
    words that also start in a document with a smaller id; passages are judged on the input. Returns
    doc_id, n_words, n_removed and kept (the words left, joined by spaces, as UTF-8). Null texts have
    no words; rows without an id are left out; an empty table gives none.
    """
    return remove_repeats(docs, _read, REMOVED, doc_id, text)


def documents_without_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages take from every document, with a checksum of the rest."""
    return remove_repeated_phrases(read_documents(spark, tables_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )
