"""Removal of line passages that repeat anywhere in the corpus.

A window is three consecutive lines, or the whole text if it has fewer. A window that occurs again later (in a document with a larger
id, or further down in the same document) is a repeat; the lines that repeats cover are removed.
Windows overlap, so a repeated passage of any length from three lines is removed whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.llm.text import column, free_name, read_documents
from tripframe.session import checkpoint

WINDOW = 3


def line_windows(text: str | None) -> list[tuple[int, bytes]]:
    """(first line, 128-bit hash) of every window that holds anything but white space."""
    lines = text.split("\n") if text else []
    found = []
    for i in range(max(len(lines) - WINDOW, 0) + 1):
        passage = "\n".join(lines[i : i + WINDOW])
        if passage and not passage.isspace():
            found.append((i, xxhash.xxh3_128_digest(passage.encode())))
    return found


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, at, hashes = [], [], [], []
        for doc, text_hash, text in zip(*batch.columns):
            if found := line_windows(text.as_py()):
                ids += [doc.as_py()] * len(found)
                texts += [text_hash.as_py()] * len(found)
                at += [i for i, _ in found]
                hashes += [h for _, h in found]
        yield pa.record_batch(
            [pa.array(ids, pa.int64()), pa.array(texts, pa.int64()), pa.array(at, pa.int32()), pa.array(hashes, pa.binary())],
            names=["doc_id", "text_hash", "line", "hash"],
        )


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("removed", T.LongType())]))
def _without(text: pa.Array, starts: pa.Array) -> pa.Array:
    texts, removed = [], []
    for one, at in zip(text, starts):
        one, at = one.as_py(), at.as_py()
        if at and one:
            lines = one.split("\n")
            covered = {k for i in at for k in range(i, min(i + WINDOW, len(lines)))}
            one = "\n".join(x for i, x in enumerate(lines) if i not in covered)
            removed.append(len(covered))
        else:
            removed.append(0)
        texts.append(one)
    return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(removed, pa.int64())], ["text", "removed"])


_without = _without.asNondeterministic()  # so that a filter on the result doesn't cut the text again


def repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, starts): the first lines of the windows that repeat an earlier one.

    The first occurrence of each window comes from an aggregate that combines inside every task,
    so a passage found in a third of all documents is no hot key; the join that follows holds one
    row per distinct repeated window on one side, and adaptive execution splits the other.
    """
    named = docs.select(column(doc_id).cast("long").alias("doc_id"), F.xxhash64(column(text)).alias("text_hash"), column(text).alias("text"))
    windows = checkpoint(
        named.filter("text IS NOT NULL").mapInArrow(_windows, "doc_id long, text_hash long, line int, hash binary")
    )
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "line")
    first = (
        windows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .filter("first != last").select("hash", "first")
    )
    later = windows.join(first, "hash").filter(place > F.col("first"))
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("starts"))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removed: str | None = None) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; every row and column stays.

    ``removed`` names an extra column for the number of lines cut from each row. A text of fewer than
    three lines is cut whole if an earlier one is the same. Null and blank texts stay as they are. Rows
    without an id come last. Of rows that share an id, one with another text is a document of its own;
    those with the same text count as one and lose the same lines. An empty table gives an empty table.
    """
    names = [free_name(docs, x) for x in ("repeat_of", "repeat_text", "repeat_starts", "repeat_cut")]
    starts = repeated_windows(docs, doc_id, text).toDF(*names[:3])
    same_row = column(doc_id).eqNullSafe(column(names[0])) & (F.xxhash64(column(text)) == column(names[1]))
    cut = docs.join(starts, same_row, "left").withColumn(names[3], _without(column(text), column(names[2])))
    out = [column(names[3])["text"].alias(c) if c == text else column(c) for c in docs.columns]
    return cut.select(*out, *([column(names[3])["removed"].alias(removed)] if removed else []))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of lines removed and the text that is left."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return remove_repeated_lines(docs, removed="n_removed").select("doc_id", "n_removed", "text")
