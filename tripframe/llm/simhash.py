"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in over half of the hashes of the text's word
shingles. Two texts are linked when their fingerprints differ in few bits. Close pairs are found by
the pigeonhole principle: with the bits cut into blocks, fingerprints that differ in at most ``d``
bits agree in all but ``d`` blocks, so every close pair meets under one of the keys made from the
blocks that are left. Keys of three blocks out of ``d + 3`` keep the groups small.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.llm.components import connected_components
from tripframe.llm.text import column, free_name, read_documents, row_key
from tripframe.session import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCKS_IN_KEY = 3
HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the lower-cased text's word shingles, repeats included.

    Words are runs of anything but ASCII white space; only A to Z are lower-cased. A text of fewer
    words than a shingle has one shingle of all its words; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    shingles = [b" ".join(x) for x in zip(*(words[i:] for i in range(size)))] or [b" ".join(words)]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(shingles), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(x, 42) for x in shingles[i : i + HASHES_AT_ONCE]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<i8")[0])


@F.arrow_udf(T.LongType())
def fingerprint(text: pa.Array) -> pa.Array:
    """``text_fingerprint`` for a column."""
    return pa.array([text_fingerprint(x.as_py()) for x in text], pa.int64())


def close_pairs(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b), a < b: all pairs of the distinct fingerprints ``f`` that differ in 1 to ``distance`` bits."""
    blocks = distance + BLOCKS_IN_KEY
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in kept) for kept in combinations(range(blocks), BLOCKS_IN_KEY)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("k"), F.col("f").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    keyed = prints.select("f", F.explode(keys).alias("key")).select("key.k", "key.bits", "f")
    left, right = keyed.withColumnRenamed("f", "a"), keyed.withColumnRenamed("f", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return left.join(right, ["k", "bits"]).filter(near).select("a", "b").distinct()


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``; the component is the least id reachable.

    Equal fingerprints are merged first, so thousands of copies are one node of the graph. Null and
    empty texts share fingerprint zero and are linked like any other. Rows without an id are left
    out; an empty table gives an empty table.
    """
    named = docs.select(column(doc_id).alias("doc_id"), fingerprint(column(text)).alias("f")).filter("doc_id IS NOT NULL")
    prints = checkpoint(named)
    nodes = prints.groupBy("f").agg(F.min("doc_id").alias("first"))
    roots = connected_components(close_pairs(nodes.select("f"), distance))
    linked = nodes.join(roots.withColumnRenamed("node", "f"), "f", "left").withColumn("root", F.coalesce("root", "f"))
    least = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    named_nodes = linked.join(least, "root").select("f", "component_id")
    return prints.join(named_nodes, "f").select("doc_id", F.col("f").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of every group of near-duplicates; all columns stay as they are.

    It is the row with the least id. Of rows that share this id one is kept, and a row without an id
    only if no row of its group has one.
    """
    key, name = free_name(docs, "row_key"), free_name(docs, "other_key")
    keyed = docs.withColumn(key, row_key(doc_id, text))
    groups = checkpoint(duplicate_groups(keyed, key, text, distance))
    among = lambda keys: (keys.select(F.col("doc_id").alias(name)), column(key) == column(name))
    kept = keyed.join(*among(groups.filter("doc_id != component_id")), "left_anti")
    copied = groups.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1")
    if not copied.isEmpty():  # rows with the same id and text
        kept = kept.join(*among(copied), "left_anti").union(kept.join(*among(copied), "left_semi").dropDuplicates([key]))
    return kept.select(*[column(c) for c in docs.columns])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of near-duplicates of every document."""
    groups = duplicate_groups(read_documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
