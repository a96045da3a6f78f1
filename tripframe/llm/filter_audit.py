"""How text filters interact: what each removes, alone and in every order.

Documents arrive as a stream of files. Each is measured once and becomes a mask of the filters it fails.
For every text, keyed state remembers the least id seen; when a smaller one arrives, the earlier holder has
become a copy, so its mask is taken back and counted again as a copy's. State is kept for some hundred texts
together, since a call per text would cost more than the work. What is left at the end are a few counts per part
of the corpus and mask, from which every order of the filters follows without another look at a text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from io import BytesIO
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.text import read_documents
from tripframe.session import work_path

SHORT = "A"  # fewer than 200 words
REPETITIVE = "B"  # fewer than half of the words are distinct
SHOUTING = "C"  # more than 3 in 100 characters are capitals A-Z
SYMBOLS = "D"  # holds one of the signs below
COPY = "E"  # the same text has a smaller id
FILTERS = SHORT + REPETITIVE + SHOUTING + SYMBOLS + COPY

_SIGNS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_NO_ID = 2**63 - 1
TEXTS_TOGETHER = 1000
_GROUP = ["part", "good", "toxic", "failed"]
MEASURED = "text_key binary, doc_id long, part string, failed string"
COUNTS = "part string, good boolean, toxic boolean, failed string, n long"


def failed_filters(text: str | None) -> str:
    """Letters of the filters, copies aside, that a text fails; a null text is an empty one."""
    raw = (text or "").encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    failed = SHORT if len(words) < 200 else ""
    failed += REPETITIVE if 100 * len(set(words)) < 50 * len(words) else ""
    failed += SHOUTING if 100 * capitals > 3 * len(text or "") else ""
    return failed + (SYMBOLS if len(raw) != len(raw.translate(None, _SIGNS)) else "")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() for text in batch.column("text")]
        keys = pa.array([hashlib.sha256((text or "").encode()).digest() for text in texts], pa.binary())
        failed = pa.array(map(failed_filters, texts), pa.string())
        yield pa.record_batch([keys, batch.column("doc_id"), batch.column("part"), failed], names=["text_key", "doc_id", "part", "failed"])


def _combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Copies of a text within a batch become a few rows, so that a text in very many documents stays small.

    Those behind the least id of their text are copies for certain and need no id of their own.
    """
    for rows in frames:
        rows["copies"] = rows["doc_id"] > rows.groupby("text_key")["doc_id"].transform("min")
        rows.loc[rows["copies"], "doc_id"] = _NO_ID
        yield rows.groupby(["bucket", "text_key", "doc_id", "copies", *_GROUP], as_index=False, sort=False)["n"].sum()


def _count(key: tuple, frames: Iterable[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of the counts by mask; the state holds the documents with the least id of each text so far."""
    holders = pd.read_feather(BytesIO(state.get[0])) if state.exists else None
    for rows in frames:
        rows = pd.concat([rows.assign(held=False), *([] if holders is None else [holders.assign(held=True)])], ignore_index=True)
        first = ~rows["copies"] & (rows["doc_id"] == rows.groupby("text_key")["doc_id"].transform("min"))
        holders = rows[first].drop(columns="held")
        overtaken = rows[rows["held"] & ~first]
        as_copies = rows[~first].assign(failed=rows["failed"] + COPY)
        changes = pd.concat([rows[first & ~rows["held"]], overtaken.assign(n=-overtaken["n"]), as_copies])
        if len(changes):
            yield changes.groupby(_GROUP, as_index=False)["n"].sum()
    if holders is not None:
        stored = BytesIO()
        holders.reset_index(drop=True).to_feather(stored)
        state.update((stored.getvalue(),))


def stream_counts(docs: DataFrame, labels: DataFrame, folder: str, buckets: int) -> DataFrame:
    """Run the stream ``docs`` (doc_id, part, text) to its end; returns counts by part, labels and failed filters.

    ``labels`` has one row per ``doc_id`` with booleans ``good`` and ``toxic``. ``folder`` is a new one that all executors
    share; it takes the stream's checkpoint and the changes of the counts, each written exactly once. ``buckets`` is the
    number of groups of texts that share a state.
    """
    spark = docs.sparkSession
    measured = docs.select("doc_id", "part", "text").mapInArrow(_measure, MEASURED)
    known = measured.join(labels.hint("merge"), "doc_id", "left").select(
        F.pmod(F.xxhash64("text_key"), F.lit(buckets)).alias("bucket"),
        "text_key",
        F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"),
        "part",
        F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"),
        "failed",
        F.lit(1).cast("long").alias("n"),
    )
    combined = known.mapInPandas(_combine, f"bucket long, text_key binary, doc_id long, copies boolean, {COUNTS}")
    changes = combined.groupBy("bucket").applyInPandasWithState(_count, COUNTS, "holders binary", "append", "NoTimeout")
    query = (
        changes.writeStream.format("parquet")
        .option("path", f"{folder}/changes")
        .option("checkpointLocation", f"{folder}/stream")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    written = spark.read.schema(COUNTS).parquet(f"{folder}/changes")
    return written.groupBy(*_GROUP).agg(F.sum("n").alias("n")).where("n <> 0")


def filter_orders(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from ``counts`` by part, labels and failed filters."""
    orders = F.explode(F.array(*(F.lit("".join(order)) for order in permutations(FILTERS))))
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))
    placed = (
        counts.withColumn("filter_order", orders)
        .withColumn("step", steps)
        .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
        .withColumn("fails", F.expr("instr(failed, filter) > 0"))
        .withColumn("gone", F.expr("translate(substring(filter_order, 1, step - 1), failed, '') <> substring(filter_order, 1, step - 1)"))
    )

    def total(condition: str) -> F.Column:
        return F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0))

    report = placed.groupBy("part", "filter_order", "step", "filter").agg(
        total("not gone and not fails").alias("kept"),
        total("not gone and fails").alias("removed"),
        total("gone and fails").alias("redundant"),
        total("failed = filter").alias("unique_fails"),
        total("not gone and fails and good").alias("good_lost"),
        total("not gone and fails and toxic").alias("toxic_lost"),
    )
    shares = report.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return report.join(shares, ["part", "filter"]).drop("filter")


def filter_interactions(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """What each of five filters removes from each language, in each of the 120 orders.

    Columns: ``kept`` after the step and ``removed`` by it; ``redundant`` (fails the filter, but went earlier);
    ``unique_fails`` (fails this filter only); ``good_lost`` and ``toxic_lost`` (removed here, by label); and ``shapley``,
    the filter's removals summed over all orders. The files are taken in about ``batches`` parts. A null text is
    empty, a null language an empty string. Documents that share the least id of a text all stay; one without an id
    counts as last. An empty table gives no rows.
    """
    stored = read_documents(spark, tables_dir)
    buckets = stored.count() // TEXTS_TOGETHER + 1
    files = max(1, math.ceil(len(stored.inputFiles()) / batches))
    arriving = spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", files)
    arriving = arriving.parquet(f"{tables_dir}/documents[.]parquet")  # a pattern, since a stream's source may not be a single file
    docs = arriving.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    labels = (
        spark.read.parquet(f"{tables_dir}/labels.parquet")
        .groupBy(F.col("doc_id").cast("long"))
        .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    )
    return filter_orders(stream_counts(docs, labels, work_path(spark, "filter-audit"), buckets))
