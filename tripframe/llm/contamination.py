"""Documents that contain passages of a benchmark.

Texts are compared by their shingles of five words, case aside. Wherever a document
has a shingle of an item, a window of the item's size is laid so that the two shingles meet;
no other window can be similar to that item. Windows and items get SimHash fingerprints. Cut into one
block more than the bits that may differ, fingerprints within that radius agree in a block, so a join
on item and block finds all of them; the weighted similarity of the shingles then decides. A window
never meets an item that it shares no shingle with. All of it is native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.text import column, free_name, read_documents, row_key
from tripframe.session import work_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bits that may differ. Of pairs at the least similarity, one in 3,000 lies beyond; of items of nine words, one in 150.
RADIUS = 20


def _shingles(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` without ``text`` and with the array ``name`` of the hashes of its shingles, in order.

    The words pass through ``explode``, which keeps the optimizer from splitting the text again for
    every shingle.
    """
    words = F.split(F.trim(F.lower(column(text)), F.lit(" \t\n\r\x0b\x0c")), r"[\x20\x09-\x0D]+")
    others = [column(c) for c in df.columns if c != text]
    last = F.size("_words") - SHINGLE_WORDS + 1
    hashes = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.xxhash64(F.slice("_words", i, SHINGLE_WORDS)))
    return df.select(*others, F.explode(F.array(words)).alias("_words")).filter(last > 0).select(*others, hashes.alias(name))


def _simhash(hashes: Column) -> Column:
    """64 bits, each set if it is set in over half of ``hashes``; repeats weigh as often as they occur."""

    def bit(b: Column) -> Column:
        ones = F.filter(hashes, lambda h: F.call_function("getbit", h, b) == 1)
        return F.when(2 * F.size(ones) > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"), lambda a, x: a.bitwiseOR(x))


def _blocks(fingerprint: Column) -> Column:
    """The blocks of a fingerprint with their numbers; one more than ``RADIUS``."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*[
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << b - a) - 1)).alias("bits"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ])


def _similarity(a: Column, b: Column) -> Column:
    """Shared over total weight of two arrays of hashes; a hash weighs as often as it occurs."""
    times = lambda hashes, h: F.size(F.filter(hashes, lambda x: x == h))
    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda s, h: s + F.least(times(a, h), times(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) of every benchmark item found in a document.

    The similarity is that of the best window, ``first_word`` the place of its first word. Null and
    empty texts, and texts and items of fewer than five words, match nothing; rows without an id are
    left out; repeated items are reported under each of their ids. Empty tables give an empty table.
    """
    spark = docs.sparkSession
    texts = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text")).filter("doc_id IS NOT NULL")
    items = _shingles(benchmark.select(column(item_id).alias("item_id"), column(item_text).alias("text")), "text", "item")
    items = items.withColumn("of", F.md5(F.array_join(F.col("item").cast("array<string>"), ",")))
    different = items.select("of", "item").distinct()  # items of the same text are compared once
    index = different.select("of", F.size("item").alias("n"), F.posexplode("item").alias("at", "hash"))
    places = _shingles(texts, "text", "hashes").select("doc_id", F.posexplode_outer("hashes").alias("place", "hash"))
    window = F.struct(F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"), "n", "of")
    found = places.join(index, "hash").groupBy("doc_id").agg(F.collect_set(window).alias("windows"))
    # written, so that its size is known when it is joined with the texts
    found.write.parquet(folder := work_path(spark, "benchmark-windows"))
    found = spark.read.schema(found.schema).parquet(folder)

    again = _shingles(texts.join(found, "doc_id"), "text", "hashes")
    windows = again.select("doc_id", F.explode(F.array("hashes")).alias("hashes"), "windows")
    windows = windows.select("doc_id", "hashes", F.explode("windows").alias("w")).select(
        "doc_id", "w.start", "w.of", F.slice("hashes", F.col("w.start") + 1, F.col("w.n")).alias("window")
    )
    keyed = lambda df, hashes, name: (
        df.withColumn(name, _simhash(F.col(hashes))).withColumn("key", F.explode(_blocks(F.col(name)))).select("*", "key.*").drop("key")
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS
    pairs = keyed(windows, "window", "a").join(keyed(different, "item", "b"), ["of", "block", "bits"]).filter(near)
    pairs = pairs.dropDuplicates(["doc_id", "start", "of"])
    alike = pairs.select("doc_id", "of", "start", _similarity(F.col("window"), F.col("item")).alias("similarity"))
    named = alike.filter(F.col("similarity") >= SIMILARITY).join(items.select("of", "item_id").distinct(), "of")
    best = F.max_by("start", F.struct("similarity", -F.col("start")))
    return named.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"), best.alias("first_word"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all columns stay as they are.

    Every row is judged by its own text, also if its id is missing or repeated.
    """
    key, name = free_name(docs, "row_key"), free_name(docs, "contaminated")
    keyed = docs.withColumn(key, row_key(doc_id, text))
    found = find_contamination(keyed, benchmark, key, text).select(F.col("doc_id").alias(name))
    return keyed.join(found, column(key) == column(name), "left_anti").select(*[column(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in the documents, with its similarity and place."""
    return find_contamination(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
