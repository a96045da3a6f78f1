"""Quality rules with thresholds learned from the corpus.

Every document is measured once (words, symbols, repeated lines, repeated phrases). Two fixed
base rules reject texts that are too short or mostly repetition. The remaining rules have no fixed
cut-off: mergeable quantile sketches of each measure are built per language and source, and a
document fails when it lies far above the usual spread of its language. A source whose own spread is
wider gets a higher limit, the more documents it has, but never more than ``MAX_EXCESS`` times that of
its language: a source full of junk can't make junk usual.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.llm.text import column, free_name, read_documents, words
from tripframe.session import checkpoint

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Measures with learned thresholds, each with the least fence: below it a document never fails.
RATES = {"symbols": 0.1, "duplicate_lines": 0.5, "repeats": 0.4}
#: How many interquartile ranges above the third quartile a fence lies.
SPREAD = 3.0
#: A source counts as this many documents of its language at most, so that none sets the language's fence.
SOURCE_WEIGHT = 12
#: Documents like the lower three quarters of the corpus that are added to each language, and the number
#: of documents with which a source gets half of its own excess over the language's fence.
BACKING = 10
#: How many times the language's fence a source's limit may be.
MAX_EXCESS = 2.0
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def measure_text(text: str | None) -> tuple[int, int, int, int, int, int]:
    """(words, code points in words, symbols, repeated lines, words in repeated phrases, lines).

    A phrase is three consecutive words; all its occurrences count once it occurs twice. Lines
    without a word are not counted. A null text measures zero throughout.
    """
    found = words(text)
    if not found:
        return 0, 0, sum(map((text or "").count, SYMBOLS)), 0, 0, 0
    chars = len(text) - sum(map(text.count, " \t\n\r\x0b\x0c"))
    lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
    phrases = list(zip(found, found[1:], found[2:]))
    covered = 0
    if len(set(phrases)) < len(phrases):
        times, end = Counter(phrases), 0
        for i, phrase in enumerate(phrases):
            if times[phrase] > 1:
                covered += i + 3 - max(end, i)
                end = i + 3
    return len(found), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), covered, len(lines)


@F.arrow_udf(T.StructType([T.StructField(x, T.LongType()) for x in MEASURES]))
def measures(text: pa.Array) -> pa.Array:
    """``measure_text`` for a column."""
    rows = np.array([measure_text(x.as_py()) for x in text], dtype=np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(x) for x in rows.T.copy()], MEASURES)


measures = measures.asNondeterministic()  # so that a filter on a measure doesn't measure the text again


def _base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def _rate(m: Column, name: str) -> Column:
    part, whole = {
        "symbols": (m["n_symbols"], m["n_words"]),
        "duplicate_lines": (m["n_dup_lines"], m["n_lines"]),
        "repeats": (m["n_repeat_words"], m["n_words"]),
    }[name]
    return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0)).cast("double")


def _fence(sketch: str) -> Column:
    q1, q3 = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    return q3 + SPREAD * (q3 - q1)


def _typical(n: int, highest: float = 1.0) -> Column:
    """``n`` evenly spaced quantiles up to ``highest`` of each rate's sketch, as an array of structs of the rates."""
    ranks = F.array(*[F.lit(highest * (i + 0.5) / n) for i in range(n)])
    return F.arrays_zip(*[F.kll_sketch_get_quantile_double(r, ranks).alias(r) for r in RATES])


def _language_fences(sources: DataFrame) -> DataFrame:
    """(of_lang, lang_<rate>): the fence of each language, from the typical documents of its sources."""
    sketches = [F.kll_sketch_agg_double(r).alias(r) for r in RATES]
    # of a source with fewer documents than quantiles, as many quantiles as documents
    share = lambda i: F.floor(i * F.least("n", F.lit(SOURCE_WEIGHT)) / SOURCE_WEIGHT)
    own = sources.select("lang", "n", F.posexplode("typical").alias("i", "rates"))
    own = own.filter(share(F.col("i") + 1) > share(F.col("i"))).select("lang", *[F.col("rates")[r].alias(r) for r in RATES])
    corpus = own.groupBy(F.lit(0).alias("all")).agg(*sketches).select(F.inline(_typical(BACKING, 0.75)).alias(*RATES))
    added = sources.select("lang").distinct().crossJoin(corpus)
    by_lang = own.union(added).groupBy("lang").agg(*sketches)
    return by_lang.select(
        F.col("lang").alias("of_lang"), *[F.greatest(_fence(r), F.lit(least)).alias(f"lang_{r}") for r, least in RATES.items()]
    )


def learn_fences(measured: DataFrame, m: str, lang: str, source: str) -> DataFrame:
    """One row per language and source: the upper limit of each rate, from merged sketches.

    Sketches are built per language and source, combined inside each task before the shuffle, so
    that a source with a third of all rows costs no more than another. Languages are learned from a
    few quantiles of each source, not from the rows. Only documents that pass the base rules are
    learned from.
    """
    rows = measured.filter(~_base_failed(column(m)))
    by_source = rows.groupBy(column(lang).alias("lang"), column(source).alias("source")).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(_rate(column(m), r)).alias(r) for r in RATES]
    )
    sources = checkpoint(by_source.select("lang", "source", "n", _typical(SOURCE_WEIGHT).alias("typical"), *[_fence(r).alias(r) for r in RATES]))
    joined = sources.join(_language_fences(sources), F.col("lang").eqNullSafe(F.col("of_lang")))

    def limit(r: str) -> Column:
        usual = F.col(f"lang_{r}")
        excess = F.greatest(F.least(F.col(r), MAX_EXCESS * usual) - usual, F.lit(0.0))
        return usual + excess * F.col("n") / (F.col("n") + BACKING)

    return joined.select("lang", "source", *[limit(r).alias(r) for r in RATES])


def with_verdict(measured: DataFrame, fences: DataFrame, m: str, lang: str, source: str, kept: str) -> DataFrame:
    """``measured`` with a boolean column ``kept``; every row stays."""
    limits = fences.select(F.struct("lang", "source").alias("of"), F.struct(*RATES).alias("fence"))
    names = [free_name(measured, x) for x in ("of", "fence")]
    limits = limits.toDF(*names)
    of, fence = map(column, names)
    joined = measured.join(
        limits, column(lang).eqNullSafe(of["lang"]) & column(source).eqNullSafe(of["source"]), "left"
    )
    passes = ~_base_failed(column(m))
    for r in RATES:
        passes &= F.coalesce(_rate(column(m), r) <= fence[r], F.lit(True))
    return joined.select(*[column(c) for c in measured.columns], passes.alias(kept))


def filter_documents(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The documents that pass the base rules and the fences of their language and source.

    All columns are kept as they are. Null and empty texts fail the base rules; a null language or
    source is a group like any other. An empty table gives an empty table. Texts are never
    shuffled: the fences are learned in one pass and applied in a second.
    """
    m, kept = free_name(docs, "measures"), free_name(docs, "kept")
    narrow = docs.select(column(lang).alias("lang"), column(source).alias("source"), measures(column(text)).alias("m"))
    fences = checkpoint(learn_fences(narrow, "m", "lang", "source"))
    judged = with_verdict(docs.withColumn(m, measures(column(text))), fences, m, lang, source, kept)
    return judged.filter(column(kept)).select(*[column(c) for c in docs.columns])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_documents(spark, tables_dir)
    measured = checkpoint(docs.select("doc_id", "lang", "source", measures("text").alias("m")))
    judged = with_verdict(measured, learn_fences(measured, "m", "lang", "source"), "m", "lang", "source", "kept")
    m = F.col("m")
    return judged.select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["n_dup_lines"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        _base_failed(m).alias("base_failed"), "kept",
    )
