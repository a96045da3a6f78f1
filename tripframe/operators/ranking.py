"""Global row numbering and exact quantiles without a single-partition window.

Global numbering range-partitions the rows on the ordering key, sorts within partitions and
numbers each row inside its partition. One small aggregate (one row per partition) then gives
every partition its starting offset, and a broadcast join of that table turns local numbers into
global ranks. A hot key is spread across many range partitions by a row tiebreak, so no task
holds more than one partition of it. The ranged rows are checkpointed to the shared checkpoint
folder before the two jobs run, because the range boundaries come from a sample and a
recomputation after a lost executor could draw different ones.

Exact quantiles avoid sorting everything: values are bucketed over sketch edges, buckets are
counted, and only the buckets that hold a wanted rank are sorted (see ``exact_quantiles``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripframe.session import checkpoint, shuffle_partitions

_PID = "_tf_pid"
_LOCAL = "_tf_local"
_TIE = "_tf_tie"


def _ranged(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Range-partition and sort on ``order`` plus a row tiebreak, numbering rows per partition.

    The tiebreak lets the range partitioner split a run of identical keys (one hot value or a
    large group of copies) across partitions instead of sending the whole run to one task.
    """
    # As many range partitions as the input has (its splits follow its size), and at least the
    # configured shuffle parallelism.
    n = partitions or max(shuffle_partitions(df.sparkSession), df.rdd.getNumPartitions())
    pid = F.spark_partition_id()
    keyed = df.withColumn(_TIE, F.monotonically_increasing_id())
    full = [*order, F.col(_TIE)]
    ranged = (
        keyed.repartitionByRange(n, *full)
        .sortWithinPartitions(*full)
        .withColumn(_PID, pid)
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
        .drop(_TIE)
    )
    return checkpoint(ranged)


def global_index(
    df: DataFrame,
    order: Sequence[Column | str],
    index_col: str = "idx",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 0..n-1 in ``order`` (ascending; nulls first unless the column says otherwise).

    Exact and gap-free at any size. Rows that tie on every ordering column take adjacent numbers
    in an unspecified order, so include a unique column last when the numbering must be unique.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = _ranged(df, cols, partitions)
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_c"), F.min(_LOCAL).alias("_first"))
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a window without partitioning is fine on this small table.
    offsets = counts.select(_PID, "_first", F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("_offset"))
    out = ranged.join(F.broadcast(offsets), _PID)
    out = out.withColumn(index_col, F.col("_offset") + F.col(_LOCAL) - F.col("_first"))
    return out.drop(_PID, _LOCAL, "_offset", "_first")


# Exact quantiles aim for at most this many rows in the bucket that is finally sorted.
TARGET_BUCKET_ROWS = 200_000
MAX_BUCKETS = 1 << 15


def value_buckets(vals: DataFrame, value_col: str, n_rows: int) -> tuple[DataFrame, int]:
    """Add ``_bk``: a bucket of ``value_col`` over global edges taken from a quantile sketch.

    Edges come from one sketch pass (their number grows with the row count) and are placed by
    MLlib's ``Bucketizer`` (a binary search per row). A value equal to an edge goes to its own
    point bucket (even ids), so a value held by a large share of the rows never makes a bucket
    that needs sorting; the other buckets hold about ``TARGET_BUCKET_ROWS`` rows each.
    """
    from pyspark.ml.feature import Bucketizer

    buckets = min(MAX_BUCKETS, max(1, math.ceil(n_rows / TARGET_BUCKET_ROWS)))
    edges: list[float] = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        # edges may be rough: small sketches are merged in groups of tasks first, then once
        parts = vals.groupBy((F.spark_partition_id() % 256).alias("_p")).agg(F.kll_sketch_agg_double(F.col(value_col).cast("double")).alias("s"))
        sketch = parts.agg(F.kll_merge_agg_double("s").alias("s"))
        q = sketch.select(F.kll_sketch_get_quantile_double("s", F.array(*map(F.lit, probs))).alias("q")).first()["q"] or []
        edges = sorted({float(x) for x in q if x is not None and not math.isnan(x)})
    splits = [float("-inf"), *edges, float("inf")]
    if not edges:
        return vals.withColumn("_bk", F.lit(0).cast("long")), 1
    idx = Bucketizer(splits=splits, inputCol=value_col, outputCol="_bi").transform(vals)
    at_edge = F.element_at(F.array(*[F.lit(x) for x in splits]), F.col("_bi").cast("int") + 1) == F.col(value_col)
    # Bucket i holds [edge_i, edge_i+1): the point bucket of edge_i (2i) sorts before the rest (2i + 1).
    out = idx.withColumn("_bk", (F.col("_bi").cast("long") * 2 + (~at_edge).cast("long"))).drop("_bi")
    return out, len(splits) - 1


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Linearly interpolated quantiles, exact, with bounded work per task.

    With n sorted non-null, non-NaN values v0..v(n-1) of a group, h = (n - 1)·p and the value is
    v(⌊h⌋) + (h - ⌊h⌋)·(v(⌊h⌋+1) - v(⌊h⌋)). Rows with a null group key are left out.

    Values are bucketed over sketch edges (see ``value_buckets``); one aggregate counts each
    (group, bucket) with its min and max, a window over that small table gives every bucket its
    starting rank, and only the buckets holding a wanted rank are read again and sorted. Point
    buckets and buckets whose min equals their max need no sort. Returns ``by..., prob, value, n``.
    """
    user_by = list(by)
    by = user_by or ["_tf_all"]
    v = F.col(value_col).cast("double")
    keys = [F.col(b) for b in user_by] or [F.lit(0).alias("_tf_all")]
    vals = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    for b in user_by:
        vals = vals.where(F.col(b).isNotNull())
    n_rows = vals.count()
    vals, _ = value_buckets(vals, "_v", n_rows)

    # One small row per (group, bucket): its size, its extremes and its first rank.
    counts = vals.groupBy(*by, "_bk").agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    gw = Window.partitionBy(*by).orderBy("_bk")
    counts = counts.select(
        *by, "_bk", "_c", "_min", "_max",
        (F.sum("_c").over(gw) - F.col("_c")).alias("_before"),
        F.sum("_c").over(Window.partitionBy(*by)).alias("_n"),
    )
    # Each bucket row finds the wanted ranks (⌊h⌋ and the next) that fall inside it.
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    located = counts.select("*", F.explode(probs_arr).alias("prob"))
    located = located.withColumn("_h", (F.col("_n") - 1).cast("double") * F.col("prob"))
    located = located.withColumn("_lo", F.floor("_h").cast("long"))
    ends = F.array(
        F.struct(F.lit("lo").alias("which"), F.col("_lo").alias("rank")),
        F.struct(F.lit("hi").alias("which"), F.least(F.col("_lo") + 1, F.col("_n") - 1).alias("rank")),
    )
    located = located.select("*", F.inline(ends))
    located = located.where((F.col("rank") >= F.col("_before")) & (F.col("rank") < F.col("_before") + F.col("_c")))
    located = located.select(*by, "prob", "_n", "_h", "_lo", "which", "_bk", (F.col("rank") - F.col("_before")).alias("_k"), "_min", "_max")
    # Only the buckets that hold a wanted rank and more than one value are read again and sorted.
    needed = located.where(F.col("_min") != F.col("_max")).select(*by, "_bk").distinct()
    within = Window.partitionBy(*by, "_bk").orderBy("_v")
    numbered = vals.join(needed, [*by, "_bk"], "left_semi").select(
        *by, "_bk", F.col("_v").alias("_sorted"), (F.row_number().over(within) - 1).cast("long").alias("_k")
    )
    resolved = located.join(numbered, [*by, "_bk", "_k"], "left")
    val = F.when(F.col("_min") == F.col("_max"), F.col("_min")).otherwise(F.col("_sorted"))
    res = resolved.groupBy(*by, "prob").agg(
        F.first("_n").alias("_n"),
        F.first("_h").alias("_h"),
        F.first("_lo").alias("_lo"),
        F.max(F.when(F.col("which") == "lo", val)).alias("_vlo"),
        F.max(F.when(F.col("which") == "hi", val)).alias("_vhi"),
    )
    value = F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))
    return res.select(*user_by, "prob", value.alias("value"), F.col("_n").alias("n"))


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    relative_error: float = 0.001,
) -> DataFrame:
    """Quantiles from a mergeable sketch: each value is an actual data value whose rank is within
    ``relative_error``·n of p·n. One aggregation pass with map-side combine."""
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    v = F.col(value_col).cast("double")
    vals = df.select(*[F.col(b) for b in by], v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    for b in by:
        vals = vals.where(F.col(b).isNotNull())
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    agg = vals.groupBy(*by).agg(
        F.percentile_approx("_v", probs_arr, accuracy).alias("_q"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        *by,
        F.posexplode(F.arrays_zip(probs_arr.alias("prob"), F.col("_q").alias("value"))).alias("_i", "_z"),
        "n",
    ).select(*by, F.col("_z.prob").alias("prob"), F.col("_z.value").alias("value"), "n")


def quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    method: str = "exact",
    relative_error: float = 0.001,
) -> DataFrame:
    """``exact`` (sort-based, interpolated) or ``approx`` (sketch) quantiles; see the two functions."""
    if method == "exact":
        return exact_quantiles(df, value_col, probs, by)
    if method == "approx":
        return approx_quantiles(df, value_col, probs, by, relative_error)
    raise ValueError(f"unknown method {method!r}")


def quantile_columns(
    df: DataFrame,
    value_col: str,
    probs: dict[str, float],
    by: Sequence[str] = (),
    method: str = "exact",
) -> DataFrame:
    """Quantiles pivoted into named columns: ``by..., n, <name>...`` for ``probs = {name: p}``."""
    q = quantiles(df, value_col, list(probs.values()), by, method)
    aggs = [F.max(F.when(F.col("prob") == F.lit(float(p)), F.col("value"))).alias(name) for name, p in probs.items()]
    return q.groupBy(*by).agg(F.max("n").alias("n"), *aggs)


def long_values(df: DataFrame, columns: Sequence[str], name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Stack numeric columns into (name, value) rows, dropping null and NaN values."""
    pairs = F.array(*[F.struct(F.lit(c).alias("n"), F.col(c).cast("double").alias("v")) for c in columns])
    out = df.select(F.inline(pairs)).select(F.col("n").alias(name_col), F.col("v").alias(value_col))
    return out.where(F.col(value_col).isNotNull() & ~F.isnan(value_col))
