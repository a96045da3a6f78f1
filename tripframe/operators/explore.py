"""Exploration aggregates: grouped statistics, histograms, box plots, densities, correlations,
outliers, top-k lists and the tables behind the usual charts.

Each operator is a small number of aggregation passes with map-side combine. Quantile-based
statistics take ``method="exact"`` (values bucketed over sketch edges, only the buckets holding
wanted ranks sorted; see ``ranking``) or ``method="approx"`` (a mergeable sketch).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripframe.functions.stats import adjusted_skew, biased_skew, safe_corr
from tripframe.operators.ranking import (
    approx_quantiles,
    global_index,
    long_values,
    quantile_columns,
    quantiles,
)


def group_stats(
    df: DataFrame,
    by: str | Column,
    measure: str = "fare_amount",
    extra_means: dict[str, str] | None = None,
    method: str = "exact",
    key_name: str | None = None,
) -> DataFrame:
    """Count, mean and median of ``measure`` per non-null key, plus means of other columns.

    Returns ``key, trips, mean, <extra means>, median``; the caller renames as needed. The counts
    and means are one aggregate; the medians are exact or approximate (``method``).
    """
    key = F.col(by) if isinstance(by, str) else by
    name = key_name or (by if isinstance(by, str) else "key")
    base = df.select(key.alias(name), F.col(measure).alias("_m"), *[F.col(c).alias(f"_x_{c}") for c in (extra_means or {}).values()])
    base = base.where(F.col(name).isNotNull())
    aggs = [F.count(F.lit(1)).cast("long").alias("trips"), F.avg("_m").alias("mean")]
    aggs += [F.avg(f"_x_{c}").alias(alias) for alias, c in (extra_means or {}).items()]
    main = base.groupBy(name).agg(*aggs)
    med = quantiles(base, "_m", [0.5], [name], method).select(name, F.col("value").alias("median"))
    return main.join(med, name, "left")


def value_counts(df: DataFrame, col: str, share: bool = True) -> DataFrame:
    """Frequency per non-null value, with the share of the column's non-null count."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    if share:
        counts = counts.withColumn("share", F.col("rows") / counts.agg(F.sum("rows")).scalar())
    return counts


def histogram(df: DataFrame, col: str, bins: int, lo: float, hi: float, measure_name: str | None = None) -> DataFrame:
    """Equal-width counts on [lo, hi]; bin i spans [lo + i·w, lo + (i+1)·w), the last also holds hi.

    Every bin appears (0 when empty); values outside the range are ignored. ``measure, bin,
    bin_lo, bin_hi, rows``.
    """
    w = (hi - lo) / bins
    x = F.col(col)
    b = F.when(x == F.lit(float(hi)), F.lit(bins)).otherwise(F.width_bucket(x, F.lit(float(lo)), F.lit(float(hi)), F.lit(bins)))
    counted = (
        df.select(b.alias("_b"))
        .where(F.col("_b").between(1, bins))
        .groupBy("_b")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(F.broadcast(counted.select((F.col("_b") - 1).cast("int").alias("bin"), "_rows")), "bin", "left")
    return out.select(
        F.lit(measure_name or col).alias("measure"),
        "bin",
        (F.lit(float(lo)) + F.col("bin") * F.lit(w)).alias("bin_lo"),
        (F.lit(float(lo)) + (F.col("bin") + 1) * F.lit(w)).alias("bin_hi"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("rows"),
    )


def histograms(df: DataFrame, specs: Sequence[tuple[str, int, float, float]]) -> DataFrame:
    """Several equal-width histograms from one scan: ``specs`` lists (column, bins, lo, hi).

    Bin i spans [lo + i·w, lo + (i+1)·w) and the last bin also holds hi (the index is
    ⌊(x - lo) / (hi - lo) · bins⌋); values outside [lo, hi] are ignored and every bin appears.
    """
    spark = df.sparkSession
    entries = []
    for col, bins, lo, hi in specs:
        x = F.col(col)
        b = F.when(x == F.lit(float(hi)), F.lit(bins - 1)).otherwise(
            F.floor((x - F.lit(float(lo))) / F.lit(float(hi - lo)) * F.lit(float(bins))).cast("int")
        )
        b = F.when(x.between(float(lo), float(hi)), b)
        entries.append(F.struct(F.lit(col).alias("measure"), b.alias("bin")))
    counted = (
        df.select(F.inline(F.array(*entries)))
        .where(F.col("bin").isNotNull())
        .groupBy("measure", "bin")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    grids = None
    for col, bins, lo, hi in specs:
        w = (hi - lo) / bins
        g = spark.range(bins).select(
            F.lit(col).alias("measure"),
            F.col("id").cast("int").alias("bin"),
            (F.lit(float(lo)) + F.col("id") * F.lit(w)).alias("bin_lo"),
            (F.lit(float(lo)) + (F.col("id") + 1) * F.lit(w)).alias("bin_hi"),
        )
        grids = g if grids is None else grids.unionByName(g)
    # The counted side has at most sum(bins) rows.
    out = grids.join(F.broadcast(counted), ["measure", "bin"], "left")
    return out.select("measure", "bin", "bin_lo", "bin_hi", F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("rows"))


def with_average_rank(df: DataFrame, col: str, rank_col: str) -> DataFrame:
    """Add the average rank (from 1) of ``col``; equal values share the mean of their ranks.

    Rows are numbered in value order by range partitioning (no single-partition window), the
    first and last number of each distinct value are aggregated, and the result is joined back
    on the value (a shuffle join; adaptive execution splits a hot value).
    """
    idx = global_index(df.select(F.col(col).alias("_x")), [F.col("_x")], "_i")
    spans = idx.groupBy("_x").agg(((F.min("_i") + F.max("_i")) / 2.0 + 1.0).alias(rank_col))
    return df.join(spans.withColumnRenamed("_x", col), col, "left")


def top_k_distinct(df: DataFrame, by: str, k: int, id_col: str, ties: Sequence[str] = (), largest: bool = True) -> DataFrame:
    """The ``k`` distinct rows with the largest (or smallest) ``by``, ranked from 1; rows sharing ``id_col`` are copies.

    Each task first finds its ``k`` best different values. The k-th of all tasks' values is a limit that every wanted
    row reaches, since ``k`` different values belong to at least ``k`` different rows, however often they are repeated. Only
    rows that reach it are shuffled to remove copies.
    """
    sign = -1.0 if largest else 1.0

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty(0)
        for batch in batches:
            kept = np.unique(np.concatenate([kept, batch.column(0).to_numpy(zero_copy_only=False)]))[:k]
        yield pa.RecordBatch.from_arrays([pa.array(kept)], ["v"])

    values = df.select((sign * F.col(by).cast("double")).alias("v")).where("v IS NOT NULL AND NOT isnan(v)")
    limit = values.mapInArrow(best, "v double").distinct().orderBy("v").limit(k).agg(F.count("v").alias("n"), F.max("v").alias("v")).first()
    reached = df.where(sign * F.col(by).cast("double") <= limit["v"]) if limit["n"] == k else df
    order = [F.col(by).desc_nulls_last() if largest else F.col(by).asc_nulls_last(), *map(F.col, ties)]
    rows = reached.dropDuplicates([id_col]).orderBy(*order).limit(k)
    # At most k rows: numbering them needs no partitioning.
    return rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def value_frequencies(df: DataFrame, by: str, col: str) -> DataFrame:
    """Rows per non-null group and value, as ``by, _v, _rows``: all that order statistics and densities need."""
    base = df.select(by, F.col(col).alias("_v")).where(F.col(by).isNotNull() & F.col("_v").isNotNull())
    return base.groupBy(by, "_v").agg(F.count(F.lit(1)).alias("_rows"))


def box_stats(df: DataFrame, col: str, by: str, k: float = 1.5, method: str = "exact") -> DataFrame:
    """Quartiles, whiskers (furthest data within k·IQR) and outlier count per non-null group."""
    base = df.select(by, F.col(col).alias("_v")).where(F.col(by).isNotNull() & F.col("_v").isNotNull())
    q = quantile_columns(base, "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, [by], method)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("_lo", F.col("q1") - k * F.col("iqr")).withColumn("_hi", F.col("q3") + k * F.col("iqr"))
    # Equal values are counted first, so that no group of rows travels to the join on its label.
    joined = value_frequencies(df, by, col).join(q.select(by, "_lo", "_hi"), by)
    whisk = joined.groupBy(by).agg(
        F.sum("_rows").cast("long").alias("trips"),
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("upper_whisker"),
        F.sum(F.when((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi")), F.col("_rows")).otherwise(0)).cast("long").alias("outliers"),
    )
    return whisk.join(q, by).select(by, "trips", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


def density_curve(
    df: DataFrame, col: str, by: str, grid: Sequence[float], method: str = "exact"
) -> DataFrame:
    """Gaussian kernel density per group on a fixed grid (the table behind a violin plot).

    Bandwidth per group: h = 0.9·min(s, IQR/1.34)·n^(-1/5), or s·n^(-1/5) when that is 0. The
    density at x is the mean over the group of φ((x - f)/h)/h, taken over distinct values weighted by
    their counts.
    """
    base = df.select(by, F.col(col).alias("_v")).where(F.col(by).isNotNull() & F.col("_v").isNotNull())
    q = quantile_columns(base, "_v", {"_q1": 0.25, "_q3": 0.75}, [by], method)
    s = base.groupBy(by).agg(F.stddev_samp("_v").alias("_s"), F.count(F.lit(1)).alias("_n"))
    bw = s.join(q.select(by, "_q1", "_q3"), by)
    scale = F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    h0 = F.lit(0.9) * F.least(F.col("_s"), (F.col("_q3") - F.col("_q1")) / 1.34) * scale
    bw = bw.select(by, F.when(h0 > 0, h0).otherwise(F.col("_s") * scale).alias("bandwidth"))
    grid_arr = F.array(*[F.lit(float(x)) for x in grid])
    joined = value_frequencies(df, by, col).join(bw, by).select(by, "_v", "_rows", "bandwidth", F.explode(grid_arr).alias("x"))
    z = (F.col("x") - F.col("_v")) / F.col("bandwidth")
    kern = F.exp(-z * z / 2.0) / (F.col("bandwidth") * F.lit(math.sqrt(2.0 * math.pi)))
    return joined.groupBy(by, "x").agg(F.first("bandwidth").alias("bandwidth"), (F.sum(kern * F.col("_rows")) / F.sum("_rows")).alias("density"))


def right_closed_bins(x: Column, edges: Sequence[float]) -> tuple[Column, Column]:
    """(bin_lo, bin_hi) of the right-closed bin (e_i, e_{i+1}] holding x; nulls outside every bin."""
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for a, b in reversed(list(zip(edges[:-1], edges[1:]))):
        cond = (x > a) & (x <= b)
        lo = F.when(cond, F.lit(float(a))).otherwise(lo)
        hi = F.when(cond, F.lit(float(b))).otherwise(hi)
    return lo, hi


def correlation_pairs(df: DataFrame, cols: Sequence[str], upper: bool = True) -> DataFrame:
    """Pearson r and pairwise-complete n for every pair (column_a before column_b).

    Each task multiplies the matrix of its values, and that of which values are present, with each
    other. That gives the sums over the complete rows of all pairs at once, whatever is missing; only
    these sums are shuffled. Null, NaN and infinite values count as missing. ``ia``/``ib`` are the
    columns' positions in ``cols``.
    """
    spark = df.sparkSession
    pairs = [(i, j) for i in range(len(cols)) for j in range(len(cols)) if (j > i if upper else j != i)]
    a, b = np.array(pairs, dtype=np.int32).reshape(-1, 2).T
    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    # Sums are taken from a typical value, so that large values of little spread lose no digits.
    typical = values.limit(1000).agg(*[F.percentile_approx(F.nanvl(c, F.lit(None)), 0.5) for c in values.columns]).first()
    origin = np.nan_to_num(np.array(typical, dtype=float), posinf=0, neginf=0)
    sums = ["n", "sx", "sy", "sxx", "syy", "sxy"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(a)))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - origin
            there = np.isfinite(x)
            x, there = np.where(there, x, 0.0), there.astype(float)
            s, squares = x.T @ there, (x * x).T @ there
            total += [(there.T @ there)[a, b], s[a, b], s[b, a], squares[a, b], squares[b, a], (x.T @ x)[a, b]]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (a, b, *total)], ["ia", "ib", *sums])

    parts = values.mapInArrow(add_up, "ia int, ib int, " + ", ".join(f"{c} double" for c in sums))
    total = parts.groupBy("ia", "ib").agg(*[F.sum(c).alias(c) for c in sums])

    def spread(square: str, one: str, other: str) -> Column:
        return F.col(square) - F.try_divide(F.col(one) * F.col(other), F.col("n"))

    # What rounding leaves of a constant column is no spread.
    varies = (spread("sxx", "sx", "sx") > 1e-14 * F.col("sxx")) & (spread("syy", "sy", "sy") > 1e-14 * F.col("syy"))
    r = F.when(varies, spread("sxy", "sx", "sy") / F.sqrt(spread("sxx", "sx", "sx") * spread("syy", "sy", "sy")))
    # Every pair appears, with n = 0 and a null r when no row has both values.
    grid = spark.createDataFrame([(i, j, cols[i], cols[j]) for i, j in pairs], "ia int, ib int, column_a string, column_b string")
    out = grid.join(F.broadcast(total.select("ia", "ib", F.col("n").cast("long").alias("n"), r.alias("r"))), ["ia", "ib"], "left")
    return out.select("column_a", "column_b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "r", "ia", "ib")


def target_correlation(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """r with the target per column, |r|, and rank by |r| descending (nulls last, ties by name)."""
    row = df.agg(*[safe_corr(c, target).alias(c) for c in cols])
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("r")) for c in cols])
    out = row.select(F.inline(arr)).withColumn("abs_r", F.abs("r"))
    # One row per column: ranking this small table needs no partitioning.
    w = Window.orderBy(F.col("abs_r").desc_nulls_last(), F.col("column_name"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def skewness_table(df: DataFrame, cols: Sequence[str], transforms: Sequence[str] = ("raw", "log1p")) -> DataFrame:
    """Biased (g1) and sample-adjusted skew per column and transform, in one aggregate."""
    aggs, meta = [], []
    for c in cols:
        for t in transforms:
            x = F.col(c) if t == "raw" else F.when(F.col(c) > -1, F.log1p(F.col(c)))
            i = len(meta)
            aggs += [F.count(x).cast("long").alias(f"n{i}"), biased_skew(x).alias(f"b{i}"), adjusted_skew(x).alias(f"a{i}")]
            meta.append((c, t))
    row = df.agg(*aggs)
    arr = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(t).alias("transform"),
                F.col(f"n{i}").alias("n"),
                F.when(F.col(f"n{i}") >= 3, F.col(f"b{i}")).alias("biased_skew"),
                F.col(f"a{i}").alias("adjusted_skew"),
            )
            for i, (c, t) in enumerate(meta)
        ]
    )
    return row.select(F.inline(arr))


def iqr_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5, method: str = "exact") -> DataFrame:
    """Fences q1 - k·IQR and q3 + k·IQR per column, count and share strictly outside them."""
    long = long_values(df, cols)
    q = quantile_columns(long, "value", {"q1": 0.25, "q3": 0.75}, ["column_name"], method)
    q = q.withColumn("lower", F.col("q1") - k * (F.col("q3") - F.col("q1"))).withColumn(
        "upper", F.col("q3") + k * (F.col("q3") - F.col("q1"))
    )
    joined = long.join(F.broadcast(q.select("column_name", "lower", "upper")), "column_name")
    counts = joined.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).cast("long").alias("outliers"),
    )
    return q.join(counts, "column_name").select(
        "column_name", "q1", "q3", "lower", "upper", "outliers", (F.col("outliers") / F.col("_n")).alias("share")
    )


def zscore_outliers(df: DataFrame, cols: Sequence[str], z: float = 3.0) -> DataFrame:
    """Count and share of values with |x - mean| / sample std > z, per column (two passes)."""
    long = long_values(df, cols)
    st = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std")
    )
    joined = long.join(F.broadcast(st), "column_name")
    counts = joined.groupBy("column_name").agg(
        F.count_if(F.abs(F.col("value") - F.col("mean")) / F.col("std") > z).cast("long").alias("outliers")
    )
    return st.join(counts, "column_name").select(
        "column_name", "n", "mean", "std", "outliers", (F.col("outliers") / F.col("n")).alias("share")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, cols: Sequence[str], list_name: str) -> DataFrame:
    """The first ``k`` rows in ``order`` with a rank from 1 (Spark plans this as a per-partition
    top-k merged on one task, never a full sort)."""
    rows = df.orderBy(*order).limit(k).select(*cols, F.lit(list_name).alias("list"))
    # At most k rows: numbering them needs no partitioning.
    w = Window.orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(w).cast("int"))


def peak_and_trough(groups: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Group with the largest and smallest value of each measure; the smallest key wins ties."""
    aggs = []
    for m in measures:
        aggs.append(F.min_by(F.struct(F.col(key), F.col(m).cast("double").alias("v")), F.struct(-F.col(m), F.col(key))).alias(f"{m}__peak"))
        aggs.append(F.min_by(F.struct(F.col(key), F.col(m).cast("double").alias("v")), F.struct(F.col(m), F.col(key))).alias(f"{m}__trough"))
    row = groups.agg(*aggs)
    arr = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.lit(which).alias("which"),
                F.col(f"{m}__{which}")[key].alias(key),
                F.col(f"{m}__{which}")["v"].alias("value"),
            )
            for m in measures
            for which in ("peak", "trough")
        ]
    )
    return row.select(F.inline(arr))


def trend_line(df: DataFrame, x: str, y: str, points: int = 200) -> DataFrame:
    """Least-squares line of y on x, evaluated at ``points`` evenly spaced x from min to max."""
    fit = df.agg(
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.min(F.when(F.col(y).isNotNull(), F.col(x))).alias("_lo"),
        F.max(F.when(F.col(y).isNotNull(), F.col(x))).alias("_hi"),
    )
    steps = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    xs = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    return steps.select(
        F.col("point").cast("int").alias("point"),
        xs.alias("x"),
        (F.col("intercept") + F.col("slope") * xs).alias("y"),
        "slope",
        "intercept",
    )


def grid_density(df: DataFrame, lat_deg: Column, lon_deg: Column, cell_deg: float, measure: str = "fare_amount") -> DataFrame:
    """Trips and mean measure per grid cell of ``cell_deg`` degrees over every row."""
    cells = df.select(
        F.floor(lat_deg / cell_deg).cast("int").alias("cell_lat"),
        F.floor(lon_deg / cell_deg).cast("int").alias("cell_lon"),
        F.col(measure).alias("_m"),
    )
    return cells.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).cast("long").alias("trips"), F.avg("_m").alias("mean_fare"))


def approx_group_median(df: DataFrame, by: str, col: str, relative_error: float = 0.001) -> DataFrame:
    """Exact count and sketch median per group: one aggregation pass."""
    q = approx_quantiles(df, col, [0.5], [by], relative_error)
    return q.select(by, F.col("n").cast("long").alias("trips"), F.col("value").alias("median"))
