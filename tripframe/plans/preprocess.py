"""Fitted preprocessing statistics learned on training trips only, feature selection, and the
column-routed preprocessing applied to test trips.

Every statistic is learned from training rows (stored year up to 2014) and is a handful of
numbers per column, computed by one or two aggregation passes over all columns at once; test
rows never reach a fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe.functions.labels import ORDINAL_DOMAINS
from tripframe.functions.stats import adjusted_skew, safe_corr
from tripframe.operators.ranking import long_values, quantile_columns
from tripframe.operators.stages import CATEGORY_FEATURES
from tripframe.plans.common import (
    METRO_CTE_SQL,
    NUMERIC_FEATURES,
    TEST_YEAR,
    TRAIN_LAST_YEAR,
    stack,
    test_trips,
    training_trips,
    trips,
)
from tripframe.sources.trips import nan_to_null


def _rank_small(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Rank the rows of a per-column summary (one row per feature, so no partitioning is needed)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------------------------------------
# Imputation and encoding

IMPUTE_NUMERIC = ["passenger_count", "distance", "bearing", "jfk_dist", "ewr_dist", "lga_dist", "sol_dist", "nyc_dist"]


def _raw_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """trip_records rows of stored year up to 2014 (no cleaning), NaN read as null."""
    df = trips(spark, tables_dir).where(F.col("year") <= TRAIN_LAST_YEAR)
    return df.withColumns({c: nan_to_null(c) for c, t in df.dtypes if t == "double"})


def category_modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Most frequent non-null label per column, the smallest label winning ties (one grouped pass)."""
    long = stack(df, [(c, F.col(c)) for c in cols], "column_name", "label").where(F.col("label").isNotNull())
    counts = long.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("column_name").agg(F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("value_label"))


def impute_train_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill values learned on training rows: medians of numeric features, modes of categories."""
    train = _raw_training(spark, tables_dir)
    med = quantile_columns(long_values(train, IMPUTE_NUMERIC), "value", {"value_num": 0.5}, ["column_name"])
    num = med.select("column_name", F.lit("median").alias("statistic"), "value_num", F.lit(None).cast("string").alias("value_label"))
    modes = category_modes(train, CATEGORY_FEATURES).select(
        "column_name", F.lit("mode").alias("statistic"), F.lit(None).cast("double").alias("value_num"), "value_label"
    )
    return num.unionByName(modes)


IMPUTE_TRAIN_STATS_SQL = (
    "WITH t AS (SELECT * FROM trip_records WHERE year <= 2014)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, 'median' AS statistic, quantile_cont({c}, 0.5)::DOUBLE AS value_num, NULL::VARCHAR AS value_label "
        f"FROM t WHERE {c} IS NOT NULL AND NOT ({c}::VARCHAR LIKE '%nan')"
        for c in IMPUTE_NUMERIC
    )
    + "\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}', 'mode', NULL::DOUBLE, (SELECT {c} FROM t WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
        for c in CATEGORY_FEATURES
    )
)


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinal, alphabetical label and drop-first one-hot codes of every label seen up to 2015."""
    df = trips(spark, tables_dir)
    long = stack(df, [(c, F.col(c)) for c in CATEGORY_FEATURES], "column_name", "label", "year").where(F.col("label").isNotNull())
    seen = long.where(F.col("year") <= TEST_YEAR).select("column_name", "label").distinct()
    learned = long.where(F.col("year") <= TRAIN_LAST_YEAR).select("column_name", "label").distinct()
    # One row per learned label: numbering them within their column is a small window.
    learned = learned.withColumn(
        "label_code", (F.row_number().over(Window.partitionBy("column_name").orderBy("label")) - 1).cast("int")
    )
    ordinal = F.lit(None).cast("int")
    for c, order in ORDINAL_DOMAINS.items():
        code = F.lit(-1)
        for i, lab in reversed(list(enumerate(order))):
            code = F.when(F.col("label") == F.lit(lab), F.lit(i)).otherwise(code)
        ordinal = F.when(F.col("column_name") == c, code).otherwise(ordinal)
    out = seen.join(learned, ["column_name", "label"], "left")
    return out.select(
        "column_name",
        "label",
        ordinal.cast("int").alias("ordinal_code"),
        "label_code",
        F.coalesce(F.col("label_code") > 0, F.lit(False)).alias("one_hot_column"),
    )


def _ordinal_sql(c: str) -> str:
    if c not in ORDINAL_DOMAINS:
        return "NULL::INTEGER"
    cases = " ".join(f"WHEN {repr(lab)} THEN {i}" for i, lab in enumerate(ORDINAL_DOMAINS[c]))
    return f"CASE label {cases} ELSE -1 END"


ENCODE_CATEGORIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, s.label, {_ordinal_sql(c)} AS ordinal_code, l.code::INTEGER AS label_code,
       coalesce(l.code > 0, false) AS one_hot_column
FROM (SELECT DISTINCT {c} AS label FROM trip_records WHERE year <= 2015 AND {c} IS NOT NULL) s
LEFT JOIN (SELECT label, row_number() OVER (ORDER BY label COLLATE "binary") - 1 AS code
           FROM (SELECT DISTINCT {c} AS label FROM trip_records WHERE year <= 2014 AND {c} IS NOT NULL)) l USING (label)"""
    for c in CATEGORY_FEATURES
)

# ---------------------------------------------------------------------------------------------
# Scaling, clipping and transforms

SCALE_COLUMNS = ["distance", "passenger_count", "jfk_dist", "nyc_dist", "bearing"]


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard, min-max and robust scaling statistics of the main numeric features."""
    long = long_values(training_trips(spark, tables_dir), SCALE_COLUMNS)
    st = long.groupBy("column_name").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std_pop"), F.min("value").alias("min"), F.max("value").alias("max")
    )
    q = quantile_columns(long, "value", {"median": 0.5, "_q1": 0.25, "_q3": 0.75}, ["column_name"])
    q = q.select("column_name", "median", (F.col("_q3") - F.col("_q1")).alias("iqr"))
    out = st.join(q, "column_name", "left")
    return out.select(
        "column_name", "mean", "std_pop", "min", "max", "median", "iqr",
        F.when(F.col("iqr") == 0, F.lit(1.0)).otherwise(F.col("iqr")).alias("robust_scale"),
    )


SCALE_FEATURES_SQL = f"WITH {METRO_CTE_SQL}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, avg(x) AS mean, stddev_pop(x) AS std_pop, min(x) AS min, max(x) AS max,
       quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
       CASE WHEN quantile_cont(x, 0.75) - quantile_cont(x, 0.25) = 0 THEN 1.0 ELSE quantile_cont(x, 0.75) - quantile_cont(x, 0.25) END AS robust_scale
FROM (SELECT {c}::DOUBLE AS x FROM metro WHERE year <= 2014 AND {c} IS NOT NULL)"""
    for c in SCALE_COLUMNS
)


def auto_scale_plan(spark: SparkSession, tables_dir: str, outlier_pct_limit: float = 1.5) -> DataFrame:
    """Per feature: pass through (<= 2 values), standard (IQR 0), robust (> 1.5% IQR outliers) or standard."""
    train = training_trips(spark, tables_dir)
    long = long_values(train, NUMERIC_FEATURES)
    q = quantile_columns(long, "value", {"_q1": 0.25, "_q3": 0.75}, ["column_name"])
    q = q.select("column_name", "_q1", "_q3", (F.col("_q3") - F.col("_q1")).alias("iqr"))
    joined = long.join(F.broadcast(q), "column_name")
    lo = F.col("_q1") - 1.5 * F.col("iqr")
    hi = F.col("_q3") + 1.5 * F.col("iqr")
    st = joined.groupBy("column_name", "iqr").agg(
        F.count_distinct("value").cast("long").alias("distinct"),
        (F.lit(100.0) * F.count_if((F.col("value") < lo) | (F.col("value") > hi)) / F.count(F.lit(1))).alias("outlier_pct"),
    )
    scaler = (
        F.when(F.col("distinct") <= 2, "none")
        .when(F.col("iqr") == 0, "standard")
        .when(F.col("outlier_pct") > outlier_pct_limit, "robust")
        .otherwise("standard")
    )
    return st.select("column_name", "distinct", "iqr", "outlier_pct", scaler.alias("scaler"))


AUTO_SCALE_PLAN_SQL = f"WITH {METRO_CTE_SQL}, t AS (SELECT * FROM metro WHERE year <= 2014)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, s.d AS distinct, s.q3 - s.q1 AS iqr,
       100.0 * (SELECT count(*) FROM t WHERE {c} < s.q1 - 1.5 * (s.q3 - s.q1) OR {c} > s.q3 + 1.5 * (s.q3 - s.q1)) / s.n AS outlier_pct,
       CASE WHEN s.d <= 2 THEN 'none' WHEN s.q3 - s.q1 = 0 THEN 'standard'
            WHEN 100.0 * (SELECT count(*) FROM t WHERE {c} < s.q1 - 1.5 * (s.q3 - s.q1) OR {c} > s.q3 + 1.5 * (s.q3 - s.q1)) / s.n > 1.5
            THEN 'robust' ELSE 'standard' END AS scaler
FROM (SELECT count(DISTINCT {c}::DOUBLE)::BIGINT AS d, quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.75) AS q3,
             count({c}) AS n FROM t) s"""
    for c in NUMERIC_FEATURES
)


WINSOR_BOUNDS = [
    ("fare_amount", None, 0.99, False),
    ("distance", None, 0.99, False),
    ("pickup_latitude", 0.005, 0.995, True),
    ("pickup_longitude", 0.005, 0.995, True),
    ("dropoff_latitude", 0.005, 0.995, True),
    ("dropoff_longitude", 0.005, 0.995, True),
]


def winsorize_caps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clipping bounds learned on training rows and the rows they clip in training and test."""
    df = trips(spark, tables_dir)
    df = df.withColumns({c: nan_to_null(c) for c, t in df.dtypes if t == "double"})
    df = df.where((F.col("fare_amount") > 0) & (F.col("distance") > 0) & ((F.col("year") <= TRAIN_LAST_YEAR) | (F.col("year") == TEST_YEAR)))
    vals = df.select(
        F.when(F.col("year") <= TRAIN_LAST_YEAR, "train").otherwise("test").alias("split"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), (F.degrees(c) if deg else F.col(c)).alias("value")) for c, _, _, deg in WINSOR_BOUNDS])),
    ).where(F.col("value").isNotNull())
    probs = {}
    for c, lo, hi, _ in WINSOR_BOUNDS:
        probs.update({p: p for p in (lo, hi) if p is not None})
    q = quantile_columns(vals.where(F.col("split") == "train"), "value", {f"p{p}": p for p in probs}, ["column_name"])
    lower, upper = F.lit(None).cast("double"), F.lit(None).cast("double")
    for c, lo, hi, _ in WINSOR_BOUNDS:
        if lo is not None:
            lower = F.when(F.col("column_name") == c, F.col(f"`p{lo}`")).otherwise(lower)
        upper = F.when(F.col("column_name") == c, F.col(f"`p{hi}`")).otherwise(upper)
    bounds = q.select("column_name", lower.alias("lower"), upper.alias("upper"))
    outside = (F.col("value") > F.col("upper")) | (F.coalesce(F.col("value") < F.col("lower"), F.lit(False)))
    counts = vals.join(F.broadcast(bounds), "column_name").groupBy("column_name").agg(
        F.count_if(outside & (F.col("split") == "train")).cast("long").alias("capped_train"),
        F.count_if(outside & (F.col("split") == "test")).cast("long").alias("capped_test"),
    )
    return bounds.join(counts, "column_name", "left").select(
        "column_name", "lower", "upper",
        F.coalesce("capped_train", F.lit(0)).cast("long").alias("capped_train"),
        F.coalesce("capped_test", F.lit(0)).cast("long").alias("capped_test"),
    )


def _winsor_sql(c: str, lo, hi, deg: bool) -> str:
    x = f"degrees({c})" if deg else c
    lower = f"quantile_cont({x}, {lo})" if lo is not None else "NULL::DOUBLE"
    return f"""SELECT '{c}' AS column_name, b.lower, b.upper,
       (SELECT count(*) FROM w WHERE year <= 2014 AND ({x} > b.upper OR {x} < b.lower))::BIGINT AS capped_train,
       (SELECT count(*) FROM w WHERE year = 2015 AND ({x} > b.upper OR {x} < b.lower))::BIGINT AS capped_test
FROM (SELECT {lower} AS lower, quantile_cont({x}, {hi}) AS upper FROM w WHERE year <= 2014 AND {c} IS NOT NULL AND NOT ({c}::VARCHAR LIKE '%nan')) b"""


WINSORIZE_CAPS_SQL = (
    "WITH w AS (SELECT * FROM trip_records WHERE fare_amount > 0 AND NOT (fare_amount::VARCHAR LIKE '%nan') "
    "AND distance > 0 AND NOT (distance::VARCHAR LIKE '%nan') AND (year <= 2014 OR year = 2015))\n"
    + "\nUNION ALL\n".join(_winsor_sql(*b) for b in WINSOR_BOUNDS)
)

AUTO_LOG_COLUMNS = ["passenger_count", "jfk_dist", "ewr_dist", "lga_dist", "sol_dist", "nyc_dist", "distance", "fare_amount"]


def auto_log_plan(spark: SparkSession, tables_dir: str, threshold: float = 1.0) -> DataFrame:
    """log1p for every non-negative feature whose adjusted skew exceeds 1 in magnitude, with the skew after."""
    train = training_trips(spark, tables_dir)
    aggs = []
    for i, c in enumerate(AUTO_LOG_COLUMNS):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"m{i}"), adjusted_skew(x).alias(f"s{i}"), adjusted_skew(F.when(x > -1, F.log1p(x))).alias(f"l{i}")]
    row = train.agg(*aggs)
    arr = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"m{i}").alias("min"),
                F.col(f"s{i}").alias("skew_before"),
                F.coalesce((F.col(f"m{i}") >= 0) & (F.abs(F.col(f"s{i}")) > threshold), F.lit(False)).alias("logged"),
                F.col(f"l{i}").alias("_after"),
            )
            for i, c in enumerate(AUTO_LOG_COLUMNS)
        ]
    )
    out = row.select(F.inline(arr))
    return out.select("column_name", "min", "skew_before", "logged", F.when(F.col("logged"), F.col("_after")).alias("skew_after"))


AUTO_LOG_PLAN_SQL = f"WITH {METRO_CTE_SQL}, t AS (SELECT * FROM metro WHERE year <= 2014)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, min({c})::DOUBLE AS min,
       CASE WHEN count({c}) >= 3 AND var_pop({c}) > 0 THEN skewness({c}) END AS skew_before,
       coalesce(min({c}) >= 0 AND abs(CASE WHEN count({c}) >= 3 AND var_pop({c}) > 0 THEN skewness({c}) END) > 1, false) AS logged,
       CASE WHEN coalesce(min({c}) >= 0 AND abs(CASE WHEN count({c}) >= 3 AND var_pop({c}) > 0 THEN skewness({c}) END) > 1, false)
            THEN CASE WHEN count({c}) >= 3 AND var_pop(ln(1 + {c})) > 0 THEN skewness(ln(1 + {c})) END END AS skew_after
FROM t"""
    for c in AUTO_LOG_COLUMNS
)

# ---------------------------------------------------------------------------------------------
# Feature selection


def variance_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population variance of each numeric feature on training trips; constant features dropped."""
    train = training_trips(spark, tables_dir)
    row = train.agg(*[F.coalesce(F.var_pop(F.col(c).cast("double")), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES])
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("variance")) for c in NUMERIC_FEATURES])
    return row.select(F.inline(arr)).withColumn("kept", F.col("variance") > 0)


VARIANCE_FILTER_SQL = f"WITH {METRO_CTE_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, coalesce(var_pop({c}::DOUBLE), 0) AS variance, coalesce(var_pop({c}::DOUBLE), 0) > 0 AS kept "
    f"FROM metro WHERE year <= 2014"
    for c in NUMERIC_FEATURES
)


def _pairs_table(df: DataFrame, cols: list[str]) -> DataFrame:
    from tripframe.operators.explore import correlation_pairs

    return correlation_pairs(df, cols).select("column_a", "column_b", "ia", "ib", "r")


def correlated_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Feature pairs with |r| >= 0.8 on training trips, strongest first."""
    pairs = _pairs_table(training_trips(spark, tables_dir), NUMERIC_FEATURES).where(F.abs("r") >= threshold)
    ranked = _rank_small(pairs, [F.abs("r").desc(), F.col("ia"), F.col("ib")])
    return ranked.select("column_a", "column_b", "r", "rank")


def _corr_sql(a: str, b: str) -> str:
    return (
        f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
        f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END"
    )


_PAIRS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {i} AS ia, {j} AS ib, {_corr_sql(a, b)} AS r FROM t"
    for i, a in enumerate(NUMERIC_FEATURES)
    for j, b in enumerate(NUMERIC_FEATURES)
    if j > i
)

CORRELATED_PAIRS_SQL = f"""
WITH {METRO_CTE_SQL}, t AS (SELECT * FROM metro WHERE year <= 2014), p AS ({_PAIRS_SQL})
SELECT column_a, column_b, r, (row_number() OVER (ORDER BY abs(r) DESC, ia, ib))::INTEGER AS rank
FROM p WHERE abs(r) >= 0.8
"""


def correlation_filter(spark: SparkSession, tables_dir: str, weak: float = 0.02, redundant: float = 0.9) -> DataFrame:
    """Features weakly tied to fare (|r| < 0.02) or a later member of a pair with |r| > 0.9 are dropped."""
    train = training_trips(spark, tables_dir)
    target = train.agg(*[safe_corr(c, "fare_amount").alias(c) for c in NUMERIC_FEATURES]).first()
    pairs = _pairs_table(train, NUMERIC_FEATURES).collect()
    redundant_cols = {p["column_b"] for p in pairs if p["r"] is not None and abs(p["r"]) > redundant}
    rows = []
    for c in NUMERIC_FEATURES:
        r = target[c]
        is_weak = r is None or abs(r) < weak
        is_red = c in redundant_cols
        rows.append((c, r, is_weak, is_red, not is_weak and not is_red))
    return spark.createDataFrame(rows, "column_name string, r_target double, weak boolean, redundant boolean, kept boolean")


CORRELATION_FILTER_SQL = f"""
WITH {METRO_CTE_SQL}, t AS (SELECT * FROM metro WHERE year <= 2014), p AS ({_PAIRS_SQL}),
r AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {i} AS pos, {_corr_sql(c, 'fare_amount')} AS r_target FROM t" for i, c in enumerate(NUMERIC_FEATURES))})
SELECT column_name, r_target, coalesce(abs(r_target) < 0.02, true) AS weak,
       EXISTS (SELECT 1 FROM p WHERE p.column_b = r.column_name AND abs(p.r) > 0.9) AS redundant,
       NOT coalesce(abs(r_target) < 0.02, true) AND NOT EXISTS (SELECT 1 FROM p WHERE p.column_b = r.column_name AND abs(p.r) > 0.9) AS kept
FROM r
"""


def select_k_best(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k numeric features with the largest univariate regression F score against fare."""
    train = training_trips(spark, tables_dir)
    cond = F.lit(True)
    for c in [*NUMERIC_FEATURES, "fare_amount"]:
        cond = cond & F.col(c).isNotNull()
    train = train.where(cond)
    row = train.agg(F.count(F.lit(1)).alias("_n"), *[safe_corr(c, "fare_amount").alias(c) for c in NUMERIC_FEATURES])
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("r")) for c in NUMERIC_FEATURES])
    out = row.select("_n", F.inline(arr))
    f = F.try_divide(F.col("r") * F.col("r"), F.lit(1.0) - F.col("r") * F.col("r")) * (F.col("_n") - 2)
    out = out.select("column_name", f.alias("f_score"))
    ranked = _rank_small(out, [F.col("f_score").desc_nulls_last(), F.col("column_name")])
    return ranked.select("column_name", "f_score", "rank", (F.col("rank") <= k).alias("selected"))


SELECT_K_BEST_SQL = f"""
WITH {METRO_CTE_SQL},
t AS (SELECT * FROM metro WHERE year <= 2014 AND {" AND ".join(f"{c} IS NOT NULL" for c in [*NUMERIC_FEATURES, "fare_amount"])}),
r AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {_corr_sql(c, 'fare_amount')} AS r, count(*) AS n FROM t" for c in NUMERIC_FEATURES)}),
f AS (SELECT column_name, CASE WHEN 1 - r * r <> 0 THEN r * r / (1 - r * r) * (n - 2) END AS f_score FROM r)
SELECT column_name, f_score, (row_number() OVER (ORDER BY f_score DESC NULLS LAST, column_name))::INTEGER AS rank,
       row_number() OVER (ORDER BY f_score DESC NULLS LAST, column_name) <= 10 AS selected
FROM f
"""

# ---------------------------------------------------------------------------------------------
# Column-routed preprocessing

PLAIN_ROUTE = ["passenger_count", "hour", "weekday", "month", "year", "bearing"]
SKEWED_ROUTE = ["distance", "jfk_dist", "ewr_dist", "lga_dist", "sol_dist", "nyc_dist"]


def column_pipeline(plain: list[str] = PLAIN_ROUTE, skewed: list[str] = SKEWED_ROUTE, categories: list[str] = CATEGORY_FEATURES, keep: list[str] = ("row_id",)):
    """The column-routed preprocessing as one persistable ``Pipeline``.

    Routes: plain numeric features are median-imputed and standardised (population std); skewed
    distances are median-imputed, log1p-transformed and robust-scaled (median, IQR); categories
    are mode-imputed and one-hot coded with drop-first over learned labels; every other column
    (identifiers, names, coordinates, timestamp) is dropped. Feature names are kept.
    """
    from pyspark.ml import Pipeline

    from tripframe.operators.stages import ColumnScaler, DropFirstOneHot, KeepColumns, Log1pColumns, MedianImputer, ModeImputer

    return Pipeline(
        stages=[
            MedianImputer([*plain, *skewed]),
            Log1pColumns(list(skewed)),
            ColumnScaler(list(plain), "standard"),
            ColumnScaler(list(skewed), "robust"),
            ModeImputer(list(categories)),
            DropFirstOneHot(list(categories), dropInputs=True),
            KeepColumns([*keep, *plain, *skewed], [f"{c}__" for c in categories]),
        ]
    )


def column_preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column-routed preprocessing fitted on training trips and applied to 2015 trips."""
    cast = {c: F.col(c).cast("double") for c in [*PLAIN_ROUTE, *SKEWED_ROUTE]}
    train = training_trips(spark, tables_dir).withColumns(cast)
    test = test_trips(spark, tables_dir).withColumns(cast)
    return column_pipeline().fit(train).transform(test)
