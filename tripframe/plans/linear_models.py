"""Linear fare models on metro-clean trips: least squares, ridge, lasso and elastic net on five
numeric features, their metrics, residuals, log-target variant, what-if and category contrasts,
expanding-window cross-validation, a category ablation, penalty tuning on a sample and lasso-based
feature ranking.

Every fit is one distributed aggregate of centred cross-products (grouped by fold where folds are
involved) followed by a tiny solve on the driver; predictions are native column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.functions.temporal import parse_export_ts
from tripframe.operators import linear as lin
from tripframe.operators.evaluation import regression_metrics as metrics_table
from tripframe.operators.ranking import global_index
from tripframe.operators.sampling import hash_fold, hash_unit
from tripframe.operators.stages import CATEGORY_FEATURES, learn_labels
from tripframe.plans.common import NUMERIC_FEATURES, OLS_FEATURES, test_trips, training_trips

LABEL = "fare_amount"


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lin.complete_rows(training_trips(spark, tables_dir), [*OLS_FEATURES, LABEL])


def _test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lin.complete_rows(test_trips(spark, tables_dir), OLS_FEATURES)


def ols_fit(spark: SparkSession, tables_dir: str, label: str = LABEL) -> tuple[float, np.ndarray]:
    train = _train(spark, tables_dir)
    if label != LABEL:
        train = train.withColumn(label, F.log1p(LABEL))
    return lin.solve_ridge(lin.gram(train, OLS_FEATURES, label), 0.0)


def fit_ols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fare model with intercept on distance, passengers, year, JFK and centre distances."""
    b0, w = ols_fit(spark, tables_dir)
    return lin.coefficient_table(spark, OLS_FEATURES, b0, w)


def fit_ridge(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge: minimise RSS + alpha·Σw² with an unpenalised intercept (unscaled features)."""
    b0, w = lin.solve_ridge(lin.gram(_train(spark, tables_dir), OLS_FEATURES, LABEL), alpha)
    return lin.coefficient_table(spark, OLS_FEATURES, b0, w)


def fit_lasso(spark: SparkSession, tables_dir: str, alpha: float = 0.001) -> DataFrame:
    """Lasso: minimise RSS/(2n) + alpha·Σ|w| (unscaled features, unpenalised intercept)."""
    b0, w = lin.solve_elastic_net(lin.gram(_train(spark, tables_dir), OLS_FEATURES, LABEL), alpha, 1.0)
    return lin.coefficient_table(spark, OLS_FEATURES, b0, w)


def fit_elastic_net(spark: SparkSession, tables_dir: str, alpha: float = 0.001, l1_ratio: float = 0.5) -> DataFrame:
    """Elastic net: minimise RSS/(2n) + alpha·r·Σ|w| + alpha·(1 - r)·Σw²/2."""
    b0, w = lin.solve_elastic_net(lin.gram(_train(spark, tables_dir), OLS_FEATURES, LABEL), alpha, l1_ratio)
    return lin.coefficient_table(spark, OLS_FEATURES, b0, w)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, MSE, RMSE and R² of the least-squares model on its training rows and on 2015 trips."""
    b0, w = ols_fit(spark, tables_dir)
    pred = lin.prediction(OLS_FEATURES, b0, w)
    train = _train(spark, tables_dir).select(F.lit("train").alias("split"), LABEL, pred.alias("p"))
    test = _test(spark, tables_dir).select(F.lit("test").alias("split"), LABEL, pred.alias("p"))
    return metrics_table(train.unionByName(test), LABEL, "p", ["split"])


def residual_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual and predicted fare and absolute error of every 2015 trip under the least-squares model."""
    b0, w = ols_fit(spark, tables_dir)
    pred = lin.prediction(OLS_FEATURES, b0, w)
    out = _test(spark, tables_dir).select("row_id", F.col(LABEL).alias("actual"), pred.alias("predicted"))
    return out.withColumn("abs_error", F.abs(F.col("actual") - F.col("predicted")))


def log_target_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares on log1p(fare), predictions through expm1 for 2015 trips (no label needed to score)."""
    b0, w = ols_fit(spark, tables_dir, label="_log_fare")
    pred = F.expm1(lin.prediction(OLS_FEATURES, b0, w))
    return _test(spark, tables_dir).select("row_id", F.col(LABEL).alias("actual"), pred.alias("predicted"))


WHAT_IF_DISTANCES = [0.5, 1.0, 2.0, 5.0, 10.0, 20.0]


def what_if_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean predicted fare of 2015 trips with distance alone set to 0.5, 1, 2, 5, 10 and 20 km."""
    b0, w = ols_fit(spark, tables_dir)
    test = _test(spark, tables_dir)
    swept = test.select(*[c for c in OLS_FEATURES if c != "distance"], F.explode(F.array(*[F.lit(d) for d in WHAT_IF_DISTANCES])).alias("distance"))
    pred = lin.prediction(OLS_FEATURES, b0, w)
    return swept.groupBy(F.col("distance").alias("distance_km")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.avg(pred).alias("mean_fare")
    )


CONTRASTS = [
    ("traffic", "traffic_condition", "Flow Traffic", "Congested Traffic"),
    ("weather", "weather", "sunny", "stormy"),
    ("car", "car_condition", "Bad", "Excellent"),
]


def category_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean predicted fare change when one category moves between two labels, other inputs fixed."""
    train = _train(spark, tables_dir)
    learned = learn_labels(train, CATEGORY_FEATURES)
    labels = [(c, v) for c, values in learned.items() for v in values]
    used = [(c, v) for c, values in learned.items() for v in values[1:]]
    p = len(OLS_FEATURES)
    summary = _grams_with_labels(train.withColumn("block", F.lit(0)), labels).get(0, lin.Gram.zero(p + len(labels)))
    _, w = lin.solve_ridge(summary.select([*range(p), *[p + labels.index(x) for x in used]]), 0.0)
    effect = dict(zip(used, w[p:]))
    # The model is linear, so a change of label moves the fare of every row by the same amount.
    changes = [(name, float(effect.get((c, second), 0.0) - effect.get((c, first), 0.0))) for name, c, first, second in CONTRASTS]
    moves = F.array(*[F.struct(F.lit(name).alias("contrast"), F.lit(change).alias("change")) for name, change in changes])
    rows = _test(spark, tables_dir).select(F.inline(moves))
    return rows.groupBy("contrast").agg(F.count(F.lit(1)).cast("long").alias("rows"), F.avg("change").alias("mean_change"))


# ---------------------------------------------------------------------------------------------
# Expanding-window cross-validation


def _cv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with a parseable pickup time, numbered in time order, with their CV block."""
    rows = _train(spark, tables_dir).select(
        "row_id", *OLS_FEATURES, LABEL, *CATEGORY_FEATURES, parse_export_ts(F.col("pickup_datetime")).alias("pickup_ts")
    )
    rows = rows.where(F.col("pickup_ts").isNotNull())
    # Only the columns the folds use are numbered and checkpointed.
    return global_index(rows, [F.col("pickup_ts"), F.col("row_id")], "pos")


def _blocks(indexed: DataFrame, k: int = 5) -> tuple[DataFrame, int, int]:
    """Block 0 holds the first n - k·m positions; blocks 1..k hold m positions each (m = n // (k+1))."""
    n = indexed.count()
    m = n // (k + 1)
    start = n - k * m
    block = F.when(F.col("pos") < start, F.lit(0)).otherwise(F.least(F.lit(k), F.lit(1) + ((F.col("pos") - start) / F.lit(max(m, 1))).cast("int")))
    return indexed.withColumn("block", block.cast("int")), n, m


def _fold_errors(df: DataFrame, preds: dict[int, F.Column], k: int) -> dict[int, tuple]:
    """Per validation block (fold + 1): rows, MAE, RMSE and R² of its fold's predictions."""
    pred = F.lit(None).cast("double")
    for fold, p in preds.items():
        pred = F.when(F.col("block") == fold + 1, p).otherwise(pred)
    m = metrics_table(df.where(F.col("block") >= 1).withColumn("_p", pred), LABEL, "_p", ["block"]).collect()
    return {r["block"] - 1: (r["rows"], r["mae"], r["rmse"], r["r2"]) for r in m}


def cross_validate_ols(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Least squares refitted on each of five expanding time folds; per-fold and mean/std metrics."""
    df, n, m = _blocks(_cv_rows(spark, tables_dir), k)
    grams = lin.gram_by(df, "block", OLS_FEATURES, LABEL)
    preds, train_rows = {}, {}
    acc = lin.Gram.zero(len(OLS_FEATURES))
    for fold in range(k):
        acc = acc + grams.get(fold, lin.Gram.zero(len(OLS_FEATURES)))
        b0, w = lin.solve_ridge(acc, 0.0)
        preds[fold] = lin.prediction(OLS_FEATURES, b0, w)
        train_rows[fold] = int(acc.n)
    errs = _fold_errors(df, preds, k)
    rows = [(str(f), train_rows[f], int(errs[f][0]), errs[f][1], errs[f][2], errs[f][3]) for f in range(k) if f in errs]
    for name, fn in (("mean", np.mean), ("std", np.std)):
        vals = [[r[i] for r in rows] for i in (3, 4, 5)]
        rows.append((name, None, None, *[float(fn(v)) if all(x is not None for x in v) else None for v in vals]))
    return spark.createDataFrame(rows, "fold string, train_rows bigint, valid_rows bigint, mae double, rmse double, r2 double")


def _grams_with_labels(df: DataFrame, labels: list[tuple[str, str]]) -> dict[int, lin.Gram]:
    """Per block, the summary of the numeric features followed by one 0/1 column per (category, label).

    The products of 0/1 columns are counts and sums per label, so rows are first reduced to one per
    block and combination of labels; no 0/1 column is ever built.
    """
    measures = [*OLS_FEATURES, LABEL]
    numeric = lin.gram_by(df, "block", OLS_FEATURES, LABEL)
    sums = [F.sum(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(measures)]
    cells = lin.complete_rows(df, measures).groupBy("block", *CATEGORY_FEATURES).agg(F.count(F.lit(1)).alias("n"), *sums).persist()
    entry = {c: F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in CATEGORY_FEATURES}
    single = cells.select("*", F.explode(F.array(*entry.values())).alias("e")).where(F.col("e.v").isNotNull())
    single = single.groupBy("block", "e").agg(F.sum("n").alias("n"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(len(measures))])
    both = [F.struct(entry[a].alias("a"), entry[b].alias("b")) for a, b in combinations(CATEGORY_FEATURES, 2)]
    pairs = cells.select("block", "n", F.inline(F.array(*both))).where(F.col("a.v").isNotNull() & F.col("b.v").isNotNull())
    singles, pairs = single.collect(), pairs.groupBy("block", "a", "b").agg(F.sum("n").alias("n")).collect()
    cells.unpersist()

    p = len(OLS_FEATURES)
    slot = {label: p + j for j, label in enumerate(labels)}
    out = {}
    for block, g in numeric.items():
        together = np.zeros((p + len(labels), p + len(labels)))  # rows that have both labels
        xm, cxy, cxx = np.zeros(len(together)), np.zeros(len(together)), np.zeros_like(together)
        xm[:p], cxy[:p] = g.xm, g.cxy
        for r in singles:
            if r["block"] == block:
                j, n = slot[tuple(r["e"])], r["n"]
                together[j, j] = n
                xm[j] = n / g.n
                cxx[j, :p] = cxx[:p, j] = [r[f"s{i}"] - n * g.xm[i] for i in range(p)]
                cxy[j] = r[f"s{p}"] - n * g.ym
        for r in pairs:
            if r["block"] == block:
                a, b = slot[tuple(r["a"])], slot[tuple(r["b"])]
                together[a, b] = together[b, a] = r["n"]
        cxx[p:, p:] = together[p:, p:] - g.n * np.outer(xm[p:], xm[p:])
        cxx[:p, :p] = g.cxx
        out[block] = lin.Gram(g.n, xm, g.ym, cxx, cxy, g.cyy)
    return out


def _label_effects(labels: list[tuple[str, str]], weights: Sequence[float]) -> F.Column:
    """The sum of the weights of a row's labels; labels without a weight add nothing."""
    total = F.lit(0.0)
    for c in CATEGORY_FEATURES:
        known = [(v, w) for (name, v), w in zip(labels, weights) if name == c]
        if known:
            effects = F.create_map(*[F.lit(x) for v, w in known for x in (v, float(w))])
            total = total + F.coalesce(F.try_element_at(effects, F.col(c)), F.lit(0.0))
    return total


def ablation_categories(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Expanding-window CV MAE of least squares with and without drop-first category columns."""
    df, n, m = _blocks(_cv_rows(spark, tables_dir), k)
    # Distinct labels per block: a small table (labels, not rows).
    lab_rows = (
        df.select("block", F.inline(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in CATEGORY_FEATURES])))
        .where(F.col("v").isNotNull())
        .distinct()
        .collect()
    )
    labels = sorted({(r["c"], r["v"]) for r in lab_rows})
    grams = _grams_with_labels(df, labels)
    p = len(OLS_FEATURES)
    out = []
    for variant in ("base", "with_categories"):
        preds = {}
        acc = lin.Gram.zero(p + len(labels))
        for fold in range(k):
            acc = acc + grams.get(fold, lin.Gram.zero(p + len(labels)))
            used = []
            if variant == "with_categories":
                for c in CATEGORY_FEATURES:
                    used += sorted({(c, r["v"]) for r in lab_rows if r["c"] == c and r["block"] <= fold})[1:]
            b0, w = lin.solve_ridge(acc.select([*range(p), *[p + labels.index(x) for x in used]]), 0.0)
            preds[fold] = lin.prediction(OLS_FEATURES, b0, w[:p]) + _label_effects(used, w[p:])
        errs = _fold_errors(df, preds, k)
        maes = [errs[f][1] for f in range(k) if f in errs]
        out.append((variant, float(np.mean(maes)), float(np.std(maes))))
    return spark.createDataFrame(out, "variant string, mean_mae double, std_mae double")


# ---------------------------------------------------------------------------------------------
# Penalty tuning on a sample, lasso ranking

RIDGE_ALPHAS = [0.01, 0.1, 1.0, 10.0, 100.0]


def tune_on_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1, folds: int = 3, seed: int = 42) -> DataFrame:
    """Ridge penalty chosen by 3-fold CV RMSE on a seeded 10% sample, then refitted on all training rows.

    Sample membership and folds are hashes of the row id (copies of a line stay together), so the
    draw is independent of partitioning; all fold fits come from one grouped aggregate.
    """
    train = _train(spark, tables_dir)
    sample = train.where(hash_unit("row_id", seed) < fraction).withColumn("fold", hash_fold("row_id", seed + 1, folds))
    grams = lin.gram_by(sample, "fold", OLS_FEATURES, LABEL)
    scores = []
    for alpha in RIDGE_ALPHAS:
        rmses = []
        for f, g in grams.items():
            fit = sum((h for j, h in grams.items() if j != f), lin.Gram.zero(len(OLS_FEATURES)))
            if fit.n < 2 or g.n == 0:
                continue
            b0, w = lin.solve_ridge(fit, alpha)
            rmses.append(math.sqrt(lin.sse(g, b0, w) / g.n))
        scores.append((alpha, float(np.mean(rmses)) if rmses else None))
    valid = [s for s in scores if s[1] is not None]
    best = min(valid, key=lambda s: (s[1], s[0]))[0] if valid else None
    # The winner is refitted on every training row: one more aggregate over all of them.
    full = lin.gram(train, OLS_FEATURES, LABEL)
    lin.solve_ridge(full, best if best is not None else 0.0)
    refit_rows = int(full.n)
    return spark.createDataFrame(
        [(a, r, a == best, refit_rows) for a, r in scores], "alpha double, cv_rmse double, chosen boolean, refit_rows bigint"
    )


def lasso_select(spark: SparkSession, tables_dir: str, alpha: float = 0.01) -> DataFrame:
    """Features ranked by |lasso coefficient| on standardised training inputs; non-zero ones kept."""
    train = lin.complete_rows(training_trips(spark, tables_dir), [*NUMERIC_FEATURES, LABEL])
    g = lin.gram(train, NUMERIC_FEATURES, LABEL)
    sd = np.sqrt(np.maximum(np.diag(g.cxx) / g.n, 0.0))
    scale = np.where(sd > 0, sd, 1.0)
    z = lin.Gram(g.n, np.zeros(len(sd)), g.ym, g.cxx / np.outer(scale, scale), g.cxy / scale, g.cyy)
    _, w = lin.solve_elastic_net(z, alpha, 1.0)
    order = sorted(range(len(w)), key=lambda i: (-abs(w[i]), NUMERIC_FEATURES[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(c, float(w[i]), rank[i], bool(w[i] != 0)) for i, c in enumerate(NUMERIC_FEATURES)]
    return spark.createDataFrame(rows, "column_name string, coef double, rank int, kept boolean")
