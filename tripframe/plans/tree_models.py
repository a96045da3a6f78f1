"""Tree-based and pipeline fare models on MLlib: a single tree, a forest, three boosting variants,
importances (the model's own and by permutation), grid and random searches, a leaderboard, the
default persisted fare model, and a save-and-reload check.

Training rows are metro-clean trips of stored years up to 2014 and test rows those of 2015; the
split is made before any fit. Every model is a whole ``PipelineModel`` (feature stage, encoders,
imputer, assembler, regressor, inverse target) so that the fitted object alone can score.
"""

from __future__ import annotations

import hashlib
import math
import random
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripframe.functions.temporal import calendar_parts, parse_export_ts
from tripframe.operators.evaluation import regression_metrics
from tripframe.operators.models import (
    feature_names,
    fit_boosted_model,
    fit_fare_model,
    fit_forest_model,
    prepare_features,
    regressor,
    regressor_stage,
)
from tripframe.operators.ranking import global_index
from tripframe.operators.sampling import exact_split, hash_fold, hash_unit, time_ordered
from tripframe.operators.stages import AIRPORT_FEATURES, CATEGORY_FEATURES, TripFeatures
from tripframe.operators.trees import BinnedRows, boosting_error, forest_error, forest_fits
from tripframe.plans.cleaning import verified_trips
from tripframe.plans.common import test_trips, training_trips
from tripframe.session import model_root, place_rows, work_path

_FITTED: dict[tuple, PipelineModel] = {}


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return place_rows(training_trips(spark, tables_dir))


def _fitted_forest(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The forest of ``fit_random_forest``, fitted once per session and trip table."""
    key = (spark.sparkContext.applicationId, default_model_path(spark, tables_dir), "forest")
    if key not in _FITTED:
        _FITTED[key] = fit_forest_model(training_trips(spark, tables_dir), False, **FOREST)
    return _FITTED[key]


def split_metrics(model: PipelineModel, spark: SparkSession, tables_dir: str) -> DataFrame:
    """rows, MAE, RMSE and R² of predicted against actual fare on the training and 2015 rows."""
    train = training_trips(spark, tables_dir).withColumn("split", F.lit("train"))
    test = test_trips(spark, tables_dir).withColumn("split", F.lit("test"))
    scored = model.transform(train.unionByName(test))
    return regression_metrics(scored, "fare_amount", "prediction", ["split"], with_mse=False)


TREE = dict(maxDepth=12, minInstancesPerNode=5)
FOREST = dict(trees=50, max_depth=10, seed=42)


def fit_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One regression tree (depth 12, at least 5 rows per leaf) on the airport features."""
    model = fit_fare_model(_train(spark, tables_dir), regressor("decision_tree", **TREE), log_target=False)
    return split_metrics(model, spark, tables_dir)


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50 bagged trees of depth 10, every feature considered at each split, seed 42."""
    return split_metrics(_fitted_forest(spark, tables_dir), spark, tables_dir)


def fit_gradient_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared-loss boosting: 100 rounds of depth-3 trees at rate 0.1."""
    model = fit_boosted_model(training_trips(spark, tables_dir), False, rounds=100, rate=0.1, max_depth=3)
    return split_metrics(model, spark, tables_dir)


def fit_histogram_boosting(spark: SparkSession, tables_dir: str, rounds: int = 300) -> DataFrame:
    """Binned boosting (255 bins, trees of at most 31 leaves, rate 0.08, up to 300 rounds) that stops when
    a held-out tenth of the training rows has not improved for ten rounds."""
    train = training_trips(spark, tables_dir).withColumn("_holdout", hash_unit("row_id", 7) < 0.1)
    model = fit_boosted_model(
        train, False, held="_holdout", rounds=rounds, rate=0.08, max_depth=30, max_leaves=31, min_leaf=20, max_bins=255, patience=10
    )
    used = len(regressor_stage(model).trees) - 1  # the first tree is the mean
    metrics = split_metrics(model, spark, tables_dir)
    extra = spark.createDataFrame([("rounds", used)], "split string, rows bigint").select(
        "split", "rows", *[F.lit(None).cast("double").alias(c) for c in ("mae", "rmse", "r2")]
    )
    return metrics.unionByName(extra)


def fit_stochastic_boosting(spark: SparkSession, tables_dir: str, rounds: int = 500) -> DataFrame:
    """Deep boosting (500 rounds, rate 0.05, depth 8), each tree on a seeded 80% of rows and of features."""
    train = training_trips(spark, tables_dir)
    model = fit_boosted_model(train, False, rounds=rounds, rate=0.05, max_depth=8, row_share=0.8, feature_share=0.8, seed=42)
    return split_metrics(model, spark, tables_dir)


# ---------------------------------------------------------------------------------------------
# Importances


def _category_of(name: str) -> str:
    for c in CATEGORY_FEATURES:
        if name.startswith(f"{c}__"):
            return c
    return name


def model_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest's impurity importances per input feature (one-hot columns summed per category)."""
    model = _fitted_forest(spark, tables_dir)
    imp = regressor_stage(model).featureImportances.toArray()
    totals: dict[str, float] = {c: 0.0 for c in AIRPORT_FEATURES}
    for name, v in zip(feature_names(model), imp):
        totals[_category_of(name)] = totals.get(_category_of(name), 0.0) + float(v)
    s = sum(totals.values()) or 1.0
    ordered = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))
    rows = [(f, v / s, i + 1) for i, (f, v) in enumerate(ordered)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def permutation_importance(spark: SparkSession, tables_dir: str, repeats: int = 3, seed: int = 42) -> DataFrame:
    """Mean and population std of the held-out MAE increase when one feature is shuffled.

    Each repeat is one seeded permutation of the held-out rows: rows are numbered in row order and
    in hash order, and a join on those numbers pairs every row with its partner. For each feature,
    the row takes its partner's value of that feature only; all variants of all repeats are scored
    in one distributed pass of the fitted pipeline's stages after the feature stage.
    """
    model = _fitted_forest(spark, tables_dir)
    tail = PipelineModel(stages=[s for s in model.stages if not isinstance(s, TripFeatures)])
    feats = TripFeatures(keepColumns=["row_id", "fare_amount"]).transform(test_trips(spark, tables_dir))
    base = global_index(feats, [F.col("row_id")], "_pos")
    variants = []
    for r in range(repeats):
        order = global_index(base.select("_pos"), [F.xxhash64(F.lit(seed + r), F.col("_pos")), F.col("_pos")], "_perm")
        partner = base.join(order, "_pos").select(F.col("_perm"), *[F.col(c).alias(f"_p_{c}") for c in AIRPORT_FEATURES])
        paired = base.join(partner, base["_pos"] == partner["_perm"])
        arr = F.array(*[F.lit(f) for f in AIRPORT_FEATURES])
        ex = paired.select("*", F.lit(r).alias("_repeat"), F.explode(arr).alias("_feature"))
        ex = ex.select(
            "row_id", "fare_amount", "_repeat", "_feature",
            *[F.when(F.col("_feature") == f, F.col(f"_p_{f}")).otherwise(F.col(f)).alias(f) for f in AIRPORT_FEATURES],
        )
        variants.append(ex)
    allv = variants[0]
    for v in variants[1:]:
        allv = allv.unionByName(v)
    scored = tail.transform(allv)
    per = scored.groupBy("_repeat", "_feature").agg(F.avg(F.abs(F.col("fare_amount") - F.col("prediction"))).alias("mae"))
    base_mae = tail.transform(base).agg(F.avg(F.abs(F.col("fare_amount") - F.col("prediction")))).first()[0]
    rows = per.collect()
    out = []
    for f in AIRPORT_FEATURES:
        inc = [r["mae"] - base_mae for r in rows if r["_feature"] == f]
        out.append((f, float(np.mean(inc)), float(np.std(inc))))
    ordered = sorted(out, key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame(
        [(f, m, s, i + 1) for i, (f, m, s) in enumerate(ordered)], "feature string, importance_mean double, importance_std double, rank int"
    )


# ---------------------------------------------------------------------------------------------
# Searches and the leaderboard


GRID_TREES = [100, 200]
GRID_DEPTHS = [10, None]
GRID_MIN_SPLIT = [2, 5]
UNLIMITED_DEPTH = 30


def _keep_winner(spark: SparkSession, tables_dir: str, name: str, model: PipelineModel) -> str:
    """Save the refitted winner of a search beside the default model of the same trips."""
    path = f"{default_model_path(spark, tables_dir)}-{name}/{uuid.uuid4().hex}"
    model.write().save(path)
    _mark_complete(spark, path)
    return path


def grid_search_forest(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Every forest setting of a 2×2×2 grid scored by 5-fold CV R² on a seeded 10% sample; the best
    is refitted on all training rows and saved.

    One forest per fold is grown to the full size and depth, and cut back to each smaller setting. A
    node with fewer than ``min_split`` rows is never split; an unlimited depth ends at 30, as in MLlib.
    """
    train = training_trips(spark, tables_dir)
    sample = train.where(hash_unit("row_id", seed) < fraction).withColumn("_fold", hash_fold("row_id", seed + 1, 5)).persist()
    cuts = [(d or UNLIMITED_DEPTH, s) for d in GRID_DEPTHS for s in GRID_MIN_SPLIT]

    def fold_fits(fold: int) -> dict[tuple, float]:
        _, data, groups = prepare_features(sample.withColumn("_held", F.col("_fold") == fold), False, "_held")
        rows = BinnedRows(data, 32, "_held", groups)
        try:
            return forest_fits(rows, GRID_TREES, cuts, seed=seed)
        finally:
            rows.release()

    with ThreadPoolExecutor(max_workers=5) as pool:
        fits = list(pool.map(fold_fits, range(5)))
    sample.unpersist()
    combos = [(t, d, s) for t in GRID_TREES for d in GRID_DEPTHS for s in GRID_MIN_SPLIT]
    scores = [float(np.mean([fit[t, d or UNLIMITED_DEPTH, s] for fit in fits])) for t, d, s in combos]
    order = sorted(range(len(combos)), key=lambda i: (-scores[i], combos[i][0], combos[i][1] if combos[i][1] is not None else 10**9, combos[i][2]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    trees, depth, split = combos[order[0]]
    winner = fit_forest_model(train, False, trees=trees, max_depth=depth or UNLIMITED_DEPTH, min_split=split, seed=seed)
    _keep_winner(spark, tables_dir, "forest", winner)
    rows = [(t, d, s, float(scores[i]), rank[i], rank[i] == 1) for i, (t, d, s) in enumerate(combos)]
    return spark.createDataFrame(rows, "n_trees int, max_depth int, min_split int, mean_r2 double, rank int, best boolean")


LEADERBOARD = [
    ("linear", "linear", {}),
    ("decision_tree", "decision_tree", TREE),
    ("random_forest", "forest", FOREST),
    ("boosting", "boosted", dict(rounds=300, rate=0.08, max_depth=30, max_leaves=31, min_leaf=20, max_bins=255)),
]


def _fit_candidate(train: DataFrame, kind: str, params: dict) -> PipelineModel:
    """A fare pipeline on the log target of one of the grown kinds or of MLlib's."""
    if kind == "boosted":
        return fit_boosted_model(train, True, **params)
    if kind == "forest":
        return fit_forest_model(train, True, **params)
    return fit_fare_model(train, regressor(kind, **params), log_target=True)


def compare_fare_models(
    spark: SparkSession, tables_dir: str, folds: int = 3, seed: int = 42, candidates: Sequence[tuple] = tuple(LEADERBOARD)
) -> DataFrame:
    """Linear, tree, forest and boosting fare models (log target) ranked by 3-fold CV MAE on the
    training rows; test metrics are reported but never used for the choice.

    The fits of all candidates and folds are independent, so they are submitted from separate driver
    threads and run as concurrent Spark jobs.
    """
    train = _train(spark, tables_dir).withColumn("_fold", hash_fold("row_id", seed, folds)).persist()

    def fold_error(kind: str, params: dict, fold: int) -> float:
        model = _fit_candidate(train.where(F.col("_fold") != fold), kind, params)
        miss = F.abs(F.col("fare_amount") - F.col("prediction"))
        return model.transform(train.where(F.col("_fold") == fold)).agg(F.avg(miss)).first()[0]

    def test_metrics(kind: str, params: dict):
        model = _fit_candidate(train, kind, params)
        return {r["split"]: r for r in split_metrics(model, spark, tables_dir).collect()}["test"]

    with ThreadPoolExecutor(max_workers=8) as pool:
        # The longest fits (the last candidates) start first.
        started = [
            (name, [pool.submit(fold_error, kind, params, f) for f in range(folds)], pool.submit(test_metrics, kind, params))
            for name, kind, params in reversed(candidates)
        ]
        rows = []
        for name, errors, test in started:
            m = test.result()
            rows.append((name, float(np.mean([e.result() for e in errors])), m["mae"], m["rmse"], m["r2"]))
    train.unpersist()
    order = sorted(range(len(rows)), key=lambda i: (rows[i][1], rows[i][0]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    out = [(*r, rank[i], rank[i] == 1) for i, r in enumerate(rows)]
    return spark.createDataFrame(
        out, "model string, cv_mae double, test_mae double, test_rmse double, test_r2 double, rank int, winner boolean"
    )


# ---------------------------------------------------------------------------------------------
# The default fare model

DEFAULT_MODEL = dict(rounds=364, rate=0.0837, max_depth=7, min_leaf=94, max_bins=64, seed=42)
# Part of the saved model's key: raise it whenever the pipeline's stages or settings change, so a
# model saved by an earlier layout is never reloaded.
MODEL_LAYOUT = 2


def default_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the default model of a trip table lives: keyed by the table's path, size and time, so a
    changed table gets a new model and an unchanged one is trained once across jobs."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/trip_records.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(path)
    stamp = (
        f"{MODEL_LAYOUT}|{sorted(DEFAULT_MODEL.items())}|{path.toString()}|{summary.getLength()}|"
        f"{summary.getFileCount()}|{fs.getFileStatus(path).getModificationTime()}"
    )
    digest = hashlib.sha1(stamp.encode()).hexdigest()[:16]
    return f"{model_root(spark)}/fare_model-{digest}"


def default_fare_model(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, str]:
    """The default fare model of a tables folder and where it is kept: trained and saved once, then loaded.

    Each save goes to a new subfolder of the model's folder; loading takes the first complete one
    (a save interrupted by a failure leaves an incomplete subfolder that is simply passed over).
    """
    root = default_model_path(spark, tables_dir)
    key = (spark.sparkContext.applicationId, root)
    if key in _FITTED:
        return _FITTED[key], root
    found = _complete_models(spark, root)
    if found:
        path = found[0]
    else:
        model = fit_boosted_model(training_trips(spark, tables_dir), True, **DEFAULT_MODEL)
        path = f"{root}/{uuid.uuid4().hex}"
        model.write().save(path)
        _mark_complete(spark, path)
    _FITTED[key] = PipelineModel.load(path)
    return _FITTED[key], root


_COMPLETE = "_MODEL_COMPLETE"


def _mark_complete(spark: SparkSession, path: str) -> None:
    """Write a marker once every stage of a saved model is on disk."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path, _COMPLETE)
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()


def _complete_models(spark: SparkSession, root: str) -> list[str]:
    """Subfolders of ``root`` holding a completely saved pipeline (marker present), in name order."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    out = []
    for st in fs.listStatus(base):
        p = st.getPath()
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(p, _COMPLETE)):
            out.append(p.toString())
    return sorted(out)


def train_fare_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train (or reuse) and persist the default boosted fare model; report train and test metrics."""
    model, _ = default_fare_model(spark, tables_dir)
    return split_metrics(model, spark, tables_dir)


SEARCH_SPACE = {
    "rate": ("log_uniform", 0.03, 0.3),
    "rounds": ("int", 150, 499),
    "max_depth": ("int", 3, 7),
    "min_leaf": ("int", 20, 99),
}


def draw_candidates(n: int, seed: int, space: dict | None = None) -> list[dict]:
    """Seeded draws from a search space of lists (``("choice", [...])``) and integer, uniform and
    log-uniform ranges (``("int" | "uniform" | "log_uniform", lo, hi)``)."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        c = {}
        for k, spec in (space or SEARCH_SPACE).items():
            kind = spec[0]
            if kind == "choice":
                c[k] = rng.choice(list(spec[1]))
            elif kind == "int":
                c[k] = rng.randint(spec[1], spec[2])
            elif kind == "log_uniform":
                c[k] = math.exp(rng.uniform(math.log(spec[1]), math.log(spec[2])))
            elif kind == "uniform":
                c[k] = rng.uniform(spec[1], spec[2])
            else:
                raise ValueError(f"unknown distribution {kind!r}")
        out.append(c)
    return out


def tune_fare_model(
    spark: SparkSession, tables_dir: str, candidates: int = 20, folds: int = 3, seed: int = 42, space: dict | None = None
) -> DataFrame:
    """Random search of boosted-tree settings by 3-fold CV MAE (log target); the best is refitted on all
    training rows and saved."""
    train = training_trips(spark, tables_dir).withColumn("_fold", hash_fold("row_id", seed, folds)).persist()
    draws = draw_candidates(candidates, seed, space)
    prepared = [prepare_features(train.withColumn("_held", F.col("_fold") == fold), True, "_held")[1:] for fold in range(folds)]
    # There are more fits than cores: up to a million rows, each runs in a task of its own and waits for no other.
    rows_of = [(BinnedRows(data, 64, "_held", groups, alone=1_000_000), groups) for data, groups in prepared]
    with ThreadPoolExecutor(max_workers=max(8, spark.sparkContext.defaultParallelism)) as pool:
        errors = [[pool.submit(boosting_error, rows, groups, seed=seed, **draw) for rows, groups in rows_of] for draw in draws]
        scores = [float(np.mean([error.result() for error in fold_errors])) for fold_errors in errors]
    for rows, _ in rows_of:
        rows.release()
    train.unpersist()
    best = min(range(len(draws)), key=lambda i: (scores[i], i))
    _keep_winner(spark, tables_dir, "search", fit_boosted_model(train.drop("_fold"), True, seed=seed, **draws[best]))
    rows = [(i, d["rate"], d["rounds"], d["max_depth"], d["min_leaf"], scores[i], i == best) for i, d in enumerate(draws)]
    return spark.createDataFrame(
        rows, "candidate int, learning_rate double, rounds int, max_depth int, min_leaf int, cv_mae double, chosen boolean"
    )


UNTUNED_FOREST = dict(trees=50, max_depth=10, min_leaf=1, min_split=2, feature_share=1.0)
FOREST_SPACE = {
    "trees": ("int", 100, 499),
    "max_depth": ("int", 8, 29),
    "min_leaf": ("int", 1, 9),
    "min_split": ("int", 2, 19),
    "feature_share": ("uniform", 0.3, 1.0),
}


def train_verified_forest(
    spark: SparkSession, tables_dir: str, candidates: int = 5, folds: int = 5, seed: int = 42, space: dict | None = None
) -> DataFrame:
    """Random search of forest settings on verified trips, compared with an untuned forest (candidate 0).

    A fifth of the trips is held out before anything is fitted. On the rest, each setting is scored by its mean
    absolute error of log(1 + fare) over expanding folds: it learns from the earlier trips and is judged on the next ones.
    The best draw is refitted on all training rows and saved with its feature preparation; only then are the held-out
    trips scored.
    """
    time = parse_export_ts(F.col("pickup_datetime"))
    trips = verified_trips(spark, tables_dir).withColumn("_time", time).where(F.col("_time").isNotNull()).dropDuplicates(["row_id"])
    split = exact_split(trips.withColumns(calendar_parts(F.col("_time"))), "row_id", 0.2, seed)
    train, test = (split.where(F.col("split") == part) for part in ("train", "test"))
    ordered = time_ordered(train, [F.col("_time"), F.col("row_id")], "_at")
    rows = ordered.count()
    size = rows // (folds + 1)
    starts = [rows - (folds - i) * size for i in range(folds)]
    prepared = [
        prepare_features(ordered.where(F.col("_at") < start + size).withColumn("_held", F.col("_at") >= start), True, "_held", "logged")[1:]
        for start in starts
    ]
    data = [BinnedRows(part, 32, "_held", groups) for part, groups in prepared]
    draws = [UNTUNED_FOREST, *draw_candidates(candidates, seed, space or FOREST_SPACE)]

    def refit(draw: dict) -> tuple[PipelineModel, Row]:
        model = fit_forest_model(train, True, "logged", seed=seed, **draw)
        return model, regression_metrics(model.transform(test), "fare_amount", "prediction", ["split"], with_mse=False).first()

    with ThreadPoolExecutor(max_workers=8) as pool:
        # The longest fits start first.
        order = sorted(range(len(draws)), key=lambda i: -draws[i]["trees"])
        errors = {i: [pool.submit(forest_error, part, "_held", seed=seed, **draws[i]) for part in reversed(data)] for i in order}
        untuned = pool.submit(refit, UNTUNED_FOREST)
        scores = [float(np.mean([e.result() for e in errors[i]])) for i in range(len(draws))]
        best = min(range(1, len(draws)), key=lambda i: (scores[i], i))
        model, tuned = refit(draws[best])
        metrics = {0: untuned.result()[1], best: tuned}
    for part in data:
        part.release()
    _keep_winner(spark, tables_dir, "verified-forest", model)
    out = [
        (i, *(d[k] for k in ("trees", "max_depth", "min_leaf", "min_split", "feature_share")), scores[i], i == best,
         *(metrics[i][m] if i in metrics else None for m in ("mae", "rmse", "r2")))
        for i, d in enumerate(draws)
    ]
    return spark.createDataFrame(
        out,
        "candidate int, n_trees int, max_depth int, min_leaf int, min_split int, feature_share double, cv_mae double, "
        "chosen boolean, test_mae double, test_rmse double, test_r2 double",
    )


def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares on the airport features (log target), saved whole, reloaded, and both scored.

    Both models score the same rows in one chain: the first prediction is kept, the first model's
    working columns are dropped, and the reloaded model scores the original columns again.
    """
    model = fit_fare_model(_train(spark, tables_dir), regressor("linear"), log_target=True)
    path = work_path(spark, "ols_model")
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    test = test_trips(spark, tables_dir).drop("fare_amount")
    cols = test.columns
    first = model.transform(test).select(*cols, F.col("prediction").alias("pred_before"))
    second = reloaded.transform(first)
    return second.select("row_id", "pred_before", F.col("prediction").alias("pred_after"))
