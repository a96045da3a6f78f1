"""Laws of the MLlib fare models: they beat the mean predictor, rank distance first, repeat under
a fixed seed, and predict identically after a reload."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.conftest import duck
from tripframe.operators import trees
from tripframe.operators.trees import fit_boosted_trees
from tripframe.plans import tree_models as tm
from tripframe.plans.common import METRO_CTE_SQL, trips


@pytest.fixture(scope="module")
def mean_predictor_mae(sf001):
    sql = f"""WITH {METRO_CTE_SQL}
    SELECT avg(abs(t.fare_amount - m.mu)) AS mae FROM metro t,
           (SELECT avg(fare_amount) AS mu FROM metro WHERE year <= 2014) m WHERE t.year = 2015"""
    return duck(sf001, sql)["mae"][0]


def test_forest_beats_mean_and_tree(spark, sf001, mean_predictor_mae):
    forest = {r["split"]: r for r in tm.fit_random_forest(spark, sf001).collect()}
    tree = {r["split"]: r for r in tm.fit_decision_tree(spark, sf001).collect()}
    assert forest["test"]["mae"] < mean_predictor_mae
    assert tree["test"]["mae"] < mean_predictor_mae
    assert forest["test"]["mae"] <= tree["test"]["mae"] * 1.05
    assert forest["test"]["rmse"] >= forest["test"]["mae"]


def test_importances(spark, sf001):
    imp = tm.model_importance(spark, sf001).collect()
    assert len(imp) == 19 and abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert imp[0]["feature"] == "distance"
    perm = tm.permutation_importance(spark, sf001).collect()
    assert len(perm) == 19
    assert perm[0]["feature"] == "distance"


def test_reload_gives_identical_predictions(spark, sf001):
    rows = tm.save_and_reload_model(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["pred_before"] == pytest.approx(r["pred_after"], rel=1e-12)


def test_draw_candidates_seeded_and_in_range():
    space = {"a": ("int", 3, 9), "b": ("log_uniform", 0.03, 0.3), "c": ("choice", ["x", "y"]), "d": ("uniform", 0.3, 1.0)}
    one = tm.draw_candidates(20, 7, space)
    assert one == tm.draw_candidates(20, 7, space) and one != tm.draw_candidates(20, 8, space)
    for c in one:
        assert 3 <= c["a"] <= 9 and 0.03 <= c["b"] <= 0.3 and c["c"] in ("x", "y") and 0.3 <= c["d"] <= 1.0


def test_boosting_training_loss_never_rises(spark, sf0001):
    from tripframe.operators.models import fit_fare_model, regressor, regressor_stage, with_label
    from tripframe.plans.common import training_trips

    train = training_trips(spark, sf0001)
    model = fit_fare_model(train, regressor("gbt", maxIter=20, maxDepth=3, stepSize=0.1), log_target=False)
    gbt = regressor_stage(model)
    # The fitted stages in front of the regressor turn trips into its feature vectors.
    features = PipelineModel(stages=model.stages[: model.stages.index(gbt)])
    losses = gbt.evaluateEachIteration(features.transform(with_label(train, False)), "squared")
    assert len(losses) == 20
    assert all(b <= a + 1e-9 for a, b in zip(losses, losses[1:]))


@pytest.fixture(scope="module")
def points(spark):
    """Made-up rows whose label depends on the first of three inputs only."""
    rows = [(i, Vectors.dense([i % 17, (i * 7) % 11, (i * 5) % 13]), float(3 * (i % 17)), i % 10 == 0) for i in range(400)]
    return spark.createDataFrame(rows, ["row_id", "features", "label", "held"])


def test_boosting_stops_when_held_out_rows_stop_improving(points):
    noisy = points.withColumn("label", F.col("label") + F.pmod(F.hash("row_id"), F.lit(7)))
    model = fit_boosted_trees(noisy, ["a", "b", "c"], rounds=30, rate=0.7, max_depth=5, held="held", patience=2)
    errors = model.evaluateEachIteration(noisy.where("held"), "squared")[1:]  # the first tree is the mean
    assert len(errors) < 30 and errors.index(min(errors)) == len(errors) - 3


def test_each_tree_sees_its_share_of_features(points):
    model = fit_boosted_trees(
        points, ["a", "b", "b"], rounds=5, rate=0.5, max_depth=3, row_share=0.8, feature_share=0.5
    )
    used = [{i for i, v in enumerate(t.featureImportances.toArray()) if v > 0} for t in model.trees[1:]]
    assert len(used) == 5 and all(u <= {0} or u <= {1, 2} for u in used)


def test_leaderboard_has_one_winner(spark, sf0001):
    quick = [("linear", "linear", {}), ("boosting", "gbt", dict(maxIter=5, maxDepth=3, stepSize=0.5))]
    rows = tm.compare_fare_models(spark, sf0001, candidates=quick).collect()
    assert [r["winner"] for r in sorted(rows, key=lambda r: r["rank"])] == [True, False]
    assert min(rows, key=lambda r: r["cv_mae"])["winner"] and all(r["test_rmse"] >= r["test_mae"] for r in rows)


def test_boosting_reports_its_rounds(spark, sf0001):
    rows = {r["split"]: r for r in tm.fit_histogram_boosting(spark, sf0001, rounds=3).collect()}
    assert rows["rounds"]["rows"] == 3 and rows["rounds"]["mae"] is None
    assert rows["test"]["rmse"] >= rows["test"]["mae"] > 0


@pytest.fixture(scope="module")
def noisy(spark):
    """Made-up rows whose label depends on four of five inputs, with some noise."""
    draw = np.random.default_rng(1)
    x = np.round(draw.random((1500, 5)) * 36) / 4
    x[:, 4] = x[:, 4] > 6
    y = 2 * x[:, 0] + 5 * (x[:, 1] > 4) + x[:, 2] * x[:, 4] + draw.normal(size=len(x)) / 3
    rows = [(i, Vectors.dense(v), float(t), i % 5 == 0) for i, (v, t) in enumerate(zip(x.tolist(), y))]
    return spark.createDataFrame(rows, ["row_id", "features", "label", "held"])


def grower(noisy):
    rows = noisy.orderBy("row_id").collect()
    x, y = np.array([r["features"].toArray() for r in rows]), np.array([r["label"] for r in rows])
    alone = trees.Exchange("", 0, 1)
    bins = trees.Bins(trees.bin_edges(x, 32))
    return trees.Grower(bins.encode(x), bins, alone), x, y


def test_several_tasks_grow_the_trees_of_one(noisy):
    """Four tasks exchange histograms; with few distinct values per input their bins are those of one task."""
    fits = []
    for rows_each in (10_000, 400):
        model = fit_boosted_trees(noisy, list("abcde"), rate=0.2, rounds=20, max_depth=4, held="held", rows_each=rows_each)
        fits.append(np.array([r["prediction"] for r in model.transform(noisy).orderBy("row_id").collect()]))
    assert np.mean(np.abs(fits[0] - fits[1]) < 1e-6) > 0.99


def test_fits_repeat_under_another_row_layout(noisy):
    predictions = [
        {r["row_id"]: r["prediction"] for r in fit_boosted_trees(rows, list("abcde"), rate=0.3, rounds=5, max_depth=3, row_share=0.8).transform(noisy).collect()}
        for rows in (noisy, noisy.orderBy(F.hash("row_id")).repartition(5))
    ]
    assert predictions[0] == predictions[1]


def test_leaf_budget_takes_the_best_splits(noisy):
    grow, _, y = grower(noisy)
    whole, _ = grow.grow(y, np.ones(len(y)), max_depth=30, min_leaf=5)
    nodes, values = grow.grow(y, np.ones(len(y)), max_depth=30, min_leaf=5, max_leaves=12)
    assert sum(node[6] < 0 for node in nodes) == 12 < sum(node[6] < 0 for node in whole)
    gain = lambda node: node[5] * node[2]
    taken = {(node[2], node[3]) for node in nodes if node[6] >= 0}
    leaves = {(node[2], node[3]) for node in nodes if node[6] < 0}
    left_out = [gain(node) for node in whole if (node[2], node[3]) in leaves]
    last = nodes[max(n[6] for n in nodes)]  # a child of the last split
    parent = next(node for node in nodes if last[0] in node[6:8])
    assert len(taken) == 11 and max(left_out) <= gain(parent) + 1e-9
    assert np.unique(values).size == 12


def test_a_tree_cut_back_equals_one_grown_smaller(noisy):
    grow, _, y = grower(noisy)
    weight = (np.arange(len(y)) % 4 > 0) * (1.0 + np.arange(len(y)) % 2)
    cuts = [(30, 2), (4, 2), (30, 40), (4, 40)]
    nodes, values = grow.grow(y, weight, 30, cuts=cuts)
    for (depth, split), cut in zip(cuts, values):
        smaller, alone = grow.grow(y, weight, depth, min_split=split)
        assert np.allclose(cut, alone)
        assert all(node[2] >= split for node in smaller if node[6] >= 0)


def test_forest_predicts_the_mean_of_its_trees(noisy):
    forest = trees.fit_forest(noisy, 5, trees=9, max_depth=6, feature_share=0.6, min_split=5)
    point = noisy.first()["features"]
    assert forest.predict(point) == pytest.approx(np.mean([tree.predict(point) for tree in forest.trees]))
    assert len({tree.toDebugString.split("numNodes")[1] for tree in forest.trees}) > 1


def test_forest_error_is_that_of_a_forest_without_the_held_rows(noisy):
    settings = dict(trees=7, max_depth=8, feature_share=0.6, min_leaf=2, min_split=6, max_bins=64)
    model = trees.fit_forest(noisy.where("NOT held"), 5, **settings)
    miss = model.transform(noisy.where("held")).agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
    assert trees.forest_error(noisy, "held", **settings) == pytest.approx(miss, rel=1e-6)


def test_verified_forest_is_searched_compared_and_saved(spark, sf0001):
    space = {**tm.FOREST_SPACE, "trees": ("int", 5, 12)}
    rows = {r["candidate"]: r for r in tm.train_verified_forest(spark, sf0001, candidates=3, space=space).collect()}
    chosen = [i for i, r in rows.items() if r["chosen"]]
    assert len(rows) == 4 and chosen == [min((1, 2, 3), key=lambda i: (rows[i]["cv_mae"], i))]
    assert {i for i, r in rows.items() if r["test_mae"] is not None} == {0, *chosen}
    saved = tm._complete_models(spark, f"{tm.default_model_path(spark, sf0001)}-verified-forest")
    fares = PipelineModel.load(saved[-1]).transform(trips(spark, sf0001)).where("prediction > 0")
    assert fares.count() > 0


def test_searches_choose_the_best_score(spark, sf0001):
    grid = tm.grid_search_forest(spark, sf0001, fraction=0.5).collect()
    assert len(grid) == 8 and [r["rank"] for r in grid if r["best"]] == [1]
    assert all(r["mean_r2"] <= max(g["mean_r2"] for g in grid if g["best"]) <= 1 for r in grid)
    space = {"rate": ("log_uniform", 0.05, 0.3), "rounds": ("int", 5, 9), "max_depth": ("int", 2, 4), "min_leaf": ("int", 5, 9)}
    tuned = tm.tune_fare_model(spark, sf0001, candidates=3, space=space).collect()
    assert min(tuned, key=lambda r: r["cv_mae"])["chosen"] and sum(r["chosen"] for r in tuned) == 1


@pytest.mark.parametrize("fit", [tm.train_fare_model, tm.fit_gradient_boosting, lambda *a: tm.fit_stochastic_boosting(*a, rounds=40)])
def test_fitted_models_beat_the_mean(spark, sf0001, fit):
    rows = {r["split"]: r for r in fit(spark, sf0001).collect()}
    mean = duck(sf0001, f"WITH {METRO_CTE_SQL} SELECT avg(abs(fare_amount - (SELECT avg(fare_amount) FROM metro WHERE year <= 2014))) AS mae FROM metro WHERE year = 2015")
    assert rows["test"]["mae"] < mean["mae"][0] and rows["train"]["rmse"] >= rows["train"]["mae"]


def test_tasks_share_the_small_nodes_of_a_deep_tree(spark):
    """Four tasks grow trees to single rows, as one does; most of their nodes are finished by one task each."""
    draw = np.random.default_rng(2)
    x = np.round(draw.random((6000, 3)) * 30)
    rows = [(i, Vectors.dense(v), float(v @ [900, 30, 1] + i % 3), i % 6 == 0) for i, v in enumerate(x)]
    data = spark.createDataFrame(rows, ["row_id", "features", "label", "held"]).persist()
    cuts = [(30, 2), (5, 2), (30, 50)]
    fits = []
    for rows_each in (10_000, 5_500):
        binned = trees.BinnedRows(data, 32, "held", rows_each=rows_each)
        assert binned.tasks == (1 if rows_each == 10_000 else 4)
        fits.append(trees.forest_fits(binned, [2, 3], cuts))
    assert fits[0].keys() == fits[1].keys() and all(fits[0][k] == pytest.approx(fits[1][k], abs=2e-3) for k in fits[0])
    forest = trees.fit_forest(data, 3, trees=3, max_depth=30, rows_each=5_500)
    alone = trees.fit_forest(data, 3, trees=3, max_depth=30)
    assert [t.numNodes for t in forest.trees] == pytest.approx([t.numNodes for t in alone.trees], rel=0.02)
    assert min(t.numNodes for t in forest.trees) > 2 * trees.NODES_AT_ONCE
    miss = [m.transform(data).agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0] for m in (forest, alone)]
    assert miss[0] == pytest.approx(miss[1], rel=0.02)


def test_tasks_without_rows_take_part(noisy):
    """All rows share two keys, so most of the tasks have none."""
    few = noisy.withColumn("row_id", F.col("row_id") % 2)
    model = fit_boosted_trees(few, list("abcde"), rate=0.3, rounds=5, max_depth=3, rows_each=400)
    missed = model.transform(noisy).agg(F.avg(F.abs(F.col("label") - F.col("prediction"))), F.stddev("label")).first()
    assert missed[0] < missed[1] / 2


def test_many_rows_are_fitted_alone_if_asked(noisy):
    groups = [str(i) for i in range(len(noisy.first()["features"]))]
    shared, alone = (trees.BinnedRows(noisy, 16, "held", groups, rows_each=1000, alone=n) for n in (None, 1_000_000))
    assert shared.tasks > 1 and alone.tasks == 1
    errors = [trees.boosting_error(rows, groups, rounds=5, rate=0.3, max_depth=3, min_leaf=20) for rows in (shared, alone)]
    assert errors[0] == pytest.approx(errors[1])


def test_rows_looked_up_in_blocks_give_the_same_tree(noisy, monkeypatch):
    grow, _, y = grower(noisy)
    weight = np.ones(len(y))
    whole, values = grow.grow(y, weight, 8, min_leaf=5)
    monkeypatch.setattr(trees, "ROWS_AT_ONCE", 300)
    blocks, same = grow.grow(y, weight, 8, min_leaf=5)
    assert [(node[0], *node[6:]) for node in blocks] == [(node[0], *node[6:]) for node in whole]
    assert np.allclose(values, same)
