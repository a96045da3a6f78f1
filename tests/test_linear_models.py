"""Linear fare models against NumPy solutions computed on the same rows read by DuckDB."""

import numpy as np
import pytest

from tests.conftest import duck
from tripframe.plans import linear_models as lm
from tripframe.plans.common import METRO_CTE_SQL, OLS_FEATURES

TRAIN_SQL = f"WITH {METRO_CTE_SQL} SELECT * FROM metro WHERE year <= 2014 AND " + " AND ".join(f"{c} IS NOT NULL" for c in OLS_FEATURES)


@pytest.fixture(scope="module")
def xy(sf001):
    df = duck(sf001, TRAIN_SQL)
    return df[OLS_FEATURES].to_numpy(float), df["fare_amount"].to_numpy(float)


def _coefs(frame):
    d = {r["term"]: r["coefficient"] for r in frame.collect()}
    return d["intercept"], np.array([d[c] for c in OLS_FEATURES])


def test_ols_matches_numpy(spark, sf001, xy):
    x, y = xy
    a = np.column_stack([np.ones(len(y)), x])
    beta = np.linalg.lstsq(a, y, rcond=None)[0]
    b0, w = _coefs(lm.fit_ols(spark, sf001))
    np.testing.assert_allclose(np.r_[b0, w], beta, rtol=1e-6, atol=1e-6)


def test_ridge_matches_closed_form(spark, sf001, xy):
    x, y = xy
    xc, yc = x - x.mean(0), y - y.mean()
    w_ref = np.linalg.solve(xc.T @ xc + 1.0 * np.eye(x.shape[1]), xc.T @ yc)
    b0, w = _coefs(lm.fit_ridge(spark, sf001))
    np.testing.assert_allclose(w, w_ref, rtol=1e-6, atol=1e-8)
    assert abs(b0 - (y.mean() - x.mean(0) @ w_ref)) < 1e-6


@pytest.mark.parametrize("query,alpha,ratio", [(lm.fit_lasso, 0.001, 1.0), (lm.fit_elastic_net, 0.001, 0.5)])
def test_penalised_objective_minimal(spark, sf001, xy, query, alpha, ratio):
    x, y = xy
    n = len(y)

    def obj(b0, w):
        r = y - b0 - x @ w
        return r @ r / (2 * n) + alpha * ratio * np.abs(w).sum() + alpha * (1 - ratio) * (w @ w) / 2

    b0, w = _coefs(query(spark, sf001))
    best = obj(b0, w)
    rng = np.random.default_rng(0)
    for _ in range(200):
        dw = rng.normal(scale=1e-4, size=w.shape)
        b_opt = (y - x @ (w + dw)).mean()
        assert obj(b_opt, w + dw) >= best * (1 - 1e-9)


def test_metrics_and_residuals_agree(spark, sf001):
    m = {r["split"]: r for r in lm.regression_metrics(spark, sf001).collect()}
    res = lm.residual_table(spark, sf001).toPandas()
    assert m["test"]["rows"] == len(res)
    assert abs(m["test"]["mae"] - res["abs_error"].mean()) < 1e-9
    assert m["train"]["rmse"] >= m["train"]["mae"]


def test_what_if_linear_in_distance(spark, sf001):
    b0, w = _coefs(lm.fit_ols(spark, sf001))
    rows = sorted((r["distance_km"], r["mean_fare"]) for r in lm.what_if_sweep(spark, sf001).collect())
    assert len(rows) == 6
    for (d1, f1), (d2, f2) in zip(rows, rows[1:]):
        assert abs((f2 - f1) / (d2 - d1) - w[0]) < 1e-6


def test_cross_validation_folds(spark, sf001):
    rows = {r["fold"]: r for r in lm.cross_validate_ols(spark, sf001).collect()}
    assert set(rows) == {"0", "1", "2", "3", "4", "mean", "std"}
    sizes = [rows[str(i)]["train_rows"] for i in range(5)]
    assert sizes == sorted(sizes) and len({rows[str(i)]["valid_rows"] for i in range(5)}) == 1
    maes = [rows[str(i)]["mae"] for i in range(5)]
    assert abs(rows["mean"]["mae"] - np.mean(maes)) < 1e-9


def test_ablation_base_equals_cv(spark, sf001):
    cv = {r["fold"]: r for r in lm.cross_validate_ols(spark, sf001).collect()}
    ab = {r["variant"]: r for r in lm.ablation_categories(spark, sf001).collect()}
    assert abs(ab["base"]["mean_mae"] - cv["mean"]["mae"]) < 1e-9
    # Categories carry no signal here; fitting their columns on the first, small folds costs about 2%.
    assert abs(ab["with_categories"]["mean_mae"] / ab["base"]["mean_mae"] - 1) < 0.03


def test_label_summary_equals_indicator_columns(spark):
    # Made-up trips with a missing label.
    numbers = [[(i * k) % 7 + 0.5 * k for k in range(1, 7)] for i in range(30)]
    cats = [("good" if i % 3 else "bad", ["sunny", "stormy", None][i % 3 if i % 4 else 2], "a" if i % 5 else "b") for i in range(30)]
    names = [*lm.OLS_FEATURES, lm.LABEL]
    schema = ", ".join([f"{c} double" for c in names] + [f"{c} string" for c in lm.CATEGORY_FEATURES] + ["block int"])
    df = spark.createDataFrame([(*n[: len(names)], *c, 0) for n, c in zip(numbers, cats)], schema)
    labels = sorted({(c, row[j]) for row in cats for j, c in enumerate(lm.CATEGORY_FEATURES) if row[j]})
    got = lm._grams_with_labels(df, labels)[0]
    x = np.array([[*n[: len(names) - 1], *[float(c[lm.CATEGORY_FEATURES.index(k)] == v) for k, v in labels]] for n, c in zip(numbers, cats)])
    y = np.array([n[len(names) - 1] for n in numbers])
    assert np.allclose(got.cxx, np.cov(x.T, bias=True) * len(x)) and np.allclose(got.xm, x.mean(axis=0))
    assert np.allclose(got.cxy, (x - x.mean(axis=0)).T @ (y - y.mean()))


def test_tune_on_sample_one_choice(spark, sf001):
    rows = lm.tune_on_sample(spark, sf001).collect()
    assert len(rows) == 5 and sum(r["chosen"] for r in rows) == 1


def test_lasso_select_distance_first(spark, sf001):
    rows = {r["column_name"]: r for r in lm.lasso_select(spark, sf001).collect()}
    assert rows["distance"]["rank"] == 1


def test_category_contrast_three_rows(spark, sf001):
    rows = lm.category_contrast(spark, sf001).collect()
    assert {r["contrast"] for r in rows} == {"traffic", "weather", "car"}
    assert len({r["rows"] for r in rows}) == 1
