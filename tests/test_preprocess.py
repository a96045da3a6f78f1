"""Fitted statistics and feature selection against DuckDB; laws of the routed preprocessing."""

import pytest

from tests.conftest import check_against_sql, duck
from tripframe.plans import preprocess as pp
from tripframe.plans.common import METRO_CTE_SQL

CASES = [
    (pp.impute_train_stats, pp.IMPUTE_TRAIN_STATS_SQL),
    (pp.encode_categories, pp.ENCODE_CATEGORIES_SQL),
    (pp.scale_features, pp.SCALE_FEATURES_SQL),
    (pp.winsorize_caps, pp.WINSORIZE_CAPS_SQL),
    (pp.auto_log_plan, pp.AUTO_LOG_PLAN_SQL),
    (pp.variance_filter, pp.VARIANCE_FILTER_SQL),
    (pp.correlated_pairs, pp.CORRELATED_PAIRS_SQL),
    (pp.correlation_filter, pp.CORRELATION_FILTER_SQL),
    (pp.select_k_best, pp.SELECT_K_BEST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    check_against_sql(spark, sf001, query, sql)


def test_auto_scale_rules(spark, sf001):
    rows = {r["column_name"]: r for r in pp.auto_scale_plan(spark, sf001).collect()}
    assert len(rows) == 13
    for r in rows.values():
        if r["distinct"] <= 2:
            assert r["scaler"] == "none"
        elif r["iqr"] == 0:
            assert r["scaler"] == "standard"
        else:
            assert r["scaler"] == ("robust" if r["outlier_pct"] > 1.5 else "standard")
    n = duck(sf001, f"WITH {METRO_CTE_SQL} SELECT count(DISTINCT hour) AS n FROM metro WHERE year <= 2014")["n"][0]
    assert rows["hour"]["distinct"] == n


def test_column_preprocess_uses_training_statistics_only(spark, sf001):
    out = pp.column_preprocess(spark, sf001)
    n_test = duck(sf001, f"WITH {METRO_CTE_SQL} SELECT count(*) AS n FROM metro WHERE year = 2015")["n"][0]
    assert out.count() == n_test
    assert "user_name" not in out.columns and "pickup_latitude" not in out.columns
    assert out.where("distance IS NULL OR passenger_count IS NULL").count() == 0


def test_column_pipeline_persists(spark, sf0001, tmp_path):
    from pyspark.ml import PipelineModel
    from pyspark.sql import functions as F

    from tripframe.plans.common import test_trips, training_trips

    cols = [*pp.PLAIN_ROUTE, *pp.SKEWED_ROUTE]
    train = training_trips(spark, sf0001).withColumns({c: F.col(c).cast("double") for c in cols})
    test = test_trips(spark, sf0001).withColumns({c: F.col(c).cast("double") for c in cols})
    model = pp.column_pipeline().fit(train)
    path = str(tmp_path / "routed")
    model.write().overwrite().save(path)
    a = sorted(model.transform(test).collect())
    b = sorted(PipelineModel.load(path).transform(test).collect())
    assert a == b
    means = model.transform(train).agg(*[F.avg(c).alias(c) for c in pp.PLAIN_ROUTE]).first()
    assert all(abs(means[c]) < 1e-9 for c in pp.PLAIN_ROUTE)


def test_label_encoder_matches_learned_codes(spark, sf001):
    from pyspark.sql import functions as F

    from tripframe.operators.stages import CATEGORY_FEATURES, label_encoder
    from tripframe.plans.common import trips

    raw = trips(spark, sf001)
    train = raw.where(F.col("year") <= 2014)
    model = label_encoder().fit(train)
    codes = {(r["column_name"], r["label"]): r["label_code"] for r in pp.encode_categories(spark, sf001).collect()}
    out = model.transform(raw.where(F.col("year") <= 2015)).select(
        *CATEGORY_FEATURES, *[f"{c}_code" for c in CATEGORY_FEATURES]
    ).distinct().collect()
    for r in out:
        for c in CATEGORY_FEATURES:
            if r[c] is None:
                continue
            learned = codes[(c, r[c])]
            if learned is not None:
                assert int(r[f"{c}_code"]) == learned


def test_auto_scale_plan_matches_sql(spark, sf001):
    check_against_sql(spark, sf001, pp.auto_scale_plan, pp.AUTO_SCALE_PLAN_SQL)
