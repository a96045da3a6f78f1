"""Generic exploration operators against pandas on the smallest tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from tripframe.operators import explore as ex
from tripframe.plans.common import METRO_CTE_SQL, metro_trips


@pytest.fixture(scope="module")
def frames(spark, sf0001):
    return metro_trips(spark, sf0001), duck(sf0001, f"WITH {METRO_CTE_SQL} SELECT * FROM metro")


def test_group_stats(frames):
    df, pdf = frames
    got = {r["weekday"]: r for r in ex.group_stats(df, "weekday", extra_means={"mean_distance": "distance"}).collect()}
    for wd, g in pdf.dropna(subset=["weekday"]).groupby("weekday"):
        r = got[int(wd)]
        assert r["trips"] == len(g)
        assert r["mean"] == pytest.approx(g["fare_amount"].mean())
        assert r["median"] == pytest.approx(g["fare_amount"].median())
        assert r["mean_distance"] == pytest.approx(g["distance"].mean())


def test_value_counts(frames):
    df, pdf = frames
    got = {r["passenger_count"]: (r["rows"], r["share"]) for r in ex.value_counts(df, "passenger_count").collect()}
    exp = pdf["passenger_count"].value_counts()
    for k, n in exp.items():
        assert got[int(k)] == (n, pytest.approx(n / exp.sum()))


def test_histogram(frames):
    df, pdf = frames
    rows = ex.histogram(df, "distance", 10, 0.0, 5.0).orderBy("bin").collect()
    assert [r["bin"] for r in rows] == list(range(10))
    x = pdf["distance"].to_numpy()
    x = x[(x >= 0) & (x <= 5)]
    assert sum(r["rows"] for r in rows) == len(x)


def test_top_k_and_sketch_median(frames):
    df, pdf = frames
    top = ex.top_k(df, [F.col("fare_amount").desc(), F.col("row_id")], 5, ["row_id", "fare_amount"], "dearest").collect()
    exp = pdf.sort_values(["fare_amount", "row_id"], ascending=[False, True]).head(5)
    assert [r["row_id"] for r in top] == list(exp["row_id"]) and [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    med = {r["hour"]: r["median"] for r in ex.approx_group_median(df, "hour", "fare_amount", 1e-4).collect()}
    for h, g in pdf.dropna(subset=["hour"]).groupby("hour"):
        vals = np.sort(g["fare_amount"].to_numpy())
        assert med[int(h)] in vals


def test_correlations_with_gaps_constants_and_large_values(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(400, 4))
    x[:, 1] = x[:, 0] / 100 + 2_000_000  # hardly any spread for its size
    x[:, 3] = 0.1
    gaps = np.where(draw.random(x.shape) < [0.3, 0.1, 0.5, 0], np.nan, x)
    rows = [[None if np.isnan(v) and i % 2 else float(v) for v in row] for i, row in enumerate(gaps)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(5)
    for r in ex.correlation_pairs(df, list("abcd")).collect():
        both = gaps[~np.isnan(gaps[:, [r["ia"], r["ib"]]]).any(axis=1)][:, [r["ia"], r["ib"]]]
        assert r["n"] == len(both)
        assert r["r"] is None if r["ib"] == 3 else r["r"] == pytest.approx(np.corrcoef(both.T)[0, 1], rel=1e-6)
    assert all(r["n"] == 0 and r["r"] is None for r in ex.correlation_pairs(df.limit(0), ["a", "b"]).collect())


@pytest.mark.parametrize("largest", [True, False])
def test_top_k_of_rows_that_are_mostly_copies(spark, largest):
    """Made-up rows: half are copies of the best one, some lack the value, and few values are different."""
    rows = [(1, 99.0 if largest else -99.0)] * 300 + [(i, float(i % 40)) for i in range(2, 300)] + [(500, None), (501, float("nan"))]
    df = spark.createDataFrame(rows, "id long, v double").repartition(6)
    best = sorted({r for r in rows if r[1] is not None and r[1] == r[1]}, key=lambda r: (-r[1] if largest else r[1], r[0]))
    for k in (1, 7, 30, 100):  # more rows than different values, too
        got = ex.top_k_distinct(df.where("NOT isnan(v) OR v IS NULL"), "v", k, "id", ["id"], largest).orderBy("rank").collect()
        assert [(r["rank"], r["id"], r["v"]) for r in got] == [(i + 1, *r) for i, r in enumerate(best[:k])]
