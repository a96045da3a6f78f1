"""Exact quantiles and global numbering against NumPy on generated rows with hot values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripframe.operators import ranking


def _interpolated(values, p):
    v = np.sort(np.asarray(values, dtype=float))
    h = (len(v) - 1) * p
    lo = int(np.floor(h))
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (h - lo) * (v[hi] - v[lo])


@pytest.mark.parametrize("target", [1_000_000, 50, 7])
def test_exact_quantiles_many_buckets(spark, monkeypatch, target):
    monkeypatch.setattr(ranking, "TARGET_BUCKET_ROWS", target)
    # Made-up values for the test: three groups, one dominated by a single value, plus null and NaN rows.
    rng = np.random.default_rng(1)
    rows = []
    for g in range(3):
        vals = list(rng.normal(10 * g, 3, size=400))
        vals += [5.0] * (300 if g == 0 else 3)  # a value holding a large share of group 0
        vals += [float(x) for x in rng.integers(0, 4, size=50)]
        rows += [(g, float(x)) for x in vals]
    rows += [(None, 1.0), (1, None), (2, float("nan"))]
    df = spark.createDataFrame(rows, "g int, x double")
    probs = [0.0, 0.001, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {(r["g"], r["prob"]): r["value"] for r in ranking.exact_quantiles(df, "x", probs, ["g"]).collect()}
    for g in range(3):
        ref = [x for gg, x in rows if gg == g and x is not None and not np.isnan(x)]
        for p in probs:
            assert got[(g, p)] == pytest.approx(_interpolated(ref, p), abs=1e-12)
    overall = {r["prob"]: r["value"] for r in ranking.exact_quantiles(df, "x", probs).collect()}
    allv = [x for _, x in rows if x is not None and not np.isnan(x)]
    for p in probs:
        assert overall[p] == pytest.approx(_interpolated(allv, p), abs=1e-12)


def test_global_index_gap_free_with_hot_key(spark):
    rows = [(i % 7 if i % 3 else 0, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, i int").repartition(5)
    out = ranking.global_index(df, [F.col("k"), F.col("i")], "idx").collect()
    idx = sorted(r["idx"] for r in out)
    assert idx == list(range(2000))
    ordered = sorted(out, key=lambda r: r["idx"])
    keys = [(r["k"], r["i"]) for r in ordered]
    assert keys == sorted(keys)
