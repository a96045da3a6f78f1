"""Sketch-based quantiles stay within their stated rank error of the exact sorted values."""

import bisect

from tests.conftest import duck
from tripframe.plans import explore as ex
from tripframe.plans.common import METRO_CTE_SQL


def _rank_ok(sorted_vals, value, target_rank, tol):
    lo = bisect.bisect_left(sorted_vals, value)
    hi = bisect.bisect_right(sorted_vals, value) - 1
    assert lo <= hi, "value is not an actual data value"
    return lo - tol <= target_rank <= hi + tol


def test_approx_hourly_median(spark, sf001):
    rows = duck(sf001, f"WITH {METRO_CTE_SQL} SELECT hour, fare_amount FROM metro WHERE hour IS NOT NULL")
    groups = {h: sorted(g["fare_amount"]) for h, g in rows.groupby("hour")}
    for r in ex.approx_hourly_median(spark, sf001).collect():
        vals = groups[r["hour"]]
        assert r["trips"] == len(vals)
        assert _rank_ok(vals, r["median_fare"], len(vals) / 2, 0.01 * len(vals) + 1)


def test_approx_fare_quantiles(spark, sf001):
    raw = duck(sf001, "SELECT fare_amount, distance FROM trip_records")
    got = ex.approx_fare_quantiles(spark, sf001).collect()
    for col in ["fare_amount", "distance"]:
        vals = sorted(x for x in raw[col] if x == x)
        n = len(vals)
        mine = sorted((r["prob"], r["value"]) for r in got if r["column_name"] == col)
        assert [p for p, _ in mine] == ex.QUANTILE_PROBS
        assert all(a[1] <= b[1] for a, b in zip(mine, mine[1:]))
        for p, v in mine:
            assert _rank_ok(vals, v, p * n, 0.001 * n + 1), (col, p, v)
