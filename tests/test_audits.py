"""Audits against DuckDB and against brute-force NumPy evaluations on small tables."""

import math

import numpy as np

from tests.conftest import check_against_sql, duck
from tripframe.plans import audits as au


def test_landmark_match_matches_sql(spark, sf001):
    check_against_sql(spark, sf001, au.landmark_match, au.LANDMARK_MATCH_SQL)


def _hav(lat1, lon1, lat2, lon2, r=6371.0):
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * r * np.arcsin(np.sqrt(np.clip(a, 0, 1)))


def test_grid_search_matches_brute_force(spark, sf0001):
    t = duck(sf0001, "SELECT * FROM trip_records")
    got = {r["column_name"]: r for r in au.landmark_grid_search(spark, sf0001).collect()}
    for col, (clat, clon) in au.GRID_CENTRES.items():
        sub = t[[col, "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]].astype(float).dropna()
        best = None
        for i, lat in enumerate(np.linspace(clat - 0.3, clat + 0.3, 40)):
            for j, lon in enumerate(np.linspace(clon - 0.3, clon + 0.3, 40)):
                d = _hav(sub.pickup_latitude, sub.pickup_longitude, math.radians(lat), math.radians(lon)) + _hav(
                    sub.dropoff_latitude, sub.dropoff_longitude, math.radians(lat), math.radians(lon)
                )
                m = np.abs(sub[col] - d).mean()
                if best is None or m < best[0] - 1e-12:
                    best = (m, lat, lon)
        assert abs(got[col]["best_mae"] - best[0]) < 1e-6
        assert abs(got[col]["best_lat"] - best[1]) < 1e-9 and abs(got[col]["best_lon"] - best[2]) < 1e-9


def test_formula_audit_ranks_stored_conventions_first(spark, sf001):
    rows = {(r["target"], r["candidate"]): r for r in au.formula_audit(spark, sf001).collect()}
    assert len(rows) == 9
    assert rows[("distance", "haversine_6371")]["rank"] == 1
    assert rows[("bearing", "neg_theta")]["rank"] == 1
    for r in rows.values():
        assert r["rmse"] >= r["mae"] - 1e-12


def test_grid_distances_are_those_of_the_whole_formula():
    """Made-up trips near the grid, where the short series serves, and one far away."""
    import numpy as np
    import pandas as pd

    from tripframe.plans.audits import _grid_partial_sums

    draw = np.random.default_rng(3)
    near = np.radians(np.column_stack([40.7 + draw.random(40) / 2, -74 + draw.random(40) / 2, 40.7 + draw.random(40) / 2, -74 + draw.random(40) / 2]))
    for points in (near, np.vstack([near, np.radians([[10.0, 20.0, -33.0, 151.0]])])):
        rows = pd.DataFrame(np.column_stack([np.zeros(len(points)), np.full(len(points), 30.0), points]), columns=["_k", "s", "a", "b", "c", "d"])
        out = next(iter(_grid_partial_sums([(40.64, -73.78)], 0.3, 3)([rows])))
        for i, j, total in zip(out["_i"], out["_j"], out["_s"]):
            lat, lon = np.radians([40.34 + 0.3 * i, -74.08 + 0.3 * j])
            km = 0
            for a, b in ((points[:, 0], points[:, 1]), (points[:, 2], points[:, 3])):
                km = km + 12742.0 * np.arcsin(np.sqrt(np.sin((lat - a) / 2) ** 2 + np.cos(a) * np.cos(lat) * np.sin((lon - b) / 2) ** 2))
            assert abs(np.abs(30.0 - km).sum() / total - 1) < 1e-12
