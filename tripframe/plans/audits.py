"""Audits of the stored derived columns: which distance and bearing formula reproduces them, which
named point each landmark column measures, and where each landmark really is.

Each audit evaluates every candidate on every row in one pass with partial aggregation, so only
one small row per candidate crosses the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe.functions import geo
from tripframe.functions.stats import safe_corr
from tripframe.plans.common import trips
from tripframe.session import spread
from tripframe.sources.trips import nan_to_null

COORDS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
LANDMARK_COLUMNS = ["jfk_dist", "ewr_dist", "lga_dist", "sol_dist", "nyc_dist"]


def _clean(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in cols})


def _rank_within(df: DataFrame, part: str, order: list) -> DataFrame:
    # A handful of rows per part: the ranking window runs on the aggregated table.
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(part).orderBy(*order)).cast("int"))


def formula_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate distance and bearing formulas ranked by MAE against the stored columns."""
    df = _clean(trips(spark, tables_dir), [*COORDS, "distance", "bearing"])
    p1, l1, p2, l2 = (F.col("pickup_latitude"), F.col("pickup_longitude"), F.col("dropoff_latitude"), F.col("dropoff_longitude"))
    theta = geo.initial_bearing(p1, l1, p2, l2)
    theta_swapped = geo.initial_bearing(p2, l1, p1, l2)
    candidates = [
        ("distance", "haversine_6371", geo.haversine(p1, l1, p2, l2, geo.EARTH_RADIUS_KM)),
        ("distance", "haversine_6367", geo.haversine(p1, l1, p2, l2, geo.EARTH_RADIUS_KM_ALT)),
        ("distance", "haversine_miles", geo.haversine(p1, l1, p2, l2, geo.EARTH_RADIUS_MI)),
        ("distance", "planar", geo.planar_distance(p1, l1, p2, l2, metric="euclidean")),
        ("distance", "manhattan", geo.planar_distance(p1, l1, p2, l2, metric="manhattan")),
        ("bearing", "theta", theta),
        ("bearing", "neg_theta", -theta),
        ("bearing", "theta_swapped", theta_swapped),
        ("bearing", "neg_theta_swapped", -theta_swapped),
    ]
    aggs = []
    for i, (target, _, cand) in enumerate(candidates):
        stored = F.col(target)
        ok = stored.isNotNull() & cand.isNotNull() & ~F.isnan(cand)
        s, c = F.when(ok, stored), F.when(ok, cand)
        aggs += [
            F.count_if(ok).cast("long").alias(f"n{i}"),
            F.avg(F.abs(s - c)).alias(f"a{i}"),
            F.sqrt(F.avg((s - c) * (s - c))).alias(f"q{i}"),
            safe_corr(s, c).alias(f"r{i}"),
        ]
    row = df.agg(*aggs)
    arr = F.array(
        *[
            F.struct(
                F.lit(t).alias("target"), F.lit(name).alias("candidate"), F.col(f"n{i}").alias("rows"),
                F.col(f"a{i}").alias("mae"), F.col(f"q{i}").alias("rmse"), F.col(f"r{i}").alias("r"),
            )
            for i, (t, name, _) in enumerate(candidates)
        ]
    )
    out = row.select(F.inline(arr))
    return _rank_within(out, "target", [F.col("mae").asc_nulls_last(), F.col("candidate")]).select(
        "target", "candidate", "rows", "mae", "rmse", "r", "rank"
    )


# Candidate points (latitude, longitude in degrees) for the stored landmark columns.
LANDMARK_CANDIDATES = geo.LANDMARK_CANDIDATES


def landmark_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE of each stored landmark column against two-ended distances to seven named points."""
    df = _clean(trips(spark, tables_dir), [*COORDS, *LANDMARK_COLUMNS])
    dists = {
        name: geo.landmark_distance("pickup_latitude", "pickup_longitude", pt) + geo.landmark_distance("dropoff_latitude", "dropoff_longitude", pt)
        for name, pt in LANDMARK_CANDIDATES.items()
    }
    base = df.select(*LANDMARK_COLUMNS, *[v.alias(f"_d_{k}") for k, v in dists.items()])
    aggs, meta = [], []
    for col in LANDMARK_COLUMNS:
        for name in LANDMARK_CANDIDATES:
            ok = F.col(col).isNotNull() & F.col(f"_d_{name}").isNotNull()
            i = len(meta)
            aggs += [F.count_if(ok).cast("long").alias(f"n{i}"), F.avg(F.when(ok, F.abs(F.col(col) - F.col(f"_d_{name}")))).alias(f"m{i}")]
            meta.append((col, name))
    row = base.agg(*aggs)
    arr = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(n).alias("candidate"), F.col(f"n{i}").alias("rows"), F.col(f"m{i}").alias("mae"))
            for i, (c, n) in enumerate(meta)
        ]
    )
    out = row.select(F.inline(arr))
    return _rank_within(out, "column_name", [F.col("mae").asc_nulls_last(), F.col("candidate")]).select(
        "column_name", "candidate", "rows", "mae", "rank"
    )


# Grid centres (latitude, longitude in degrees) for recovering landmark positions.
GRID_CENTRES = {"jfk_dist": (40.64, -73.78), "lga_dist": (40.78, -73.87), "nyc_dist": (40.71, -74.01)}


def _grid_partial_sums(centres: list[tuple[float, float]], radius_deg: float, steps: int, chunk: int = 32):
    """Per partition: the sum of |stored - two-ended km| and the row count for every grid point.

    A dense numeric kernel (rows × steps² candidates) evaluated with NumPy on row chunks inside
    each task; only steps² partial sums per landmark leave the task.
    """
    import numpy as np
    import pandas as pd

    step = 2 * radius_deg / (steps - 1)
    idx = np.arange(steps)
    lat_grid = {k: np.radians(c[0] - radius_deg + idx * step) for k, c in enumerate(centres)}
    lon_grid = {k: np.radians(c[1] - radius_deg + idx * step) for k, c in enumerate(centres)}
    two_r = 2.0 * geo.EARTH_RADIUS_KM

    def km(lat, lon, glat, glon):
        across = np.sin((glon - lon[:, None]) / 2.0) ** 2
        a = (np.cos(lat)[:, None] * np.cos(glat))[:, :, None] * across[:, None, :]
        a += (np.sin((glat - lat[:, None]) / 2.0) ** 2)[:, :, None]
        if a.max() > 1e-4:
            return two_r * np.arcsin(np.sqrt(np.clip(a, 0.0, 1.0)))
        # Within 127 km the arc sine's series is exact to the last digits after four terms, and much faster.
        series = a * (15 / 336)
        for term in (3 / 40, 1 / 6):
            series += term
            series *= a
        series += 1.0
        series *= np.sqrt(a, out=a)
        series *= two_r
        return series

    def run(batches):
        sums = {k: np.zeros((steps, steps)) for k in lat_grid}
        counts = {k: 0 for k in lat_grid}
        for pdf in batches:
            pdf = pdf.dropna()
            for k, grp in pdf.groupby("_k"):
                v = grp.to_numpy(dtype=float)
                for lo in range(0, len(v), chunk):
                    part = v[lo : lo + chunk]
                    stored, plat, plon, dlat, dlon = (part[:, i] for i in range(1, 6))
                    both = km(plat, plon, lat_grid[k], lon_grid[k])
                    both += km(dlat, dlon, lat_grid[k], lon_grid[k])
                    both -= stored[:, None, None]
                    sums[k] += np.abs(both, out=both).sum(axis=0)
                    counts[k] += len(part)
        ii, jj = np.meshgrid(idx, idx, indexing="ij")
        for k in lat_grid:
            if counts[k]:
                yield pd.DataFrame({"_k": k, "_i": ii.ravel(), "_j": jj.ravel(), "_s": sums[k].ravel(), "_n": counts[k]})

    return run


def landmark_grid_search(spark: SparkSession, tables_dir: str, radius_deg: float = 0.3, steps: int = 40) -> DataFrame:
    """For each landmark column, the point of a steps × steps grid around its centre with least MAE.

    Each task evaluates every grid point on its rows with a vectorised kernel and emits one partial
    sum per point; Spark adds the partial sums per point, and the smallest mean wins (ties go to the
    first point in latitude-then-longitude order).
    """
    df = _clean(trips(spark, tables_dir), [*COORDS, *GRID_CENTRES])
    step = 2 * radius_deg / (steps - 1)
    cols = list(GRID_CENTRES)
    stored = F.element_at(F.array(*[F.col(c) for c in cols]), F.col("_k") + 1)
    per_col = df.select(*COORDS, *cols, F.explode(F.sequence(F.lit(0), F.lit(len(cols) - 1))).alias("_k"))
    rows = per_col.select(
        F.col("_k").cast("long").alias("_k"), stored.alias("_stored"),
        "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude",
    ).where(F.col("_stored").isNotNull())
    partial = spread(rows).mapInPandas(
        _grid_partial_sums([GRID_CENTRES[c] for c in cols], radius_deg, steps),
        "_k long, _i long, _j long, _s double, _n long",
    )
    maes = partial.groupBy("_k", "_i", "_j").agg((F.sum("_s") / F.sum("_n")).alias("mae"))
    best = maes.groupBy("_k").agg(F.min_by(F.struct("_i", "_j", "mae"), F.struct("mae", "_i", "_j")).alias("b"))
    names = F.element_at(F.array(*[F.lit(c) for c in cols]), F.col("_k").cast("int") + 1)
    clat = F.element_at(F.array(*[F.lit(GRID_CENTRES[c][0]) for c in cols]), F.col("_k").cast("int") + 1)
    clon = F.element_at(F.array(*[F.lit(GRID_CENTRES[c][1]) for c in cols]), F.col("_k").cast("int") + 1)
    return best.select(
        names.alias("column_name"),
        (clat - F.lit(radius_deg) + F.col("b._i") * F.lit(step)).alias("best_lat"),
        (clon - F.lit(radius_deg) + F.col("b._j") * F.lit(step)).alias("best_lon"),
        F.col("b.mae").alias("best_mae"),
    )


def _cand_sql(lat: str, lon: str, pt: tuple[float, float]) -> str:
    plat, plon = math.radians(pt[0]), math.radians(pt[1])
    a = f"(pow(sin(({plat!r} - {lat}) / 2), 2) + cos({lat}) * cos({plat!r}) * pow(sin(({plon!r} - {lon}) / 2), 2))"
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN {a} > 1 THEN 1 WHEN {a} < 0 THEN 0 ELSE {a} END)))"


LANDMARK_MATCH_SQL = f"""
WITH t AS (SELECT * REPLACE ({", ".join(f"CASE WHEN ({c}::VARCHAR LIKE '%nan') THEN NULL ELSE {c} END AS {c}" for c in [*COORDS, *LANDMARK_COLUMNS])})
           FROM trip_records),
d AS (SELECT {", ".join(LANDMARK_COLUMNS)}, {", ".join(
    f"{_cand_sql('pickup_latitude', 'pickup_longitude', pt)} + {_cand_sql('dropoff_latitude', 'dropoff_longitude', pt)} AS d_{n}"
    for n, pt in LANDMARK_CANDIDATES.items())} FROM t),
m AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{n}' AS candidate, count(*) FILTER (WHERE {c} IS NOT NULL AND d_{n} IS NOT NULL)::BIGINT AS rows, "
    f"avg(abs({c} - d_{n})) AS mae FROM d"
    for c in LANDMARK_COLUMNS for n in LANDMARK_CANDIDATES)})
SELECT column_name, candidate, rows, mae,
       (row_number() OVER (PARTITION BY column_name ORDER BY mae NULLS LAST, candidate))::INTEGER AS rank
FROM m
"""
