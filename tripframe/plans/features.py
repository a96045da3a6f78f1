"""Whole-table feature jobs: trip geometry under every formula in use, landmark distances, calendar
features and the ordered airport feature table shared by training and scoring.

All features are native column expressions in one projection per job (no Python UDFs).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.functions import geo
from tripframe.functions.temporal import (
    calendar_parts,
    cyclical,
    day_name,
    is_night,
    is_rush,
    is_weekend,
    is_weekend_night,
    parse_export_ts,
    season_label,
)
from tripframe.operators.stages import TripFeatures
from tripframe.plans.common import trips
from tripframe.session import work_path
from tripframe.sources.trips import nan_to_null, write_table

COORDS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


def _coords(df: DataFrame) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in COORDS})


def trip_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance (three radii, planar, Manhattan) and bearing (four conventions) of every trip."""
    df = _coords(trips(spark, tables_dir))
    ends = ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
    theta = geo.initial_bearing(*ends)
    return df.select(
        "row_id",
        geo.haversine(*ends, radius=geo.EARTH_RADIUS_KM).alias("haversine_km"),
        geo.haversine(*ends, radius=geo.EARTH_RADIUS_KM_ALT).alias("haversine_km_6367"),
        geo.haversine(*ends, radius=geo.EARTH_RADIUS_MI).alias("haversine_mi"),
        geo.planar_distance(*ends, metric="euclidean").alias("planar_km"),
        geo.planar_distance(*ends, metric="manhattan").alias("manhattan_km"),
        (-theta).alias("bearing_stored"),
        theta.alias("bearing_rad"),
        F.degrees(theta).alias("bearing_deg"),
        F.pmod(F.degrees(theta), F.lit(360.0)).alias("compass_deg"),
    )


def _hav_sql(r: float) -> str:
    a = (
        "(pow(sin((dropoff_latitude - pickup_latitude) / 2), 2) + cos(pickup_latitude) * cos(dropoff_latitude)"
        " * pow(sin((dropoff_longitude - pickup_longitude) / 2), 2))"
    )
    return f"2 * {r} * asin(sqrt(CASE WHEN {a} > 1 THEN 1 WHEN {a} < 0 THEN 0 ELSE {a} END))"


_THETA_SQL = (
    "atan2(sin(dropoff_longitude - pickup_longitude) * cos(dropoff_latitude), cos(pickup_latitude) * sin(dropoff_latitude)"
    " - sin(pickup_latitude) * cos(dropoff_latitude) * cos(dropoff_longitude - pickup_longitude))"
)

TRIP_GEOMETRY_SQL = f"""
WITH t AS (SELECT row_id, {", ".join(f"CASE WHEN ({c}::VARCHAR LIKE '%nan') THEN NULL ELSE {c} END AS {c}" for c in COORDS)} FROM trip_records)
SELECT row_id, {_hav_sql(6371.0)} AS haversine_km, {_hav_sql(6367.0)} AS haversine_km_6367, {_hav_sql(3958.8)} AS haversine_mi,
       6371.0 * sqrt(pow(dropoff_latitude - pickup_latitude, 2) + pow(dropoff_longitude - pickup_longitude, 2)) AS planar_km,
       6371.0 * (abs(dropoff_latitude - pickup_latitude) + abs(dropoff_longitude - pickup_longitude)) AS manhattan_km,
       -{_THETA_SQL} AS bearing_stored, {_THETA_SQL} AS bearing_rad, degrees({_THETA_SQL}) AS bearing_deg,
       CASE WHEN degrees({_THETA_SQL}) < 0 THEN degrees({_THETA_SQL}) + 360 ELSE degrees({_THETA_SQL}) END AS compass_deg
FROM t
"""


def landmark_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle km from each trip end to the five landmarks, per end and summed."""
    df = _coords(trips(spark, tables_dir))
    cols = []
    for name, point in geo.LANDMARKS_FITTED.items():
        p = geo.landmark_distance("pickup_latitude", "pickup_longitude", point)
        d = geo.landmark_distance("dropoff_latitude", "dropoff_longitude", point)
        cols += [p.alias(f"{name}_pickup"), d.alias(f"{name}_dropoff"), (p + d).alias(f"{name}_both")]
    return df.select("row_id", *cols)


def _point_sql(lat: str, lon: str, point: tuple[float, float]) -> str:
    plat, plon = math.radians(point[0]), math.radians(point[1])
    a = f"(pow(sin(({plat!r} - {lat}) / 2), 2) + cos({lat}) * cos({plat!r}) * pow(sin(({plon!r} - {lon}) / 2), 2))"
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN {a} > 1 THEN 1 WHEN {a} < 0 THEN 0 ELSE {a} END)))"


LANDMARK_DISTANCES_SQL = f"""
WITH t AS (SELECT row_id, {", ".join(f"CASE WHEN ({c}::VARCHAR LIKE '%nan') THEN NULL ELSE {c} END AS {c}" for c in COORDS)} FROM trip_records)
SELECT row_id, {", ".join(
    f"{_point_sql('pickup_latitude', 'pickup_longitude', pt)} AS {n}_pickup, "
    f"{_point_sql('dropoff_latitude', 'dropoff_longitude', pt)} AS {n}_dropoff, "
    f"{_point_sql('pickup_latitude', 'pickup_longitude', pt)} + {_point_sql('dropoff_latitude', 'dropoff_longitude', pt)} AS {n}_both"
    for n, pt in geo.LANDMARKS_FITTED.items())}
FROM t
"""


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts, day name, time flags, season and cyclical encodings of each pickup time."""
    df = trips(spark, tables_dir).select("row_id", parse_export_ts(F.col("pickup_datetime")).alias("ts"))
    parts = calendar_parts(F.col("ts"))
    base = df.select("row_id", "ts", *[v.alias(k) for k, v in parts.items()])
    h, wd, mo = F.col("hour"), F.col("weekday"), F.col("month")
    hs, hc = cyclical(h, 24)
    ws, wc = cyclical(wd, 7)
    ms, mc = cyclical(mo, 12)
    return base.select(
        "row_id",
        "hour",
        "day",
        "month",
        "year",
        "weekday",
        day_name(F.col("ts")).alias("day_name"),
        is_weekend(wd).alias("is_weekend"),
        is_night(h).alias("is_night"),
        is_night(h, "late").alias("is_night_late"),
        is_rush(h).alias("is_rush"),
        is_rush(h, "short").alias("is_rush_short"),
        is_rush(h, "long").alias("is_rush_long"),
        is_weekend_night(wd, h).alias("is_weekend_night"),
        season_label(mo).alias("season"),
        hs.alias("hour_sin"),
        hc.alias("hour_cos"),
        ws.alias("weekday_sin"),
        wc.alias("weekday_cos"),
        ms.alias("month_sin"),
        mc.alias("month_cos"),
    )


CALENDAR_FEATURES_SQL = """
WITH t AS (
    SELECT row_id, CASE WHEN regexp_matches(pickup_datetime, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC$')
                        THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S UTC') END AS ts
    FROM trip_records
),
p AS (SELECT row_id, ts, hour(ts)::INTEGER AS hour, day(ts)::INTEGER AS day, month(ts)::INTEGER AS month,
             year(ts)::INTEGER AS year, (isodow(ts) - 1)::INTEGER AS weekday FROM t)
SELECT row_id, hour, day, month, year, weekday, strftime(ts, '%A') AS day_name,
       (weekday IN (5, 6))::INTEGER AS is_weekend,
       (hour IN (22, 23, 0, 1, 2, 3, 4, 5))::INTEGER AS is_night,
       (hour IN (23, 0, 1, 2, 3, 4, 5))::INTEGER AS is_night_late,
       (hour IN (7, 8, 9, 16, 17, 18, 19))::INTEGER AS is_rush,
       (hour IN (7, 8, 9, 16, 17, 18))::INTEGER AS is_rush_short,
       (hour IN (7, 8, 9, 17, 18, 19, 20, 21, 22))::INTEGER AS is_rush_long,
       ((weekday IN (4, 5) AND hour IN (22, 23)) OR (weekday IN (5, 6) AND hour IN (0, 1, 2)))::INTEGER AS is_weekend_night,
       CASE WHEN month IS NULL THEN NULL WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
            WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
       sin(hour * (2 * pi() / 24)) AS hour_sin, cos(hour * (2 * pi() / 24)) AS hour_cos,
       sin(weekday * (2 * pi() / 7)) AS weekday_sin, cos(weekday * (2 * pi() / 7)) AS weekday_cos,
       sin(month * (2 * pi() / 12)) AS month_sin, cos(month * (2 * pi() / 12)) AS month_cos
FROM p
"""


def build_trip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered 19-column airport feature table of every trip line, keyed by row_id with the fare."""
    df = trips(spark, tables_dir)
    features = TripFeatures(keepColumns=["row_id", "fare_amount"]).transform(df)
    return write_table(features, work_path(spark, "trip_features"))


BUILD_TRIP_FEATURES_SQL = f"""
WITH t AS (SELECT * REPLACE ({", ".join(f"CASE WHEN ({c}::VARCHAR LIKE '%nan') THEN NULL ELSE {c} END AS {c}" for c in [*COORDS, "fare_amount"])})
           FROM trip_records)
SELECT row_id, fare_amount, car_condition, weather, traffic_condition,
       passenger_count::DOUBLE AS passenger_count, month::DOUBLE AS month, year::DOUBLE AS year,
       {", ".join(
           f"{_point_sql('pickup_latitude', 'pickup_longitude', pt)} + {_point_sql('dropoff_latitude', 'dropoff_longitude', pt)} AS {n}_dist"
           for n, pt in geo.LANDMARKS_FITTED.items())},
       {_hav_sql(6371.0)} AS distance, -{_THETA_SQL} AS bearing,
       sin(hour * (2 * pi() / 24)) AS hour_sin, cos(hour * (2 * pi() / 24)) AS hour_cos,
       sin(weekday * (2 * pi() / 7)) AS weekday_sin, cos(weekday * (2 * pi() / 7)) AS weekday_cos,
       (weekday IN (5, 6))::INTEGER AS is_weekend,
       CASE WHEN pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL
            THEN ({" OR ".join(
                f"{_point_sql(f'{e}_latitude', f'{e}_longitude', geo.LANDMARKS_FITTED[a])} < 2.0"
                for e in ("pickup", "dropoff") for a in geo.AIRPORTS)})::INTEGER END AS is_airport_trip
FROM t
"""
