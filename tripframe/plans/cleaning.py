"""Cleaning jobs over the raw trip export: typed ingest, the named cleaning profiles with their
funnels, rule audits, row repairs and de-duplication.

The profiles are single conjunctive filters (pushed into the Parquet scan where they compare stored
columns with constants); the funnels are one aggregate of cumulative ``count_if`` expressions.
Jobs that produce a table write it to the application's shared work folder and return it read back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.functions import geo
from tripframe.functions.labels import normalize_label
from tripframe.functions.temporal import parse_export_ts
from tripframe.operators import cleaning as cl
from tripframe.operators.ranking import exact_quantiles, long_values
from tripframe.plans.common import METRO_WHERE_SQL, trips
from tripframe.session import work_path
from tripframe.sources.trips import TRIP_COLUMNS, ingest_trips, write_table

COORDS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


def ingest_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed trip table (timestamp parsed, NaN as null), written and read back."""
    typed = ingest_trips(trips(spark, tables_dir))
    return write_table(typed, work_path(spark, "trips_typed"))


INGEST_TRIP_RECORDS_SQL = "SELECT " + ", ".join(
    "CASE WHEN regexp_matches(pickup_datetime, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC$') "
    "THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S UTC') END AS pickup_ts"
    if c == "pickup_datetime"
    else (f"CASE WHEN ({c}::VARCHAR LIKE '%nan') THEN NULL ELSE {c} END AS {c}" if c in (
        "fare_amount", *COORDS, "jfk_dist", "ewr_dist", "lga_dist", "sol_dist", "nyc_dist", "distance", "bearing") else c)
    for c in TRIP_COLUMNS
) + " FROM trip_records"


def clean_trips_metro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metro-clean trips with coordinates in degrees, written with the funnel as a side table."""
    raw = trips(spark, tables_dir)
    clean = cl.clean_trips(raw, "metro")
    out = clean.select(
        "row_id",
        "key",
        parse_export_ts(F.col("pickup_datetime")).alias("pickup_ts"),
        "fare_amount",
        F.degrees("pickup_latitude").alias("pickup_latitude"),
        F.degrees("pickup_longitude").alias("pickup_longitude"),
        F.degrees("dropoff_latitude").alias("dropoff_latitude"),
        F.degrees("dropoff_longitude").alias("dropoff_longitude"),
        "passenger_count",
        "distance",
        "car_condition",
        "weather",
        "traffic_condition",
        "hour",
        "weekday",
        "year",
    )
    write_table(cl.cleaning_audit(raw, "metro"), work_path(spark, "metro_funnel"))
    return write_table(out, work_path(spark, "trips_metro"))


CLEAN_TRIPS_METRO_SQL = f"""
SELECT row_id, key,
       CASE WHEN regexp_matches(pickup_datetime, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} UTC$')
            THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S UTC') END AS pickup_ts,
       fare_amount, degrees(pickup_latitude) AS pickup_latitude, degrees(pickup_longitude) AS pickup_longitude,
       degrees(dropoff_latitude) AS dropoff_latitude, degrees(dropoff_longitude) AS dropoff_longitude,
       passenger_count, distance, car_condition, weather, traffic_condition, hour, weekday, year
FROM trip_records WHERE {METRO_WHERE_SQL}
"""


def clean_trips_sedan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sedan profile: identifiers dropped, dropoff point, fare 2.5-150, city box, 1-4 riders, (0, 100] km."""
    raw = trips(spark, tables_dir)
    clean = cl.clean_trips(raw, "sedan")
    cols = [
        (parse_export_ts(F.col(c)).alias("pickup_ts") if c == "pickup_datetime" else F.col(c)) for c in clean.columns
    ]
    write_table(cl.cleaning_audit(raw, "sedan"), work_path(spark, "sedan_funnel"))
    return write_table(clean.select(*cols), work_path(spark, "trips_sedan"))


SEDAN_WHERE_SQL = """
    dropoff_latitude IS NOT NULL AND NOT (dropoff_latitude::VARCHAR LIKE '%nan') AND dropoff_longitude IS NOT NULL AND NOT (dropoff_longitude::VARCHAR LIKE '%nan')
    AND fare_amount BETWEEN 2.5 AND 150 AND NOT (fare_amount::VARCHAR LIKE '%nan')
    AND degrees(pickup_latitude) BETWEEN 40.45 AND 40.95 AND degrees(dropoff_latitude) BETWEEN 40.45 AND 40.95
    AND degrees(pickup_longitude) BETWEEN -74.30 AND -73.65 AND degrees(dropoff_longitude) BETWEEN -74.30 AND -73.65
    AND passenger_count BETWEEN 1 AND 4
    AND distance > 0 AND distance <= 100 AND NOT (distance::VARCHAR LIKE '%nan')
"""

CLEAN_TRIPS_SEDAN_SQL = f"""
SELECT row_id, fare_amount,
       CASE WHEN regexp_matches(pickup_datetime, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} UTC$')
            THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S UTC') END AS pickup_ts,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count,
       car_condition, weather, traffic_condition, hour, day, month, weekday, year,
       jfk_dist, ewr_dist, lga_dist, sol_dist, nyc_dist, distance, bearing
FROM trip_records WHERE {SEDAN_WHERE_SQL}
"""


def verified_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with unit-repaired coordinates in the borough box whose stored distance agrees with the
    recomputed one within 20%, with all their columns."""
    raw = trips(spark, tables_dir)
    fixed = cl.repair_mixed_units(raw, count_col=None)
    rules = (
        cl.not_missing(*COORDS)
        & cl.rule_range("fare_amount", 2.5, None)
        & cl.rule_range("passenger_count", 0, None, "neither")
        & cl.rule_range("distance", 0.005, None, "neither")
        & cl.rule_box("boroughs")
    )
    kept = fixed.where(F.coalesce(rules, F.lit(False)))
    return cl.distance_consistency(kept, 20.0, geo.EARTH_RADIUS_KM_ALT, keep=True)


def clean_trips_verified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verified trips with their coordinates, both distances and the difference, written as a table."""
    out = verified_trips(spark, tables_dir).select(
        "row_id", *COORDS, "fare_amount", "passenger_count", "distance", "recomputed_km", "pct_diff"
    )
    return write_table(out, work_path(spark, "trips_verified"))


LABELS = ["car_condition", "weather", "traffic_condition"]
IMPUTED = [
    "fare_amount", *COORDS, "passenger_count", "hour", "day", "month", "weekday", "year",
    "jfk_dist", "ewr_dist", "lga_dist", "sol_dist", "nyc_dist", "distance", "bearing",
]


def clean_trips_imputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair instead of removal: missing numbers become their column's median, then repeats go.

    A coordinate of exactly zero is missing too. Of trips that are equal in every column but the line
    number, the lowest line stays. No other row is removed.
    """
    raw = trips(spark, tables_dir)
    present = {c: F.when(~F.isnan(F.col(c).cast("double")) & ((F.col(c) != 0) | F.lit(c not in COORDS)), F.col(c).cast("double")) for c in IMPUTED}
    typed = raw.select("row_id", parse_export_ts(F.col("pickup_datetime")).alias("pickup_ts"), *LABELS, *[v.alias(c) for c, v in present.items()])
    medians = exact_quantiles(long_values(typed, IMPUTED), "value", [0.5], ["column_name"]).collect()
    filled = typed.fillna({r["column_name"]: r["value"] for r in medians})
    others = [c for c in filled.columns if c != "row_id"]
    kept = filled.groupBy(*others).agg(F.min("row_id").alias("row_id")).select("row_id", *others)
    return write_table(kept, work_path(spark, "trips_imputed"))


def _present_sql(c: str) -> str:
    zero = f" OR {c} = 0" if c in COORDS else ""
    return f"CASE WHEN {c}::VARCHAR LIKE '%nan'{zero} THEN NULL ELSE {c}::DOUBLE END"


CLEAN_TRIPS_IMPUTED_SQL = f"""
WITH t AS (
    SELECT row_id, CASE WHEN regexp_matches(pickup_datetime, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} UTC$')
                        THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S UTC') END AS pickup_ts,
           {", ".join(LABELS)}, {", ".join(f"{_present_sql(c)} AS {c}" for c in IMPUTED)}
    FROM trip_records
),
m AS (SELECT {", ".join(f"median({c}) AS m_{c}" for c in IMPUTED)} FROM t),
f AS (SELECT row_id, pickup_ts, {", ".join(LABELS)}, {", ".join(f"coalesce({c}, m_{c}) + 0.0 AS {c}" for c in IMPUTED)} FROM t, m)
SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM f GROUP BY ALL
"""


def _repair_sql(c: str) -> str:
    limit = math.pi if c.endswith("longitude") else math.pi / 2
    return f"CASE WHEN abs({c}) > {limit!r} THEN radians({c}) ELSE {c} END"


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius: float) -> str:
    a = f"(pow(sin(({lat2} - {lat1}) / 2), 2) + cos({lat1}) * cos({lat2}) * pow(sin(({lon2} - {lon1}) / 2), 2))"
    return f"(2 * {radius} * asin(sqrt(CASE WHEN {a} > 1 THEN 1 WHEN {a} < 0 THEN 0 ELSE {a} END)))"


CLEAN_TRIPS_VERIFIED_SQL = f"""
WITH r AS (
    SELECT row_id, {", ".join(f"{_repair_sql(c)} AS {c}" for c in COORDS)}, fare_amount, passenger_count, distance
    FROM trip_records
    WHERE {" AND ".join(f"{c} IS NOT NULL AND NOT ({c}::VARCHAR LIKE '%nan')" for c in COORDS)}
      AND fare_amount >= 2.5 AND NOT (fare_amount::VARCHAR LIKE '%nan') AND passenger_count > 0
      AND distance > 0.005 AND NOT (distance::VARCHAR LIKE '%nan')
),
d AS (
    SELECT *, {_haversine_sql("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude", 6367.0)} AS recomputed_km
    FROM r
    WHERE degrees(pickup_latitude) BETWEEN 40.4774 AND 40.9176 AND degrees(dropoff_latitude) BETWEEN 40.4774 AND 40.9176
      AND degrees(pickup_longitude) BETWEEN -74.2591 AND -73.7004 AND degrees(dropoff_longitude) BETWEEN -74.2591 AND -73.7004
)
SELECT row_id, {", ".join(COORDS)}, fare_amount, passenger_count, distance, recomputed_km,
       CASE WHEN distance <> 0 THEN 100.0 * abs(recomputed_km - distance) / distance END AS pct_diff
FROM d
WHERE CASE WHEN distance = 0 THEN recomputed_km = 0 ELSE 100.0 * abs(recomputed_km - distance) / distance <= 20 END
"""


def cleaning_audit_metro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metro funnel: rows left and removed after each step and the share retained."""
    return cl.cleaning_audit(trips(spark, tables_dir), "metro").select(
        F.col("step").cast("int").alias("step"),
        "name",
        "rows_left",
        "rows_removed",
        F.col("columns").cast("int").alias("columns"),
        "share_retained",
    )


_FUNNEL_RULES_SQL = [
    ("nulls", "dropoff_longitude IS NOT NULL AND NOT (dropoff_longitude::VARCHAR LIKE '%nan')"),
    (
        "box",
        "degrees(pickup_latitude) BETWEEN 40.4 AND 41.3 AND degrees(dropoff_latitude) BETWEEN 40.4 AND 41.3 "
        "AND degrees(pickup_longitude) BETWEEN -74.3 AND -72.9 AND degrees(dropoff_longitude) BETWEEN -74.3 AND -72.9",
    ),
    ("fare", "fare_amount > 0 AND NOT (fare_amount::VARCHAR LIKE '%nan')"),
    ("passengers", "passenger_count BETWEEN 1 AND 6"),
    ("distance", "distance > 0 AND NOT (distance::VARCHAR LIKE '%nan')"),
]


def _cumulative(i: int) -> str:
    return " AND ".join(f"coalesce(({w}), false)" for _, w in _FUNNEL_RULES_SQL[:i]) or "true"


CLEANING_AUDIT_METRO_SQL = (
    "WITH c AS (SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {_cumulative(i)}) AS s{i}" for i in range(len(_FUNNEL_RULES_SQL) + 1))
    + " FROM trip_records)\n"
    + "\nUNION ALL\n".join(
        f"SELECT {i}::INTEGER AS step, '{name}' AS name, s{i}::BIGINT AS rows_left, "
        + (f"(s{i - 1} - s{i})::BIGINT" if i else "0::BIGINT")
        + f" AS rows_removed, 27 AS columns, s{i} / s0 AS share_retained FROM c"
        for i, name in enumerate(["raw"] + [n for n, _ in _FUNNEL_RULES_SQL])
    )
)


def rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent failure counts of each metro rule, with all-valid and any-invalid totals."""
    return cl.rule_violations(trips(spark, tables_dir), cl.metro_rules())


RULE_VIOLATIONS_SQL = (
    "WITH c AS (SELECT "
    + ", ".join(
        f"count(*) FILTER (WHERE NOT coalesce(({w}), false)) AS r{i}"
        for i, (_, w) in enumerate(_FUNNEL_RULES_SQL)
    )
    + f", count(*) FILTER (WHERE {_cumulative(len(_FUNNEL_RULES_SQL))}) AS ok, count(*) AS n FROM trip_records)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS rule, r{i}::BIGINT AS failed FROM c"
        for i, name in enumerate(["dropoff_present", "in_box", "fare_positive", "passengers_valid", "distance_positive"])
    )
    + "\nUNION ALL SELECT 'all_valid', ok::BIGINT FROM c UNION ALL SELECT 'any_invalid', (n - ok)::BIGINT FROM c"
)


def calendar_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar part, rows whose stored value disagrees (null-safe) with the parsed pickup time."""
    return cl.calendar_consistency(trips(spark, tables_dir), "pickup_datetime")


_TS_SQL = (
    "CASE WHEN regexp_matches(pickup_datetime, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC$') "
    "THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S UTC') END"
)

CALENDAR_CONSISTENCY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{p}' AS part, count(*)::BIGINT AS compared, count(*) FILTER (WHERE {p} IS DISTINCT FROM {e})::BIGINT AS mismatched "
    f"FROM (SELECT *, {_TS_SQL} AS ts FROM trip_records)"
    for p, e in [
        ("hour", "hour(ts)"),
        ("day", "day(ts)"),
        ("month", "month(ts)"),
        ("year", "year(ts)"),
        ("weekday", "isodow(ts) - 1"),
    ]
)


def distance_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose stored distance is within 20% of the great-circle distance recomputed (R = 6367)."""
    out = cl.distance_consistency(trips(spark, tables_dir), 20.0, geo.EARTH_RADIUS_KM_ALT, keep=True)
    return out.select("row_id", "distance", "recomputed_km", "abs_diff", "pct_diff")


DISTANCE_CONSISTENCY_SQL = f"""
WITH d AS (
    SELECT row_id, distance,
           {_haversine_sql("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude", 6367.0)} AS recomputed_km
    FROM trip_records
    WHERE {" AND ".join(f"{c} IS NOT NULL AND NOT ({c}::VARCHAR LIKE '%nan')" for c in [*COORDS, "distance"])}
)
SELECT row_id, distance, recomputed_km, abs(recomputed_km - distance) AS abs_diff,
       CASE WHEN distance <> 0 THEN 100.0 * abs(recomputed_km - distance) / distance END AS pct_diff
FROM d
WHERE CASE WHEN distance = 0 THEN recomputed_km = 0 ELSE 100.0 * abs(recomputed_km - distance) / distance <= 20 END
"""


def repair_mixed_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate cells stored in degrees converted to radians, with the number converted per row."""
    out = cl.repair_mixed_units(trips(spark, tables_dir), count_col="repaired")
    return out.select("row_id", *COORDS, "repaired")


REPAIR_MIXED_UNITS_SQL = (
    "SELECT row_id, "
    + ", ".join(f"{_repair_sql(c)} AS {c}" for c in COORDS)
    + ", ("
    + " + ".join(
        f"coalesce((abs({c}) > {(math.pi if c.endswith('longitude') else math.pi / 2)!r})::INTEGER, 0)" for c in COORDS
    )
    + ")::INTEGER AS repaired FROM trip_records"
)


def hemisphere_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with both longitudes negative and both latitudes positive."""
    df = trips(spark, tables_dir)
    return df.where(F.coalesce(cl.rule_hemisphere(), F.lit(False))).select("row_id", "key", *COORDS)


HEMISPHERE_FILTER_SQL = (
    f"SELECT row_id, key, {', '.join(COORDS)} FROM trip_records WHERE "
    + " AND ".join(f"NOT ({c}::VARCHAR LIKE '%nan')" for c in COORDS)
    + " AND pickup_longitude < 0 AND dropoff_longitude < 0 AND pickup_latitude > 0 AND dropoff_latitude > 0"
)


def zero_coordinates_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A coordinate stored as exactly zero (or NaN) becomes null; ``nulled`` counts changed cells."""
    out = cl.sentinel_to_null(trips(spark, tables_dir), COORDS, 0.0, count_col="nulled")
    return out.select("row_id", *COORDS, F.col("nulled").cast("int").alias("nulled"))


ZERO_COORDINATES_TO_NULL_SQL = (
    "SELECT row_id, "
    + ", ".join(f"CASE WHEN {c} = 0 OR ({c}::VARCHAR LIKE '%nan') THEN NULL ELSE {c} END AS {c}" for c in COORDS)
    + ", ("
    + " + ".join(f"coalesce(({c} = 0 OR ({c}::VARCHAR LIKE '%nan'))::INTEGER, 0)" for c in COORDS)
    + ")::INTEGER AS nulled FROM trip_records"
)


def cap_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored distance clipped at 100 km (null stays null), a capped flag and the table-wide capped count."""
    df = trips(spark, tables_dir)
    capped = cl.cap_values(df, "distance", 100.0, out_col="distance_capped", flag_col="capped")
    # The table-wide total is one number: computed by an aggregate and attached as a literal.
    total = capped.agg(F.sum("capped").cast("long")).first()[0] or 0
    return capped.select(
        "row_id", "distance_capped", F.col("capped").cast("int").alias("capped"), F.lit(total).cast("long").alias("capped_total")
    )


CAP_DISTANCE_SQL = """
SELECT row_id,
       CASE WHEN (distance::VARCHAR LIKE '%nan') THEN NULL WHEN distance > 100 THEN 100.0 ELSE distance END AS distance_capped,
       coalesce((distance > 100 AND NOT (distance::VARCHAR LIKE '%nan'))::INTEGER, 0) AS capped,
       (SELECT count(*) FROM trip_records WHERE distance > 100 AND NOT (distance::VARCHAR LIKE '%nan'))::BIGINT AS capped_total
FROM trip_records
"""


def normalize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category labels trimmed, inner white space collapsed and lower-cased; empty becomes null."""
    df = trips(spark, tables_dir)
    return df.select(
        "row_id", *[normalize_label(F.col(c)).alias(c) for c in ["car_condition", "weather", "traffic_condition"]]
    )


def dedup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct trip line over all 27 columns (null equals null, NaN equals NaN)."""
    return trips(spark, tables_dir).dropDuplicates()


DEDUP_EXACT_SQL = "SELECT DISTINCT * FROM trip_records"


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line with the lowest row_id for each key."""
    return cl.dedup_by_key(trips(spark, tables_dir), ["key"], "row_id")


DEDUP_BY_KEY_SQL = "SELECT DISTINCT ON (key) * FROM trip_records ORDER BY key, row_id"


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line whose key occurs more than once, with the size of its key group."""
    out = cl.duplicate_rows(trips(spark, tables_dir), ["key"], "group_size")
    return out.select("row_id", "key", "fare_amount", F.col("group_size").cast("long").alias("group_size"))


DUPLICATE_ROWS_SQL = """
SELECT row_id, key, fare_amount, group_size FROM (
    SELECT row_id, key, fare_amount, (count(*) OVER (PARTITION BY key))::BIGINT AS group_size FROM trip_records
) WHERE group_size > 1
"""

DUPLICATE_KEY_SETS = {
    "whole_row": TRIP_COLUMNS,
    "key": ["key"],
    "user_id": ["user_id"],
    "time_point": ["pickup_datetime", "pickup_latitude", "pickup_longitude"],
}


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus rows (rows minus distinct groups) by whole row, key, rider and time plus pickup point."""
    return cl.duplicate_report(trips(spark, tables_dir), DUPLICATE_KEY_SETS)


DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS key_set, (SELECT count(*) FROM trip_records)::BIGINT AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM trip_records))::BIGINT AS groups, "
    f"((SELECT count(*) FROM trip_records) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM trip_records)))::BIGINT AS surplus"
    for name, cols in DUPLICATE_KEY_SETS.items()
)


_WS_SQL = r"[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]"


def _normalize_sql(c: str) -> str:
    trimmed = f"regexp_replace({c}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"
    return f"nullif(lower(regexp_replace({trimmed}, '{_WS_SQL}+', ' ', 'g')), '')"


NORMALIZE_LABELS_SQL = (
    "SELECT row_id, "
    + ", ".join(f"{_normalize_sql(c)} AS {c}" for c in ["car_condition", "weather", "traffic_condition"])
    + " FROM trip_records"
)
