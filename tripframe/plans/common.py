"""Shared pieces of the named analyses: table loading, the trip subsets they start from, and the
DuckDB text of the same subsets used by the SQL cross-checks.

Every named analysis is a function ``(spark, tables_dir) -> DataFrame`` over the Parquet tables of
one folder (``trip_records``, ``quote_requests``, ``feature_rows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.operators.cleaning import metro_clean
from tripframe.sources.trips import (
    nan_to_null,
    read_feature_rows,
    read_quote_requests,
    read_trip_records,
    table_path,
)

TRAIN_LAST_YEAR = 2014
TEST_YEAR = 2015

# Numeric trip columns used by the feature-level statistics, in their usual order.
NUMERIC_FEATURES = [
    "passenger_count", "hour", "day", "month", "weekday", "year",
    "jfk_dist", "ewr_dist", "lga_dist", "sol_dist", "nyc_dist", "distance", "bearing",
]
# The five features of the least-squares fare model.
OLS_FEATURES = ["distance", "passenger_count", "year", "jfk_dist", "nyc_dist"]

# The metro cleaning profile as a DuckDB predicate over ``trip_records`` (NaN fails like null).
METRO_WHERE_SQL = """
    dropoff_longitude IS NOT NULL AND NOT (dropoff_longitude::VARCHAR LIKE '%nan')
    AND degrees(pickup_latitude) BETWEEN 40.4 AND 41.3
    AND degrees(dropoff_latitude) BETWEEN 40.4 AND 41.3
    AND degrees(pickup_longitude) BETWEEN -74.3 AND -72.9
    AND degrees(dropoff_longitude) BETWEEN -74.3 AND -72.9
    AND fare_amount > 0 AND NOT (fare_amount::VARCHAR LIKE '%nan')
    AND passenger_count BETWEEN 1 AND 6
    AND distance > 0 AND NOT (distance::VARCHAR LIKE '%nan')
"""
# A common table expression ``metro`` of metro-clean trips with NaN read as null.
METRO_CTE_SQL = f"""
metro AS (
    SELECT * REPLACE (
        CASE WHEN (jfk_dist::VARCHAR LIKE '%nan') THEN NULL ELSE jfk_dist END AS jfk_dist,
        CASE WHEN (ewr_dist::VARCHAR LIKE '%nan') THEN NULL ELSE ewr_dist END AS ewr_dist,
        CASE WHEN (lga_dist::VARCHAR LIKE '%nan') THEN NULL ELSE lga_dist END AS lga_dist,
        CASE WHEN (sol_dist::VARCHAR LIKE '%nan') THEN NULL ELSE sol_dist END AS sol_dist,
        CASE WHEN (nyc_dist::VARCHAR LIKE '%nan') THEN NULL ELSE nyc_dist END AS nyc_dist,
        CASE WHEN (bearing::VARCHAR LIKE '%nan') THEN NULL ELSE bearing END AS bearing
    )
    FROM trip_records WHERE {METRO_WHERE_SQL}
)"""


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trip export (``trip_records``) of a tables folder."""
    return read_trip_records(spark, table_path(tables_dir, "trip_records"))


def quote_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_quote_requests(spark, table_path(tables_dir, "quote_requests"))


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feature_rows(spark, table_path(tables_dir, "feature_rows"))


def metro_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metro-clean trips with NaN read as null in every double column."""
    clean = metro_clean(trips(spark, tables_dir))
    doubles = [c for c, t in clean.dtypes if t == "double"]
    return clean.withColumns({c: nan_to_null(c) for c in doubles})


def training_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metro-clean trips of stored years up to 2014: the rows every fitted statistic is learned on."""
    return metro_trips(spark, tables_dir).where(F.col("year") <= TRAIN_LAST_YEAR)


def test_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metro-clean trips of 2015, held out from every fit."""
    return metro_trips(spark, tables_dir).where(F.col("year") == TEST_YEAR)


def stack(df: DataFrame, entries: list[tuple[str, "F.Column"]], name_col: str, value_col: str, *keep: str) -> DataFrame:
    """Unpivot: one output row per input row and entry, ``keep..., name_col, value_col``."""
    arr = F.array(*[F.struct(F.lit(n).alias(name_col), c.alias(value_col)) for n, c in entries])
    return df.select(*keep, F.inline(arr))
