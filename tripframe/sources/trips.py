"""Readers and writers for the trip tables.

Every reader binds input columns by name under a declared schema; nothing is inferred. Parquet
inputs are read with ``spark.read.schema(...)`` so that column pruning and filter pushdown reach the
scan. CSV exports are read as strings and cast by header name, so a file with a different column
order, extra columns or capitalised headers still loads.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.functions.temporal import parse_export_ts

# The trip export, in file order.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("driver_name", T.StringType()),
        T.StructField("car_condition", T.StringType()),
        T.StructField("weather", T.StringType()),
        T.StructField("traffic_condition", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("jfk_dist", T.DoubleType()),
        T.StructField("ewr_dist", T.DoubleType()),
        T.StructField("lga_dist", T.DoubleType()),
        T.StructField("sol_dist", T.DoubleType()),
        T.StructField("nyc_dist", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("bearing", T.DoubleType()),
    ]
)
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

QUOTE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

FEATURE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("feature_row_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("car_condition", T.StringType()),
        T.StructField("weather", T.StringType()),
        T.StructField("traffic_condition", T.StringType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("jfk_dist", T.DoubleType()),
        T.StructField("ewr_dist", T.DoubleType()),
        T.StructField("lga_dist", T.DoubleType()),
        T.StructField("sol_dist", T.DoubleType()),
        T.StructField("nyc_dist", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("bearing", T.DoubleType()),
    ]
)

# Capitalised CSV headers of the original export and their snake_case names.
HEADER_RENAMES = {
    "User ID": "user_id",
    "User Name": "user_name",
    "Driver Name": "driver_name",
    "Car Condition": "car_condition",
    "Weather": "weather",
    "Traffic Condition": "traffic_condition",
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_trip_records(spark: SparkSession, path: str) -> DataFrame:
    """The raw trip export as stored (doubles may still hold NaN), bound by column name."""
    return spark.read.schema(TRIP_SCHEMA).parquet(path)


def read_quote_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUOTE_REQUEST_SCHEMA).parquet(path)


def read_feature_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEATURE_ROW_SCHEMA).parquet(path)


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV export (original capitalised headers or snake_case) as the raw trip table.

    Every cell is read as text and cast by name with ``try_cast``; empty and unparseable cells
    become null. Columns absent from the file are added as nulls so downstream operators see the
    declared layout; extra columns are dropped.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    raw = raw.withColumnsRenamed({k: v for k, v in HEADER_RENAMES.items() if k in raw.columns})
    present = set(raw.columns)
    cols = []
    for field in TRIP_SCHEMA.fields:
        if field.name in present:
            text = F.nullif(F.col(f"`{field.name}`"), F.lit(""))
            cols.append(text.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values, nulls included, pass through."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def ingest_trips(raw: DataFrame) -> DataFrame:
    """The typed trip table: ``pickup_datetime`` text becomes zone-less ``pickup_ts`` and NaN becomes null.

    Strings are kept byte for byte. Output order: row_id, key, fare_amount, pickup_ts, then the
    remaining export columns in file order.
    """
    cols = []
    for field in TRIP_SCHEMA.fields:
        name = field.name
        if name == "pickup_datetime":
            cols.append(parse_export_ts(F.col(name)).alias("pickup_ts"))
        elif isinstance(field.dataType, T.DoubleType):
            cols.append(nan_to_null(name).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as parquet and return a DataFrame reading it back (lineage cut at the write).

    By default an existing path is an error: the analyses always write to fresh folders.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
