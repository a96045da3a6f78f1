"""Typed readers for the trip export, quote requests and pre-featurised rows."""

from tripframe.sources.trips import (
    FEATURE_ROW_SCHEMA,
    QUOTE_REQUEST_SCHEMA,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    ingest_trips,
    nan_to_null,
    read_feature_rows,
    read_quote_requests,
    read_trip_records,
    read_trips_csv,
    table_path,
    write_table,
)

__all__ = [
    "FEATURE_ROW_SCHEMA",
    "QUOTE_REQUEST_SCHEMA",
    "TRIP_COLUMNS",
    "TRIP_SCHEMA",
    "ingest_trips",
    "nan_to_null",
    "read_feature_rows",
    "read_quote_requests",
    "read_trip_records",
    "read_trips_csv",
    "table_path",
    "write_table",
]
