"""Shared fixtures: one local Spark session, the test tables folder and a DuckDB cross-check.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the ``TEST_DATA_DIR``
environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["trip_records", "quote_requests", "feature_rows"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tripframe-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tripframe-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not hasattr(v, "item")) or (hasattr(v, "ndim") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(None if (x is pd.NaT) else _norm(x) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else (str(v) if isinstance(v, tuple) else v)) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-6) -> None:
    """Order-insensitive comparison of a Spark result with an expected pandas frame."""
    cols = list(spark_df.columns)
    assert [c.lower() for c in expected.columns] == [c.lower() for c in cols], (list(expected.columns), cols)
    got = sorted(_rows(spark_df.toPandas(), cols), key=_key)
    exp = sorted(_rows(expected.set_axis(cols, axis=1), cols), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if a is None or b is None:
                assert a is None and b is None, (c, g, e)
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (c, g, e)
            else:
                assert a == b, (c, g, e)


def check_against_sql(spark, tables_dir: str, query, sql: str, **tol) -> None:
    assert_same_rows(query(spark, tables_dir), duck(tables_dir, sql), **tol)
