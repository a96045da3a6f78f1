"""Samples, splits and folds of the trip tables.

Random draws are seeded hashes of ``row_id`` (independent of partitioning); exact sizes and time
order come from the range-partitioned global numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.functions.temporal import parse_export_ts
from tripframe.operators import sampling as sp
from tripframe.plans.common import METRO_CTE_SQL, TEST_YEAR, TRAIN_LAST_YEAR, metro_trips, trips


def sample_trips(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded, exact-size sample of trip lines without replacement (capped at the table size)."""
    df = trips(spark, tables_dir).select("row_id", "key", "fare_amount", "distance")
    return sp.sample_rows(df, n, "row_id", seed)


def random_split(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded train/test split of metro-clean trips with exactly ceil(0.2 n) test rows."""
    df = metro_trips(spark, tables_dir).select("row_id")
    return sp.exact_split(df, "row_id", test_fraction, seed).select("row_id", "split")


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metro-clean trips of years up to 2014 as train and of 2015 as test; other years left out."""
    df = metro_trips(spark, tables_dir)
    split = F.when(F.col("year") <= TRAIN_LAST_YEAR, "train").when(F.col("year") == TEST_YEAR, "test")
    return df.select("row_id", "year", split.alias("split")).where(F.col("split").isNotNull())


CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {METRO_CTE_SQL}
SELECT row_id, year, CASE WHEN year <= 2014 THEN 'train' ELSE 'test' END AS split
FROM metro WHERE year <= 2014 OR year = 2015
"""


def kfold_assign(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Every metro-clean trip in one of 5 shuffled folds whose sizes differ by at most one."""
    df = metro_trips(spark, tables_dir).select("row_id")
    return sp.balanced_folds(df, "row_id", k, seed).select("row_id", "fold")


def _ordered_metro(spark: SparkSession, tables_dir: str, parseable_only: bool) -> DataFrame:
    df = metro_trips(spark, tables_dir).select("row_id", parse_export_ts(F.col("pickup_datetime")).alias("pickup_ts"))
    if parseable_only:
        df = df.where(F.col("pickup_ts").isNotNull())
    return sp.time_ordered(df, [F.col("pickup_ts").asc_nulls_last(), F.col("row_id")], "idx")


def chronological_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metro-clean trips numbered from 0 by pickup time then row_id (unparseable times last)."""
    return _ordered_metro(spark, tables_dir, False).select("row_id", "pickup_ts", "idx")


CHRONOLOGICAL_INDEX_SQL = f"""
WITH {METRO_CTE_SQL}
SELECT row_id, ts AS pickup_ts, (row_number() OVER (ORDER BY ts NULLS LAST, row_id) - 1)::BIGINT AS idx
FROM (SELECT row_id, CASE WHEN regexp_matches(pickup_datetime, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} UTC$')
                          THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S UTC') END AS ts FROM metro)
"""


def time_series_folds(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Five expanding-window folds over time-ordered metro-clean trips: sizes and validation span."""
    idx = _ordered_metro(spark, tables_dir, True)
    n = idx.count()
    m = n // (k + 1)
    starts = [n - (k - i) * m for i in range(k)]
    wanted = sorted({p for s in starts for p in (s, s + m - 1) if 0 <= p < n})
    # At most 2k rows come back: the timestamps at the fold boundaries.
    ts = {r["idx"]: r["pickup_ts"] for r in idx.where(F.col("idx").isin(wanted)).select("idx", "pickup_ts").collect()}
    rows = [(i, s, m, ts.get(s) if m > 0 else None, ts.get(s + m - 1) if m > 0 else None) for i, s in enumerate(starts)]
    return spark.createDataFrame(
        rows, "fold int, train_rows bigint, valid_rows bigint, valid_start timestamp_ntz, valid_end timestamp_ntz"
    )


TIME_SERIES_FOLDS_SQL = f"""
WITH {METRO_CTE_SQL},
o AS (SELECT ts, row_number() OVER (ORDER BY ts, row_id) - 1 AS pos
      FROM (SELECT row_id, CASE WHEN regexp_matches(pickup_datetime, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} UTC$')
                               THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S UTC') END AS ts FROM metro) WHERE ts IS NOT NULL),
s AS (SELECT count(*) AS n, count(*) // 6 AS m FROM o),
f AS (SELECT i.range::INTEGER AS fold, n - (5 - i.range) * m AS start, m FROM s, range(5) i)
SELECT fold, start::BIGINT AS train_rows, m::BIGINT AS valid_rows,
       (SELECT ts FROM o WHERE pos = start) AS valid_start, (SELECT ts FROM o WHERE pos = start + m - 1) AS valid_end
FROM f
"""
