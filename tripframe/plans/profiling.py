"""Profiling analyses of the raw trip export: schema, numeric summaries, missing values, distinct
values, label domains and frequencies.

Each analysis reads ``trip_records`` once (twice where a first pass decides which columns take
part) and reduces it with one aggregate; NaN in a double column counts as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.functions.labels import DOMAINS
from tripframe.operators.ranking import long_values, quantile_columns
from tripframe.plans.common import trips
from tripframe.sources.trips import TRIP_COLUMNS, TRIP_SCHEMA


def _is_missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _double_cols(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, Spark type and non-null count of each column, with the table's row and column counts."""
    df = trips(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~_is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    arr = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").cast("long").alias("non_null"),
                F.col("_rows").cast("long").alias("rows"),
                F.lit(len(df.columns)).alias("column_count"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return row.select(F.inline(arr))


SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, {i + 1} AS position, '{f.dataType.simpleString()}' AS data_type, "
    f"count(*) FILTER (WHERE {f.name} IS NOT NULL"
    + (f" AND NOT ({f.name}::VARCHAR LIKE '%nan')" if isinstance(f.dataType, T.DoubleType) else "")
    + f")::BIGINT AS non_null, count(*)::BIGINT AS rows, {len(TRIP_COLUMNS)} AS column_count FROM trip_records"
    for i, f in enumerate(TRIP_SCHEMA.fields)
)

DESCRIBE_COLUMNS = [
    f.name for f in TRIP_SCHEMA.fields if isinstance(f.dataType, (T.DoubleType, T.IntegerType)) and f.name != "row_id"
]


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of every numeric column but row_id."""
    long = long_values(trips(spark, tables_dir), DESCRIBE_COLUMNS)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = quantile_columns(long, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, ["column_name"])
    return stats.join(q.drop("n"), "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(x)::BIGINT AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x)::DOUBLE AS min, "
    f"quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x)::DOUBLE AS max "
    f"FROM (SELECT {c}::DOUBLE AS x FROM trip_records WHERE {c} IS NOT NULL AND NOT ({c}::DOUBLE::VARCHAR LIKE '%nan'))"
    for c in DESCRIBE_COLUMNS
)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null (or NaN) count and percentage per column with any, worst first."""
    df = trips(spark, tables_dir)
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    arr = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("_pos"), F.col(f"_m{i}").cast("long").alias("nulls"))
            for i, c in enumerate(df.columns)
        ]
    )
    out = row.select("_rows", F.inline(arr)).where(F.col("nulls") > 0)
    out = out.withColumn("pct", F.lit(100.0) * F.col("nulls") / F.col("_rows"))
    # One row per column: ranking this small table needs no partitioning.
    w = Window.orderBy(F.col("nulls").desc(), F.col("_pos"))
    return out.select("column_name", "nulls", "pct", F.row_number().over(w).cast("int").alias("rank"))


def _missing_sql(f: T.StructField) -> str:
    if isinstance(f.dataType, T.DoubleType):
        return f"({f.name} IS NULL OR ({f.name}::VARCHAR LIKE '%nan'))"
    return f"({f.name} IS NULL)"


NULL_PROFILE_SQL = (
    "WITH c AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{f.name}' AS column_name, {i} AS pos, count(*) FILTER (WHERE {_missing_sql(f)}) AS nulls, count(*) AS n FROM trip_records"
        for i, f in enumerate(TRIP_SCHEMA.fields)
    )
    + """)
SELECT column_name, nulls::BIGINT AS nulls, 100.0 * nulls / n AS pct,
       (row_number() OVER (ORDER BY nulls DESC, pos))::INTEGER AS rank
FROM c WHERE nulls > 0"""
)


def null_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per combination of missing columns (comma-joined names in file order, '' for none)."""
    df = trips(spark, tables_dir)
    names = [F.when(_is_missing(df, c), F.lit(c)) for c in df.columns]
    missing = sum((_is_missing(df, c).cast("int") for c in df.columns), F.lit(0))
    pat = df.select(F.concat_ws(",", *names).alias("pattern"), missing.cast("int").alias("columns_missing"))
    return pat.groupBy("pattern", "columns_missing").agg(F.count(F.lit(1)).cast("long").alias("rows"))


NULL_PATTERNS_SQL = (
    "SELECT pattern, columns_missing, count(*)::BIGINT AS rows FROM (SELECT concat_ws(',', "
    + ", ".join(f"CASE WHEN {_missing_sql(f)} THEN '{f.name}' END" for f in TRIP_SCHEMA.fields)
    + ") AS pattern, ("
    + " + ".join(f"{_missing_sql(f)}::INTEGER" for f in TRIP_SCHEMA.fields)
    + ")::INTEGER AS columns_missing FROM trip_records) GROUP BY ALL"
)


def null_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation and disagreement of null indicators for every pair of columns that have nulls.

    Rows are counted once per pattern of missing columns; the pairs are derived from that small table.
    """
    df = trips(spark, tables_dir)
    patterns = df.groupBy(F.array(*[_is_missing(df, c) for c in df.columns]).alias("missing")).agg(F.count(F.lit(1)).alias("rows"))
    pairs = F.array(*[
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col("missing")[i].alias("a"), F.col("missing")[j].alias("b"))
        for i, a in enumerate(df.columns) for j, b in enumerate(df.columns) if i < j
    ])
    rows_where = lambda cond: F.sum(F.when(cond, F.col("rows")).otherwise(0))
    a, b = F.col("a"), F.col("b")
    counted = patterns.select("rows", F.inline(pairs)).groupBy("column_a", "column_b").agg(
        F.sum("rows").cast("double").alias("n"), rows_where(a).alias("a"), rows_where(b).alias("b"), rows_where(a & b).alias("both"),
        rows_where(a != b).cast("long").alias("disagree"),
    ).where("a > 0 AND b > 0")
    n = F.col("n")
    r = F.try_divide(n * F.col("both") - a.cast("double") * b, F.sqrt(a * (n - a)) * F.sqrt(b * (n - b)))
    return counted.select("column_a", "column_b", r.alias("r"), "disagree")


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values per column (NaN as null; -0.0 equals 0.0; strings exact)."""
    df = trips(spark, tables_dir)
    doubles = set(_double_cols(df))
    vals = {c: (F.when(~F.isnan(c), F.col(c) + F.lit(0.0)) if c in doubles else F.col(c)) for c in df.columns}
    # One narrow row per value; a double's text is different for different doubles.
    values = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), v.cast("string").alias("value")) for i, v in enumerate(vals.values())])))
    none = spark.range(len(vals)).select(F.col("id").cast("int").alias("i"), F.lit(None).cast("string").alias("value"))
    counts = values.union(none).distinct().groupBy("i").agg(F.count("value").alias("distinct"))
    return counts.select(F.element_at(F.array(*map(F.lit, vals)), F.col("i") + 1).alias("column_name"), "distinct")


DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(DISTINCT "
    + (f"CASE WHEN ({f.name}::VARCHAR LIKE '%nan') THEN NULL ELSE {f.name} + 0.0 END" if isinstance(f.dataType, T.DoubleType) else f.name)
    + ")::BIGINT AS distinct FROM trip_records"
    for f in TRIP_SCHEMA.fields
)


def approx_distinct_counts(spark: SparkSession, tables_dir: str, log2_entries: int = 14) -> DataFrame:
    """Distinct counts per column from theta sketches, in one pass.

    A sketch keeps up to ``2 ** log2_entries`` hashed values, so counts up to that are exact; the standard error of
    larger ones is ``2 ** (-log2_entries / 2)`` (0.8%).
    """
    df = trips(spark, tables_dir)
    doubles = set(_double_cols(df))
    vals = {c: (F.when(~F.isnan(c), F.col(c) + F.lit(0.0)) if c in doubles else F.col(c)) for c in df.columns}
    row = df.agg(*[F.theta_sketch_estimate(F.theta_sketch_agg(v, log2_entries)).alias(c) for c, v in vals.items()])
    return row.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("estimate")) for c in df.columns])))


def category_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct label of each category column, byte for byte, flagged when in the listed domain."""
    df = trips(spark, tables_dir)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in DOMAINS])
    labels = df.select(F.inline(arr)).where(F.col("label").isNotNull()).distinct()
    in_domain = F.lit(False)
    for c, dom in DOMAINS.items():
        in_domain = F.when(F.col("column_name") == c, F.col("label").isin(dom)).otherwise(in_domain)
    return labels.select("column_name", "label", in_domain.alias("in_domain"))


CATEGORY_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS label, {c} IN ({', '.join(repr(x) for x in dom)}) AS in_domain "
    f"FROM trip_records WHERE {c} IS NOT NULL"
    for c, dom in DOMAINS.items()
)

VALUE_COUNT_COLUMNS = ["car_condition", "weather", "traffic_condition", "passenger_count"]


def label_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per value (as text) of the three category columns and passenger count."""
    df = trips(spark, tables_dir)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in VALUE_COUNT_COLUMNS])
    long = df.select(F.inline(arr)).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    # The counts table has one row per distinct value: the share window runs on it.
    total = F.sum("rows").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "value", "rows", (F.col("rows") / total).alias("share"))


LABEL_VALUE_COUNTS_SQL = (
    "WITH l AS (\n"
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, {c}::VARCHAR AS value FROM trip_records" for c in VALUE_COUNT_COLUMNS)
    + """),
c AS (SELECT column_name, value, count(*)::BIGINT AS rows FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, rows, rows / sum(rows) OVER (PARTITION BY column_name) AS share FROM c"""
)


def rows_with_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip line holding at least one null or NaN, with how many of its cells are missing."""
    df = trips(spark, tables_dir)
    n = sum((_is_missing(df, c).cast("int") for c in df.columns), F.lit(0)).cast("int")
    return df.select("row_id", "key", n.alias("null_count")).where(F.col("null_count") > 0)


ROWS_WITH_NULLS_SQL = (
    "SELECT row_id, key, null_count FROM (SELECT row_id, key, ("
    + " + ".join(f"{_missing_sql(f)}::INTEGER" for f in TRIP_SCHEMA.fields)
    + ")::INTEGER AS null_count FROM trip_records) WHERE null_count > 0"
)


_PAIRS = [(i, j) for i in range(len(TRIP_SCHEMA.fields)) for j in range(i + 1, len(TRIP_SCHEMA.fields))]

NULL_CORRELATION_SQL = (
    "WITH m AS (SELECT "
    + ", ".join(f"{_missing_sql(f)}::DOUBLE AS m{i}" for i, f in enumerate(TRIP_SCHEMA.fields))
    + " FROM trip_records),\nhas AS (SELECT "
    + ", ".join(f"sum(m{i}) > 0 AS h{i}" for i in range(len(TRIP_SCHEMA.fields)))
    + " FROM m),\np AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{TRIP_SCHEMA.fields[i].name}' AS column_a, '{TRIP_SCHEMA.fields[j].name}' AS column_b, "
        f"CASE WHEN regr_sxx(m{j}, m{i}) > 0 AND regr_syy(m{j}, m{i}) > 0 "
        f"THEN regr_sxy(m{j}, m{i}) / sqrt(regr_sxx(m{j}, m{i}) * regr_syy(m{j}, m{i})) END AS r, "
        f"count(*) FILTER (WHERE m{i} <> m{j})::BIGINT AS disagree, (SELECT h{i} AND h{j} FROM has) AS keep FROM m"
        for i, j in _PAIRS
    )
    + "\n)\nSELECT column_a, column_b, r, disagree FROM p WHERE keep"
)
