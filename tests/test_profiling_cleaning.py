"""Profiling and cleaning jobs against their DuckDB statements on the sf0.01 tables."""

import pytest

from tests.conftest import check_against_sql, duck
from tripframe.plans import cleaning as cl
from tripframe.plans import profiling as pr

CASES = [
    (pr.schema_profile, pr.SCHEMA_PROFILE_SQL),
    (pr.describe_numeric, pr.DESCRIBE_NUMERIC_SQL),
    (pr.null_profile, pr.NULL_PROFILE_SQL),
    (pr.null_patterns, pr.NULL_PATTERNS_SQL),
    (pr.distinct_counts, pr.DISTINCT_COUNTS_SQL),
    (pr.category_domains, pr.CATEGORY_DOMAINS_SQL),
    (pr.label_value_counts, pr.LABEL_VALUE_COUNTS_SQL),
    (pr.rows_with_nulls, pr.ROWS_WITH_NULLS_SQL),
    (cl.ingest_trip_records, cl.INGEST_TRIP_RECORDS_SQL),
    (cl.clean_trips_metro, cl.CLEAN_TRIPS_METRO_SQL),
    (cl.clean_trips_sedan, cl.CLEAN_TRIPS_SEDAN_SQL),
    (cl.clean_trips_verified, cl.CLEAN_TRIPS_VERIFIED_SQL),
    (cl.cleaning_audit_metro, cl.CLEANING_AUDIT_METRO_SQL),
    (cl.rule_violations, cl.RULE_VIOLATIONS_SQL),
    (cl.calendar_consistency, cl.CALENDAR_CONSISTENCY_SQL),
    (cl.distance_consistency, cl.DISTANCE_CONSISTENCY_SQL),
    (cl.repair_mixed_units, cl.REPAIR_MIXED_UNITS_SQL),
    (cl.hemisphere_filter, cl.HEMISPHERE_FILTER_SQL),
    (cl.zero_coordinates_to_null, cl.ZERO_COORDINATES_TO_NULL_SQL),
    (cl.cap_distance, cl.CAP_DISTANCE_SQL),
    (cl.dedup_exact, cl.DEDUP_EXACT_SQL),
    (cl.dedup_by_key, cl.DEDUP_BY_KEY_SQL),
    (cl.duplicate_rows, cl.DUPLICATE_ROWS_SQL),
    (cl.duplicate_report, cl.DUPLICATE_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    check_against_sql(spark, sf001, query, sql)


@pytest.mark.parametrize("query,sql", CASES[:8] + CASES[13:], ids=[q.__name__ for q, _ in CASES[:8] + CASES[13:]])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    check_against_sql(spark, odd, query, sql)


def test_approx_distinct_close_to_exact(spark, sf001):
    exact = {r["column_name"]: r["distinct"] for r in pr.distinct_counts(spark, sf001).collect()}
    approx = {r["column_name"]: r["estimate"] for r in pr.approx_distinct_counts(spark, sf001).collect()}
    for c, n in exact.items():
        if n < 10_000:  # all of them fit into the sketch
            assert approx[c] == n, c
        else:
            assert abs(approx[c] - n) <= 0.05 * n, c


def test_null_correlation_disagreement_counts(spark, sf001):
    rows = pr.null_correlation(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["disagree"] >= 0
        assert r["r"] is None or -1.0 - 1e-9 <= r["r"] <= 1.0 + 1e-9


def test_normalize_labels_idempotent_and_case_free(spark, sf001):
    from pyspark.sql import functions as F

    from tripframe.functions.labels import normalize_label

    out = cl.normalize_labels(spark, sf001)
    again = out.select("row_id", *[normalize_label(F.col(c)).alias(c) for c in ["car_condition", "weather", "traffic_condition"]])
    assert out.exceptAll(again).count() == 0
    labels = {r[0] for r in out.select("weather").distinct().collect()}
    assert "sunny" in labels and all(x is None or x == x.lower().strip() for x in labels)
    raw = duck(sf001, "SELECT count(*) AS n FROM trip_records")["n"][0]
    assert out.count() == raw


@pytest.mark.parametrize("profile", ["metro", "sedan", "sedan_open", "sedan_train", "coarse", "hemisphere", "capped", "minimal"])
def test_profile_funnel_matches_filter(spark, odd, profile):
    from tripframe.operators import cleaning as ops
    from tripframe.plans.common import trips

    raw = trips(spark, odd)
    funnel = ops.cleaning_audit(raw, profile).orderBy("step").collect()
    assert funnel[0]["rows_left"] == raw.count()
    assert all(a["rows_left"] >= b["rows_left"] for a, b in zip(funnel, funnel[1:]))
    assert all(r["rows_removed"] == a["rows_left"] - r["rows_left"] for a, r in zip(funnel, funnel[1:]))
    assert funnel[-1]["rows_left"] == ops.clean_trips(raw, profile).count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_null_correlation_and_labels_match_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    check_against_sql(spark, d, pr.null_correlation, pr.NULL_CORRELATION_SQL)
    check_against_sql(spark, d, cl.normalize_labels, cl.NORMALIZE_LABELS_SQL)
