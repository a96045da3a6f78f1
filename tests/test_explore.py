"""Exploration analyses against their DuckDB statements on the sf0.01 tables."""

import pytest

from tests.conftest import check_against_sql
from tripframe.plans import explore as ex

CASES = [
    (ex.hourly_fare_demand, ex.HOURLY_FARE_DEMAND_SQL),
    (ex.demand_counts, ex.DEMAND_COUNTS_SQL),
    (ex.demand_pivot, ex.DEMAND_PIVOT_SQL),
    (ex.fare_by_category, ex.FARE_BY_CATEGORY_SQL),
    (ex.fare_by_dimension, ex.FARE_BY_DIMENSION_SQL),
    (ex.peak_and_trough, ex.PEAK_AND_TROUGH_SQL),
    (ex.value_histograms, ex.VALUE_HISTOGRAMS_SQL),
    (ex.box_stats_by_traffic, ex.BOX_STATS_BY_TRAFFIC_SQL),
    (ex.fare_density_by_traffic, ex.FARE_DENSITY_BY_TRAFFIC_SQL),
    (ex.fare_per_km_bins, ex.FARE_PER_KM_BINS_SQL),
    (ex.segment_summary, ex.SEGMENT_SUMMARY_SQL),
    (ex.pickup_density, ex.PICKUP_DENSITY_SQL),
    (ex.correlation_matrix, ex.CORRELATION_MATRIX_SQL),
    (ex.target_correlation, ex.TARGET_CORRELATION_SQL),
    (ex.spearman_distance_fare, ex.SPEARMAN_DISTANCE_FARE_SQL),
    (ex.trend_line, ex.TREND_LINE_SQL),
    (ex.iqr_outliers, ex.IQR_OUTLIERS_SQL),
    (ex.zscore_outliers, ex.ZSCORE_OUTLIERS_SQL),
    (ex.quantile_outliers, ex.QUANTILE_OUTLIERS_SQL),
    (ex.fare_quantiles, ex.FARE_QUANTILES_SQL),
    (ex.fare_skewness, ex.FARE_SKEWNESS_SQL),
    (ex.top_k_trips, ex.TOP_K_TRIPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    check_against_sql(spark, sf001, query, sql)
