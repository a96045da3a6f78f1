"""Physical plans: filters reach the Parquet scan, only needed columns are read, no Python UDF."""

import pytest

from tripframe.plans import cleaning, explore, features, profiling

QUERIES = [
    explore.hourly_fare_demand,
    explore.correlation_matrix,
    explore.value_histograms,
    profiling.null_profile,
    cleaning.cleaning_audit_metro,
    cleaning.hemisphere_filter,
    features.build_trip_features,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_udf(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_metro_filter_pushed_and_columns_pruned(spark, sf0001):
    plan = _formatted(explore.hourly_fare_demand(spark, sf0001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed
    for cond in ["IsNotNull(dropoff_longitude)", "GreaterThan(fare_amount,0.0)", "GreaterThanOrEqual(passenger_count,1)",
                 "GreaterThan(distance,0.0)", "GreaterThanOrEqual(pickup_latitude,"]:
        assert any(cond in line for line in pushed), cond
    assert "user_name" not in plan and "driver_name" not in plan
