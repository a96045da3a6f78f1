"""Properties: fitted statistics never see test rows; distance is symmetric and non-negative."""

import math
import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripframe.functions import geo
from tripframe.plans import preprocess as pp


def _rows(df):
    return sorted(tuple(None if v is None else (round(v, 9) if isinstance(v, float) else v) for v in r) for r in df.collect())


def test_test_rows_never_change_fitted_statistics(spark, sf0001):
    # A copy of the trip table whose 2015 rows carry altered fares, distances and labels.
    scratch = tempfile.mkdtemp(prefix="leak-")
    raw = spark.read.parquet(os.path.join(sf0001, "trip_records.parquet"))
    is_test = F.col("year") == 2015
    changed = raw.withColumns(
        {
            "fare_amount": F.when(is_test, F.col("fare_amount") * 10 + 7).otherwise(F.col("fare_amount")),
            "distance": F.when(is_test, F.col("distance") * 3).otherwise(F.col("distance")),
            "weather": F.when(is_test, F.lit("sunny")).otherwise(F.col("weather")),
        }
    )
    changed.write.parquet(os.path.join(scratch, "trip_records.parquet"))
    for fn in [pp.impute_train_stats, pp.scale_features, pp.auto_log_plan, pp.variance_filter, pp.select_k_best]:
        assert _rows(fn(spark, sf0001)) == _rows(fn(spark, scratch)), fn.__name__


coord = st.tuples(st.floats(-1.5, 1.5), st.floats(-3.1, 3.1))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(coord, coord), min_size=1, max_size=50))
def test_haversine_symmetric_and_non_negative(spark, pairs):
    rows = [(a[0], a[1], b[0], b[1]) for a, b in pairs]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double")
    out = df.select(
        geo.haversine("lat1", "lon1", "lat2", "lon2").alias("ab"),
        geo.haversine("lat2", "lon2", "lat1", "lon1").alias("ba"),
    ).collect()
    for r in out:
        assert r["ab"] >= 0 and math.isclose(r["ab"], r["ba"], rel_tol=1e-12, abs_tol=1e-9)
        assert r["ab"] <= math.pi * geo.EARTH_RADIUS_KM + 1e-6
