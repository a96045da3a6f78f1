"""Feature jobs against DuckDB, and laws of the samples, splits and folds."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import check_against_sql, duck
from tripframe.plans import features as fe
from tripframe.plans import sampling as sa
from tripframe.plans.common import METRO_CTE_SQL

CASES = [
    (fe.trip_geometry, fe.TRIP_GEOMETRY_SQL),
    (fe.landmark_distances, fe.LANDMARK_DISTANCES_SQL),
    (fe.calendar_features, fe.CALENDAR_FEATURES_SQL),
    (fe.build_trip_features, fe.BUILD_TRIP_FEATURES_SQL),
    (sa.chronological_split, sa.CHRONOLOGICAL_SPLIT_SQL),
    (sa.chronological_index, sa.CHRONOLOGICAL_INDEX_SQL),
    (sa.time_series_folds, sa.TIME_SERIES_FOLDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    check_against_sql(spark, sf001, query, sql, rel=1e-9, abs_tol=1e-9)


def test_calendar_example(spark):
    from pyspark.sql import functions as F

    from tripframe.functions.temporal import day_name, is_rush, is_weekend, parse_export_ts

    df = spark.createDataFrame([("2014-06-15 18:30:00 UTC",)], "t string").select(parse_export_ts(F.col("t")).alias("ts"))
    r = df.select(
        F.weekday("ts").alias("wd"), day_name(F.col("ts")).alias("dn"), is_weekend(F.weekday("ts")).alias("we"),
        *[is_rush(F.hour("ts"), v).alias(v) for v in ("default", "short", "long")],
    ).first()
    assert (r["wd"], r["dn"], r["we"], r["default"], r["short"], r["long"]) == (6, "Sunday", 1, 1, 1, 1)


def test_sample_is_exact_size_and_stable(spark, sf001):
    s1 = sa.sample_trips(spark, sf001)
    s2 = sa.sample_trips(spark, sf001)
    assert s1.count() == 1000
    assert sorted(s1.collect()) == sorted(s2.collect())
    other = sa.sample_trips(spark, sf001, seed=7)
    assert sorted(other.collect()) != sorted(s1.collect())
    small = sa.sample_trips(spark, sf001, n=10**9)
    assert small.count() == duck(sf001, "SELECT count(*) AS n FROM trip_records")["n"][0]


def test_random_split_exact_size(spark, sf001):
    out = sa.random_split(spark, sf001)
    n = out.count()
    test = out.where("split = 'test'").count()
    assert test == math.ceil(0.2 * n)
    expected = duck(sf001, f"WITH {METRO_CTE_SQL} SELECT count(*) AS n FROM metro")["n"][0]
    assert n == expected


def test_kfold_balanced(spark, sf001):
    out = sa.kfold_assign(spark, sf001)
    sizes = [r["count"] for r in out.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_missing_feature_inputs_named(spark, sf001):
    from tripframe.operators.stages import TripFeatures
    from tripframe.plans.common import trips

    with pytest.raises(ValueError, match="weather"):
        TripFeatures().transform(trips(spark, sf001).drop("weather"))


@pytest.mark.parametrize(
    "name,width",
    [("airport", 19), ("flags", 23), ("cyclic", 16), ("dropoff", 18), ("logged", 24), ("stored_flags", 23),
     ("one_landmark_jfk", 17), ("one_landmark_nyc", 17), ("dummies", 22)],
)
def test_feature_sets(spark, sf0001, name, width):
    from tripframe.operators.models import fit_fare_model, regressor
    from tripframe.operators.stages import TripFeatures
    from tripframe.plans.common import test_trips, training_trips, trips

    out = TripFeatures(keepColumns=["row_id"], featureSet=name).transform(trips(spark, sf0001))
    assert len(out.columns) == width + 1
    model = fit_fare_model(training_trips(spark, sf0001), regressor("linear"), log_target=True, feature_set=name)
    scored = model.transform(test_trips(spark, sf0001)).where("prediction IS NOT NULL")
    assert scored.count() > 0


def test_read_trips_csv(spark, tmp_path):
    from tripframe.sources.trips import TRIP_COLUMNS, ingest_trips, read_trips_csv

    # A made-up export with the original capitalised headers, a reordered layout, an extra
    # column, an empty cell and text in a numeric cell.
    header = "key,Driver Name,fare_amount,pickup_datetime,passenger_count,Weather,extra,row_id"
    lines = [
        header,
        "2014-06-15 18:30:00.1,Ann ,12.5,2014-06-15 18:30:00 UTC,2,sunny,x,1",
        "2014-06-15 18:31:00.2,,abc,2014-06-15 18:31:00 UTC,,Cloudy ,y,2",
    ]
    path = tmp_path / "export.csv"
    path.write_text("\n".join(lines) + "\n")
    raw = read_trips_csv(spark, str(path))
    assert raw.columns == TRIP_COLUMNS
    rows = {r["row_id"]: r for r in ingest_trips(raw).collect()}
    assert rows[1]["fare_amount"] == 12.5 and rows[1]["driver_name"] == "Ann " and rows[1]["weather"] == "sunny"
    assert rows[2]["fare_amount"] is None and rows[2]["passenger_count"] is None and rows[2]["driver_name"] is None
    assert rows[1]["pickup_ts"].hour == 18 and rows[2]["pickup_latitude"] is None


def test_feature_code_stays_small_enough_to_be_compiled(spark, sf0001):
    from tripframe.operators.stages import TripFeatures
    from tripframe.plans.common import metro_trips

    limit = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.unset(limit)
    for given, then in ((None, "8000"), ("4000", "4000")):
        if given:
            spark.conf.set(limit, given)
        TripFeatures().transform(metro_trips(spark, sf0001))
        assert spark.conf.get(limit) == then
    spark.conf.unset(limit)


def test_assembled_features_are_dense_with_nan_for_missing(spark):
    from pyspark.ml.linalg import DenseVector

    from tripframe.operators.stages import FeatureAssembler

    rows = spark.createDataFrame([(0, None, 0.0, 0.0, 0.0, 1.0)], "a int, b double, c double, d double, k__1 double, k__2 double")
    found = FeatureAssembler(["a", "b", "c", "d"], ["k"]).transform(rows).first()["features"]
    assert isinstance(found, DenseVector)
    assert math.isnan(found[1]) and [found[i] for i in (0, 2, 3, 4, 5)] == [0, 0, 0, 0, 1]
