"""Small operators on rows the test builds, including odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from tripframe.operators import basics as b


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows for the test, with a missing value, a NaN, an impossible date and odd labels.
    data = [
        (1, 2.0, "Good", 2014, 6, 15, 18),
        (2, float("nan"), " good ", 2015, 2, 29, 1),  # Feb 29 2015 does not exist
        (3, None, None, None, 1, 1, 0),
        (4, -1.0, "EXCELLENT", 2013, 12, 31, 23),
    ]
    return spark.createDataFrame(data, "row_id long, x double, label string, year int, month int, day int, hour int")


def test_drop_and_select(rows):
    assert b.drop_columns(rows, ["x", "absent"]).columns == ["row_id", "label", "year", "month", "day", "hour"]
    assert b.select_by_type(rows, "numeric", ["row_id"]).columns == ["x", "year", "month", "day", "hour"]
    assert b.select_by_type(rows, "categorical").columns == ["label"]


def test_enforce_features(rows):
    assert b.enforce_features(rows, ["label", "row_id"]).columns == ["label", "row_id"]
    with pytest.raises(ValueError, match="nope"):
        b.enforce_features(rows, ["row_id", "nope"])


def test_drop_nulls(rows):
    assert sorted(r.row_id for r in b.drop_nulls(rows).collect()) == [1, 4]
    assert b.drop_nulls(rows, "all", ["x", "label"]).count() == 3
    assert b.drop_nulls(rows, "any", ["x"], treat_nan=False).count() == 3


def test_preview_and_lookup(rows):
    assert [r.row_id for r in b.preview(rows, 2).collect()] == [1, 2]
    assert [r.row_id for r in b.preview(rows, 2, end="tail").collect()] == [4, 3]
    assert b.lookup_rows(rows, F.col("row_id") == 3, ["label"]).first().label is None


def test_transforms(rows):
    out = {r.row_id: r for r in b.log_transform(rows, ["x"], suffix="_log").collect()}
    assert out[1].x_log == pytest.approx(math.log1p(2.0))
    assert out[4].x_log is None and out[3].x_log is None
    back = b.log_transform(b.log_transform(rows, ["x"]), ["x"], inverse=True).where("row_id = 1").first().x
    assert back == pytest.approx(2.0)
    deg = b.convert_angles(rows, ["x"]).where("row_id = 1").first().x
    assert deg == pytest.approx(math.degrees(2.0))
    cased = {r.row_id: r.label for r in b.change_case(rows, ["label"], "title").collect()}
    assert cased[2] == "Good" and cased[4] == "Excellent" and cased[3] is None


def test_assemble_timestamp(rows):
    out = {r.row_id: r for r in b.assemble_timestamp(rows).collect()}
    assert out[1].pickup_minute == "2014-06-15 18:00"
    assert out[2].pickup_ts is None and out[3].pickup_ts is None


@pytest.mark.parametrize("method", ["standard", "minmax", "robust"])
def test_column_scaler(spark, tmp_path, method):
    import numpy as np
    from pyspark.ml import PipelineModel
    from pyspark.ml import Pipeline

    from tripframe.operators.stages import ColumnScaler

    vals = [1.0, 2.0, 3.0, 10.0, None]
    df = spark.createDataFrame([(v, 5.0) for v in vals], "x double, c double")
    model = Pipeline(stages=[ColumnScaler(["x", "c"], method)]).fit(df)
    path = str(tmp_path / "scaler")
    model.write().overwrite().save(path)
    out = PipelineModel.load(path).transform(df).collect()
    x = np.array([1.0, 2.0, 3.0, 10.0])
    if method == "standard":
        exp = (x - x.mean()) / x.std()
    elif method == "minmax":
        exp = (x - x.min()) / (x.max() - x.min())
    else:
        q1, m, q3 = np.percentile(x, [25, 50, 75])
        exp = (x - m) / (q3 - q1)
    got = [r["x"] for r in out]
    assert got[4] is None
    assert np.allclose(got[:4], exp)
    assert all(r["c"] == 0.0 for r in out)  # a constant column scales to 0


def test_ordinal_encoder_unknown_modes(spark):
    from tripframe.operators.stages import OrdinalEncoder

    # Made-up labels for the test: listed, unlisted and missing.
    df = spark.createDataFrame([("Bad",), ("Excellent",), ("great",), (None,)], "car string")
    order = {"car": ["Bad", "Good", "Very Good", "Excellent"]}
    code = [r["car_ord"] for r in OrdinalEncoder(order, "code").transform(df).collect()]
    assert code == [0, 3, -1, None]
    nul = [r["car_ord"] for r in OrdinalEncoder(order, "null").transform(df).collect()]
    assert nul == [0, 3, None, None]
    with pytest.raises(Exception, match="great"):
        OrdinalEncoder(order, "error").transform(df).collect()
