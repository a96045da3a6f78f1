"""Persistable pipeline stages: the trip feature stage, a drop-first one-hot encoder learned on
training rows, and the inverse of the log target.

Each stage emits native column expressions only, keeps its fitted state in JSON-serialisable
params, and saves and loads with the standard ML persistence (so a whole ``PipelineModel`` can be
reloaded by a scoring job without the training code path).
"""

from __future__ import annotations

import json
from functools import partial

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.functions import geo
from tripframe.functions.labels import CAR_CONDITIONS, DOMAINS, TRAFFIC_CONDITIONS, ordinal_code
from tripframe.functions.temporal import cyclical, is_night, is_rush, is_weekend
from tripframe.session import compile_wide_projections

CATEGORY_FEATURES = ["car_condition", "weather", "traffic_condition"]
# The ordered airport feature set (19 columns) shared by training and scoring.
AIRPORT_FEATURES = [
    "car_condition", "weather", "traffic_condition", "passenger_count", "month", "year",
    "jfk_dist", "ewr_dist", "lga_dist", "sol_dist", "nyc_dist", "distance", "bearing",
    "hour_sin", "hour_cos", "weekday_sin", "weekday_cos", "is_weekend", "is_airport_trip",
]
NUMERIC_AIRPORT_FEATURES = [c for c in AIRPORT_FEATURES if c not in CATEGORY_FEATURES]
TRIP_FEATURE_INPUTS = [
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    "passenger_count", "hour", "weekday", "month", "year", *CATEGORY_FEATURES,
]


def enforce_columns(df: DataFrame, required: list[str]) -> None:
    """Fail with the list of missing input columns."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing input columns: {missing}")


def airport_feature_columns(coordinate_unit: str = "radians") -> dict[str, F.Column]:
    """The 19 airport features as expressions over the trip columns (coordinates in ``coordinate_unit``)."""

    def coord(c: str) -> F.Column:
        x = F.when(~F.isnan(c), F.col(c))
        return F.radians(x) if coordinate_unit == "degrees" else x

    plat, plon = coord("pickup_latitude"), coord("pickup_longitude")
    dlat, dlon = coord("dropoff_latitude"), coord("dropoff_longitude")
    out: dict[str, F.Column] = {c: F.col(c) for c in CATEGORY_FEATURES}
    out["passenger_count"] = F.col("passenger_count").cast("double")
    out["month"] = F.col("month").cast("double")
    out["year"] = F.col("year").cast("double")
    for name, point in geo.LANDMARKS_FITTED.items():
        out[f"{name}_dist"] = geo.landmark_distance(plat, plon, point) + geo.landmark_distance(dlat, dlon, point)
    out["distance"] = geo.haversine(plat, plon, dlat, dlon, geo.EARTH_RADIUS_KM)
    out["bearing"] = geo.trip_bearing(plat, plon, dlat, dlon, "stored")
    hs, hc = cyclical(F.col("hour"), 24)
    ws, wc = cyclical(F.col("weekday"), 7)
    out.update({"hour_sin": hs, "hour_cos": hc, "weekday_sin": ws, "weekday_cos": wc})
    out["is_weekend"] = is_weekend(F.col("weekday"))
    out["is_airport_trip"] = geo.airport_flag((plat, plon), (dlat, dlon))
    return out


def _coords_rad(coordinate_unit: str) -> tuple[F.Column, F.Column, F.Column, F.Column]:
    def coord(c: str) -> F.Column:
        x = F.when(~F.isnan(c), F.col(c))
        return F.radians(x) if coordinate_unit == "degrees" else x

    return coord("pickup_latitude"), coord("pickup_longitude"), coord("dropoff_latitude"), coord("dropoff_longitude")


def flags_feature_columns(coordinate_unit: str = "radians") -> dict[str, F.Column]:
    """The 23-column ``flags`` set: pickup-only landmarks, month cycle from 1, long rush, late night."""
    plat, plon, dlat, dlon = _coords_rad(coordinate_unit)
    out: dict[str, F.Column] = {"car_condition": F.col("car_condition"), "traffic_condition": F.col("traffic_condition")}
    out.update({"pickup_longitude": plon, "pickup_latitude": plat, "dropoff_longitude": dlon, "dropoff_latitude": dlat})
    out["passenger_count"] = F.col("passenger_count").cast("double")
    out["year"] = F.col("year").cast("double")
    for name in ("jfk", "lga", "nyc"):
        out[f"{name}_dist"] = geo.landmark_distance(plat, plon, geo.LANDMARKS_FITTED[name])
    out["distance"] = geo.haversine(plat, plon, dlat, dlon)
    out["bearing"] = geo.trip_bearing(plat, plon, dlat, dlon, "stored")
    for col, period, offset in (("hour", 24, 0), ("weekday", 7, 0), ("month", 12, 1)):
        sn, cs = cyclical(F.col(col), period, offset)
        out[f"{col}_sin"], out[f"{col}_cos"] = sn, cs
    out["rush_hour"] = is_rush(F.col("hour"), "long")
    out["is_weekend"] = is_weekend(F.col("weekday"))
    out["is_night"] = is_night(F.col("hour"), "late")
    out["weather"] = F.col("weather")
    return out


def cyclic_feature_columns(coordinate_unit: str = "radians") -> dict[str, F.Column]:
    """The 16-column ``cyclic`` set: four cycles (hour, weekday, month from 0, bearing), capped distance."""
    import math

    plat, plon, dlat, dlon = _coords_rad(coordinate_unit)
    out: dict[str, F.Column] = {"passenger_count": F.col("passenger_count").cast("double"), "year": F.col("year").cast("double")}
    out["nyc_dist"] = geo.landmark_distance(plat, plon, geo.LANDMARKS_FITTED["nyc"]) + geo.landmark_distance(dlat, dlon, geo.LANDMARKS_FITTED["nyc"])
    d = geo.haversine(plat, plon, dlat, dlon)
    out["distance"] = F.when(d > 100.0, F.lit(100.0)).otherwise(d)
    for col, period in (("hour", 24), ("weekday", 7), ("month", 12)):
        sn, cs = cyclical(F.col(col), period)
        out[f"{col}_sin"], out[f"{col}_cos"] = sn, cs
    b = geo.trip_bearing(plat, plon, dlat, dlon, "stored")
    out["bearing_sin"], out["bearing_cos"] = cyclical(b, 2 * math.pi)
    out["is_weekend"] = is_weekend(F.col("weekday"))
    out.update({c: F.col(c) for c in CATEGORY_FEATURES})
    return out


def dropoff_feature_columns(coordinate_unit: str = "radians") -> dict[str, F.Column]:
    """The 18-column ``dropoff`` set: landmark sums, dropoff-to-airport km, coordinates in degrees,
    weekend night; no categories."""
    from tripframe.functions.temporal import is_weekend_night

    plat, plon, dlat, dlon = _coords_rad(coordinate_unit)
    out: dict[str, F.Column] = {"distance": geo.haversine(plat, plon, dlat, dlon)}
    for name in ("jfk", "ewr", "lga", "sol"):
        p = geo.LANDMARKS_FITTED[name]
        out[f"{name}_dist"] = geo.landmark_distance(plat, plon, p) + geo.landmark_distance(dlat, dlon, p)
    for name in ("jfk", "lga", "ewr"):
        out[f"drop_{name}_dist"] = geo.landmark_distance(dlat, dlon, geo.LANDMARKS_FITTED[name])
    out.update(
        {
            "pickup_longitude": F.degrees(plon), "pickup_latitude": F.degrees(plat),
            "dropoff_longitude": F.degrees(dlon), "dropoff_latitude": F.degrees(dlat),
        }
    )
    out["year"] = F.col("year").cast("double")
    out["hour_sin"], out["hour_cos"] = cyclical(F.col("hour"), 24)
    out["weekday"] = F.col("weekday").cast("double")
    out["month"] = F.col("month").cast("double")
    out["is_weekend_night"] = is_weekend_night(F.col("weekday"), F.col("hour"))
    return out


def recomputed_columns(coordinate_unit: str = "radians", radius: float = geo.EARTH_RADIUS_KM) -> dict[str, F.Column]:
    """The 20 stored trip columns, with landmark sums, distance and bearing computed from the coordinates."""
    plat, plon, dlat, dlon = _coords_rad(coordinate_unit)
    out: dict[str, F.Column] = {c: F.col(c) for c in CATEGORY_FEATURES}
    out.update({"pickup_longitude": plon, "pickup_latitude": plat, "dropoff_longitude": dlon, "dropoff_latitude": dlat})
    out.update({c: F.col(c).cast("double") for c in ("passenger_count", "hour", "day", "month", "weekday", "year")})
    out.update(geo.landmark_distances(pickup=(plat, plon), dropoff=(dlat, dlon), radius=radius))
    out["distance"] = geo.haversine(plat, plon, dlat, dlon, radius)
    out["bearing"] = geo.trip_bearing(plat, plon, dlat, dlon, "stored")
    return out


def logged_feature_columns(coordinate_unit: str = "radians") -> dict[str, F.Column]:
    """The 24-column ``logged`` set: coded labels, weekday cycle, log(1 + x) of the five most skewed columns."""
    out = recomputed_columns(coordinate_unit, geo.EARTH_RADIUS_KM_ALT)
    car, weather, traffic, weekday = (out.pop(c) for c in [*CATEGORY_FEATURES, "weekday"])
    out.update({c: F.log1p(out[c]) for c in ("passenger_count", "jfk_dist", "ewr_dist", "nyc_dist", "distance")})
    out["car_condition_code"] = ordinal_code(car, CAR_CONDITIONS)
    out["weekday_sin"], out["weekday_cos"] = cyclical(weekday, 7)
    out["traffic_condition_code"] = ordinal_code(traffic, TRAFFIC_CONDITIONS)
    out.update({f"weather_{label}": (weather == label).cast("int") for label in ("rainy", "stormy", "sunny", "windy")})
    return out


def stored_flags_feature_columns(coordinate_unit: str = "radians") -> dict[str, F.Column]:
    """The 23-column ``stored_flags`` set: labels coded alphabetically, and weekend, night and rush flags."""
    out = recomputed_columns(coordinate_unit)
    codes = {f"{c}_code": ordinal_code(out.pop(c), sorted(DOMAINS[c])) for c in CATEGORY_FEATURES}
    hour = F.col("hour")
    return {**codes, **out, "is_weekend": is_weekend(F.col("weekday")), "is_night": is_night(hour), "rush_hour": is_rush(hour)}


def one_landmark_feature_columns(coordinate_unit: str = "radians", landmark: str = "jfk") -> dict[str, F.Column]:
    """The 17-column ``one_landmark`` sets: an hour cycle and the distances to a single landmark."""
    out = recomputed_columns(coordinate_unit)
    hour = out.pop("hour")
    out = {c: x for c, x in out.items() if not c.endswith("_dist") or c == f"{landmark}_dist"}
    out["hour_sin"], out["hour_cos"] = cyclical(hour, 24)
    return out


def dummies_feature_columns(coordinate_unit: str = "radians") -> dict[str, F.Column]:
    """The 22-column ``dummies`` set: indicators of weather and traffic without their first label; no day or weekday."""
    out = recomputed_columns(coordinate_unit)
    for c in ("day", "weekday"):
        del out[c]
    for c in ("weather", "traffic_condition"):
        label = out.pop(c)
        out.update({f"{c}_{x.split()[0].lower()}": (label == x).cast("int") for x in sorted(DOMAINS[c])[1:]})
    return {"car_condition_code": ordinal_code(out.pop("car_condition"), CAR_CONDITIONS), **out}


FEATURE_SETS = {
    "airport": airport_feature_columns,
    "flags": flags_feature_columns,
    "cyclic": cyclic_feature_columns,
    "dropoff": dropoff_feature_columns,
    "logged": logged_feature_columns,
    "stored_flags": stored_flags_feature_columns,
    "one_landmark_jfk": one_landmark_feature_columns,
    "one_landmark_nyc": partial(one_landmark_feature_columns, landmark="nyc"),
    "dummies": dummies_feature_columns,
}


class TripFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Raw trip columns to the ordered airport feature table, in one projection.

    ``keepColumns`` are passed through in front of the features; when empty, every input column
    that is not a feature name is kept (so labels and ids travel through a pipeline).
    """

    keepColumns = Param(Params._dummy(), "keepColumns", "input columns kept before the features", TypeConverters.toListString)
    coordinateUnit = Param(Params._dummy(), "coordinateUnit", "radians or degrees", TypeConverters.toString)
    featureSet = Param(Params._dummy(), "featureSet", "a name in FEATURE_SETS", TypeConverters.toString)

    def __init__(self, keepColumns: list[str] | None = None, coordinateUnit: str = "radians", featureSet: str = "airport"):
        super().__init__()
        self._setDefault(keepColumns=[], coordinateUnit="radians", featureSet="airport")
        self._set(keepColumns=keepColumns or [], coordinateUnit=coordinateUnit, featureSet=featureSet)

    def _transform(self, df: DataFrame) -> DataFrame:
        feats = FEATURE_SETS[self.getOrDefault(self.featureSet)](self.getOrDefault(self.coordinateUnit))
        enforce_columns(df, [*TRIP_FEATURE_INPUTS, *(c for c in ("day",) if c in feats)])
        keep = self.getOrDefault(self.keepColumns) or [c for c in df.columns if c not in feats]
        enforce_columns(df, keep)
        compile_wide_projections(df.sparkSession)
        return df.select(*[F.col(c) for c in keep], *[v.alias(k) for k, v in feats.items()])


class DropFirstOneHotModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 column per learned label except the first in byte order; unseen or null gives zeros."""

    labelsJson = Param(Params._dummy(), "labelsJson", "learned labels per column, JSON", TypeConverters.toString)
    dropInputs = Param(Params._dummy(), "dropInputs", "drop the label columns after encoding", TypeConverters.toBoolean)

    def __init__(self, labelsJson: str = "{}", dropInputs: bool = True):
        super().__init__()
        self._setDefault(labelsJson="{}", dropInputs=True)
        self._set(labelsJson=labelsJson, dropInputs=dropInputs)

    def labels(self) -> dict[str, list[str]]:
        return json.loads(self.getOrDefault(self.labelsJson))

    def output_columns(self) -> list[str]:
        return [f"{c}__{i}" for c, labels in self.labels().items() for i in range(1, len(labels))]

    def output_labels(self) -> list[tuple[str, str, str]]:
        """(output column, input column, label) for every emitted column."""
        return [(f"{c}__{i}", c, labels[i]) for c, labels in self.labels().items() for i in range(1, len(labels))]

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = {out: F.coalesce((F.col(c) == F.lit(label)).cast("double"), F.lit(0.0)) for out, c, label in self.output_labels()}
        out = df.withColumns(cols) if cols else df
        if self.getOrDefault(self.dropInputs):
            out = out.drop(*self.labels().keys())
        return out


class DropFirstOneHot(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learn the distinct non-null labels of category columns (exactly as written) on training rows."""

    inputCols = Param(Params._dummy(), "inputCols", "category columns", TypeConverters.toListString)
    dropInputs = Param(Params._dummy(), "dropInputs", "drop the label columns after encoding", TypeConverters.toBoolean)

    def __init__(self, inputCols: list[str] | None = None, dropInputs: bool = True):
        super().__init__()
        self._setDefault(inputCols=list(CATEGORY_FEATURES), dropInputs=True)
        self._set(inputCols=inputCols or list(CATEGORY_FEATURES), dropInputs=dropInputs)

    def _fit(self, df: DataFrame) -> DropFirstOneHotModel:
        cols = self.getOrDefault(self.inputCols)
        return DropFirstOneHotModel(json.dumps(learn_labels(df, cols)), self.getOrDefault(self.dropInputs))


def learn_labels(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Distinct non-null labels per column, sorted by byte order (Spark's string order).

    The distinct label table is small (labels, not rows) and is the only thing collected.
    """
    arr = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])
    rows = df.select(F.inline(arr)).where(F.col("v").isNotNull()).distinct().collect()
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        out[r["c"]].append(r["v"])
    # Spark orders strings by their UTF-8 bytes; sort the same way.
    return {c: sorted(v, key=lambda x: x.encode("utf-8")) for c, v in out.items()}


class FeatureAssembler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Assemble numeric columns plus every one-hot column of the listed categories into ``outputCol``.

    The one-hot columns are found by name when transforming, so the encoder fitted earlier in the
    same pipeline decides them.
    """

    numericCols = Param(Params._dummy(), "numericCols", "numeric feature columns", TypeConverters.toListString)
    categoryCols = Param(Params._dummy(), "categoryCols", "encoded category columns", TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "vector column", TypeConverters.toString)

    def __init__(self, numericCols: list[str] | None = None, categoryCols: list[str] | None = None, outputCol: str = "features"):
        super().__init__()
        self._setDefault(numericCols=[], categoryCols=[], outputCol="features")
        self._set(numericCols=numericCols or [], categoryCols=categoryCols or [], outputCol=outputCol)

    def input_columns(self, df: DataFrame) -> list[str]:
        cats = self.getOrDefault(self.categoryCols)
        onehot = [c for c in df.columns if any(c.startswith(f"{k}__") for k in cats)]
        return [*self.getOrDefault(self.numericCols), *onehot]

    def _transform(self, df: DataFrame) -> DataFrame:
        from pyspark.ml.functions import array_to_vector

        # Dense vectors: trees look up single slots, which takes a search in a sparse one. A missing value is NaN.
        values = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in self.input_columns(df)])
        return df.withColumn(self.getOrDefault(self.outputCol), array_to_vector(values))


class Expm1Prediction(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Undo a log1p target: ``outputCol = exp(inputCol) - 1``."""

    inputCol = Param(Params._dummy(), "inputCol", "prediction on the log scale", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "prediction in dollars", TypeConverters.toString)

    def __init__(self, inputCol: str = "log_prediction", outputCol: str = "prediction"):
        super().__init__()
        self._setDefault(inputCol="log_prediction", outputCol="prediction")
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOrDefault(self.outputCol), F.expm1(F.col(self.getOrDefault(self.inputCol))))


class ColumnScalerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Scales columns with statistics learned on training rows (JSON params, persistable)."""

    method = Param(Params._dummy(), "method", "standard, minmax or robust", TypeConverters.toString)
    statsJson = Param(Params._dummy(), "statsJson", "per column: centre and scale", TypeConverters.toString)

    def __init__(self, method: str = "standard", statsJson: str = "{}"):
        super().__init__()
        self._setDefault(method="standard", statsJson="{}")
        self._set(method=method, statsJson=statsJson)

    def _transform(self, df: DataFrame) -> DataFrame:
        stats = json.loads(self.getOrDefault(self.statsJson))
        out = {}
        for c, (centre, scale) in stats.items():
            x = F.col(c).cast("double")
            # A constant column (zero spread) scales to 0 under every method.
            out[c] = F.when(x.isNull(), x).otherwise((x - F.lit(centre)) / F.lit(scale)) if scale else F.when(x.isNotNull(), F.lit(0.0))
        return df.withColumns(out)


class ColumnScaler(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Standard ((x - mean) / population std), min-max ((x - min) / (max - min)) or robust
    ((x - median) / IQR, a zero IQR read as 1) scaling learned on the fitting rows.

    Means, spreads and extremes come from one aggregate; medians and quartiles from the exact
    quantile operator.
    """

    inputCols = Param(Params._dummy(), "inputCols", "columns to scale", TypeConverters.toListString)
    method = Param(Params._dummy(), "method", "standard, minmax or robust", TypeConverters.toString)

    def __init__(self, inputCols: list[str] | None = None, method: str = "standard"):
        super().__init__()
        self._setDefault(inputCols=[], method="standard")
        self._set(inputCols=inputCols or [], method=method)

    def _fit(self, df: DataFrame) -> ColumnScalerModel:
        cols = self.getOrDefault(self.inputCols)
        method = self.getOrDefault(self.method)
        stats: dict[str, tuple[float, float]] = {}
        if method == "robust":
            from tripframe.operators.ranking import long_values, quantile_columns

            q = quantile_columns(long_values(df, cols), "value", {"q1": 0.25, "m": 0.5, "q3": 0.75}, ["column_name"]).collect()
            for r in q:
                iqr = r["q3"] - r["q1"]
                stats[r["column_name"]] = (r["m"], iqr if iqr != 0 else 1.0)
        else:
            aggs = []
            for c in cols:
                x = F.col(c).cast("double")
                aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
            row = df.agg(*aggs).first()
            for c in cols:
                if row[f"{c}__mean"] is None:
                    continue
                if method == "standard":
                    stats[c] = (row[f"{c}__mean"], row[f"{c}__sd"] or 0.0)
                elif method == "minmax":
                    stats[c] = (row[f"{c}__min"], (row[f"{c}__max"] - row[f"{c}__min"]) or 0.0)
                else:
                    raise ValueError(f"unknown method {method!r}")
        return ColumnScalerModel(method, json.dumps(stats))


class FillValuesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces nulls (and NaN) with learned fill values."""

    valuesJson = Param(Params._dummy(), "valuesJson", "fill value per column, JSON", TypeConverters.toString)

    def __init__(self, valuesJson: str = "{}"):
        super().__init__()
        self._setDefault(valuesJson="{}")
        self._set(valuesJson=valuesJson)

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, v in json.loads(self.getOrDefault(self.valuesJson)).items():
            col = F.col(c)
            missing = col.isNull() | (F.isnan(col) if isinstance(v, float) else F.lit(False))
            out[c] = F.when(missing, F.lit(v)).otherwise(col)
        return df.withColumns(out)


class MedianImputer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learn exact interpolated medians of numeric columns on the fitting rows."""

    inputCols = Param(Params._dummy(), "inputCols", "numeric columns", TypeConverters.toListString)

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCols=[])
        self._set(inputCols=inputCols or [])

    def _fit(self, df: DataFrame) -> FillValuesModel:
        from tripframe.operators.ranking import long_values, quantile_columns

        cols = self.getOrDefault(self.inputCols)
        rows = quantile_columns(long_values(df, cols), "value", {"m": 0.5}, ["column_name"]).collect()
        return FillValuesModel(json.dumps({r["column_name"]: float(r["m"]) for r in rows if r["m"] is not None}))


class ModeImputer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learn the commonest non-null label of category columns (the smallest label wins ties)."""

    inputCols = Param(Params._dummy(), "inputCols", "category columns", TypeConverters.toListString)

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCols=[])
        self._set(inputCols=inputCols or [])

    def _fit(self, df: DataFrame) -> FillValuesModel:
        cols = self.getOrDefault(self.inputCols)
        arr = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])
        counts = df.select(F.inline(arr)).where(F.col("v").isNotNull()).groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
        modes = counts.groupBy("c").agg(F.min_by("v", F.struct(-F.col("n"), F.col("v"))).alias("mode")).collect()
        return FillValuesModel(json.dumps({r["c"]: r["mode"] for r in modes}))


class Log1pColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """log1p of the listed columns in place (null where x <= -1)."""

    inputCols = Param(Params._dummy(), "inputCols", "columns to transform", TypeConverters.toListString)

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCols=[])
        self._set(inputCols=inputCols or [])

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.when(F.col(c) > -1, F.log1p(F.col(c))) for c in self.getOrDefault(self.inputCols)})


class KeepColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Keep the listed columns and every column starting with one of the prefixes; drop the rest."""

    columns = Param(Params._dummy(), "columns", "columns kept", TypeConverters.toListString)
    prefixes = Param(Params._dummy(), "prefixes", "prefixes of generated columns kept", TypeConverters.toListString)

    def __init__(self, columns: list[str] | None = None, prefixes: list[str] | None = None):
        super().__init__()
        self._setDefault(columns=[], prefixes=[])
        self._set(columns=columns or [], prefixes=prefixes or [])

    def _transform(self, df: DataFrame) -> DataFrame:
        prefixes = self.getOrDefault(self.prefixes)
        extra = [c for c in df.columns if any(c.startswith(p) for p in prefixes)]
        return df.select(*self.getOrDefault(self.columns), *extra)


def label_encoder(cols: list[str] | None = None, suffix: str = "_code"):
    """Alphabetical label codes from 0 learned on the fitting rows (MLlib's ``StringIndexer``);
    a label not seen in fitting, or a null, gets the extra code equal to the number of labels."""
    from pyspark.ml.feature import StringIndexer

    cols = cols or list(CATEGORY_FEATURES)
    return StringIndexer(
        inputCols=cols, outputCols=[f"{c}{suffix}" for c in cols], stringOrderType="alphabetAsc", handleInvalid="keep"
    )


class OrdinalEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Codes labels by a given order (position from 0). ``unknown`` decides other non-null labels:
    ``code`` gives -1, ``null`` gives null, ``error`` fails the job naming the label."""

    ordersJson = Param(Params._dummy(), "ordersJson", "label order per column, JSON", TypeConverters.toString)
    unknown = Param(Params._dummy(), "unknown", "code, null or error", TypeConverters.toString)
    suffix = Param(Params._dummy(), "suffix", "output column suffix", TypeConverters.toString)

    def __init__(self, orders: dict[str, list[str]] | None = None, unknown: str = "code", suffix: str = "_ord"):
        super().__init__()
        self._setDefault(ordersJson="{}", unknown="code", suffix="_ord")
        self._set(ordersJson=json.dumps(orders or {}), unknown=unknown, suffix=suffix)

    def _transform(self, df: DataFrame) -> DataFrame:
        from tripframe.functions.labels import ordinal_code

        mode = self.getOrDefault(self.unknown)
        out = {}
        for c, order in json.loads(self.getOrDefault(self.ordersJson)).items():
            code = ordinal_code(F.col(c), order, -1)
            if mode == "null":
                code = F.when(code >= 0, code)
            elif mode == "error":
                code = F.when(
                    code < 0, F.raise_error(F.concat(F.lit(f"unknown {c} label: "), F.col(c))).cast("int")
                ).otherwise(code)
            out[f"{c}{self.getOrDefault(self.suffix)}"] = code
        return df.withColumns(out)
