"""Fare model pipelines on MLlib: feature stage, encoders, imputation, assembly, regressor and the
inverse of the log target in one persistable ``Pipeline``.

The same fitted pipeline scores trips, quote requests and pre-featurised rows, so training and
serving share one feature code path. Only labels and statistics learned on training rows enter
a fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.operators.stages import (
    CATEGORY_FEATURES,
    FEATURE_SETS,
    DropFirstOneHot,
    Expm1Prediction,
    FeatureAssembler,
    TripFeatures,
)
from tripframe.operators.trees import fit_boosted_trees, fit_forest

LABEL = "label"
# The stored-column layout (20 columns) used by pre-featurised scoring rows.
STORED_NUMERIC = [
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "passenger_count",
    "hour", "day", "month", "weekday", "year", "jfk_dist", "ewr_dist", "lga_dist", "sol_dist", "nyc_dist",
    "distance", "bearing",
]


def regressor(kind: str, **params):
    """An MLlib regressor with the project's presets; parameters override them."""
    if kind == "linear":
        base = dict(regParam=0.0, elasticNetParam=0.0, standardization=False, solver="normal")
        return LinearRegression(featuresCol="features", labelCol=LABEL, **{**base, **params})
    if kind == "decision_tree":
        base = dict(maxDepth=12, minInstancesPerNode=5, maxBins=64, seed=42)
        return DecisionTreeRegressor(featuresCol="features", labelCol=LABEL, **{**base, **params})
    if kind == "random_forest":
        base = dict(numTrees=50, maxDepth=10, featureSubsetStrategy="all", bootstrap=True, subsamplingRate=1.0, maxBins=64, seed=42)
        return RandomForestRegressor(featuresCol="features", labelCol=LABEL, **{**base, **params})
    if kind == "gbt":
        base = dict(maxIter=100, maxDepth=3, stepSize=0.1, lossType="squared", maxBins=64, seed=42)
        return GBTRegressor(featuresCol="features", labelCol=LABEL, **{**base, **params})
    raise ValueError(f"unknown regressor {kind!r}")


def fare_pipeline(model, log_target: bool = True, feature_set: str = "airport") -> Pipeline:
    """Feature stage or stored columns, encoders of the set's labels, median imputation, assembly, model."""
    pred = "log_prediction" if log_target else "prediction"
    model = model.copy({model.predictionCol: pred})
    if feature_set in FEATURE_SETS:
        names = list(FEATURE_SETS[feature_set]())
        numeric = [c for c in names if c not in CATEGORY_FEATURES]
        labels = [c for c in CATEGORY_FEATURES if c in names]
        stages = [TripFeatures(featureSet=feature_set)]
    elif feature_set == "stored":
        numeric, labels = list(STORED_NUMERIC), CATEGORY_FEATURES
        stages = []
    else:
        raise ValueError(f"unknown feature set {feature_set!r}")
    if labels:
        stages.append(DropFirstOneHot(labels, dropInputs=False))
    stages += [
        Imputer(inputCols=numeric, outputCols=[f"{c}__num" for c in numeric], strategy="median", relativeError=0.001),
        FeatureAssembler([f"{c}__num" for c in numeric], labels, "features"),
        model,
    ]
    if log_target:
        stages.append(Expm1Prediction("log_prediction", "prediction"))
    return Pipeline(stages=stages)


def with_label(df: DataFrame, log_target: bool, fare_col: str = "fare_amount") -> DataFrame:
    y = F.col(fare_col).cast("double")
    return df.withColumn(LABEL, F.log1p(y) if log_target else y)


def numeric_as_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in cols if c in df.columns})


def fit_fare_model(train: DataFrame, model, log_target: bool = True, feature_set: str = "airport") -> PipelineModel:
    """Fit a fare pipeline on training rows (cached for the iterative learners, then released)."""
    data = with_label(train, log_target)
    if feature_set == "stored":
        data = numeric_as_double(data, STORED_NUMERIC)
    data = data.persist()
    try:
        return fare_pipeline(model, log_target, feature_set).fit(data)
    finally:
        data.unpersist()


def feature_names(model: PipelineModel) -> list[str]:
    """Names of the assembled vector's slots (numeric features, then one-hot columns)."""
    from tripframe.operators.stages import DropFirstOneHotModel

    numeric: list[str] = []
    onehot: list[str] = []
    for st in model.stages:
        if isinstance(st, FeatureAssembler):
            numeric = [c[: -len("__num")] if c.endswith("__num") else c for c in st.getOrDefault(st.numericCols)]
        if isinstance(st, DropFirstOneHotModel):
            onehot = st.output_columns()
    return [*numeric, *onehot]


def regressor_stage(model: PipelineModel):
    for st in model.stages:
        if hasattr(st, "featureImportances") or hasattr(st, "coefficients"):
            return st
    raise ValueError("pipeline has no regressor")


def prepare_features(train: DataFrame, log_target: bool, held: str | None = None, feature_set: str = "airport") -> tuple[PipelineModel, DataFrame, list[str]]:
    """The fitted stages before the regressor, the rows with ``features`` and ``label``, and the input behind each slot.

    Rows in ``held`` are transformed, but nothing is learned from them.
    """
    data = with_label(train, log_target)
    stages = fare_pipeline(regressor("linear"), log_target=False, feature_set=feature_set).getStages()[:-1]
    prepared = Pipeline(stages=stages).fit(data.where(~F.col(held)) if held else data)
    groups = [next((c for c in CATEGORY_FEATURES if name.startswith(f"{c}__")), name) for name in feature_names(prepared)]
    return prepared, prepared.transform(data), groups


def fare_model(prepared: PipelineModel, model, log_target: bool) -> PipelineModel:
    """One pipeline of feature stages and a fitted regressor, with predictions in dollars."""
    if not log_target:
        return PipelineModel(stages=[*prepared.stages, model.setPredictionCol("prediction")])
    return PipelineModel(stages=[*prepared.stages, model.setPredictionCol("log_prediction"), Expm1Prediction("log_prediction", "prediction")])


def fit_boosted_model(train: DataFrame, log_target: bool, held: str | None = None, **settings) -> PipelineModel:
    """A fare pipeline with boosted trees; ``settings`` are those of ``fit_boosted_trees``."""
    prepared, data, groups = prepare_features(train, log_target, held)
    return fare_model(prepared, fit_boosted_trees(data, groups, held=held, **settings), log_target)


def fit_forest_model(train: DataFrame, log_target: bool, feature_set: str = "airport", **settings) -> PipelineModel:
    """A fare pipeline with a forest; ``settings`` are those of ``fit_forest``."""
    if feature_set == "stored":
        train = numeric_as_double(train, STORED_NUMERIC)
    prepared, data, groups = prepare_features(train, log_target, feature_set=feature_set)
    return fare_model(prepared, fit_forest(data, len(groups), groups=groups, **settings), log_target)
