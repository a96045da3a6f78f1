"""Do the rows being scored look like the trips that the fare model was trained on?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe.functions.labels import DOMAINS
from tripframe.operators import validation as va
from tripframe.operators.models import STORED_NUMERIC
from tripframe.plans.common import feature_rows, training_trips
from tripframe.session import checkpoint, shuffle_partitions

SIDES = ["train", "serving"]


def _value_counts(rows: DataFrame, side: str) -> DataFrame:
    """Rows per column and value; a value is a number or a label, and both null where it is missing."""
    none = F.lit(None)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label"), none.cast("double").alias("x")) for c in DOMAINS]
    for c in STORED_NUMERIC:
        x = F.col(c).cast("double")
        entries.append(F.struct(F.lit(c).alias("column_name"), none.cast("string").alias("label"), F.when(~F.isnan(x), x).alias("x")))
    counts = rows.select(F.inline(F.array(*entries))).groupBy("column_name", "label", "x").agg(F.count(F.lit(1)).alias(side))
    return counts.select("*", F.lit(0).cast("long").alias(next(s for s in SIDES if s != side)))


def distribution_shift(train: DataFrame, serving: DataFrame) -> DataFrame:
    """Missing shares and the distance between two distributions, for every stored feature column.

    Numbers: the largest difference between the two sides' shares of values up to any x. Labels: half the sum of the
    differences of their shares. Cumulative counts run over ranges of values, each summed in its own task, and a
    small table of range totals joins them, so that no column is sorted in one place.
    """
    counts = _value_counts(train, "train").unionByName(_value_counts(serving, "serving"))
    counts = counts.groupBy("column_name", "label", "x").agg(*(F.sum(s).alias(s) for s in SIDES))
    parts = shuffle_partitions(train.sparkSession)
    ranged = checkpoint(counts.repartitionByRange(parts, "column_name", "x", "label").withColumn("part", F.spark_partition_id()))
    known = F.col("label").isNotNull() | F.col("x").isNotNull()
    sizes = ranged.groupBy("column_name").agg(
        *(F.sum(s).alias(f"{s}_rows") for s in SIDES), *(F.sum(F.when(known, F.col(s)).otherwise(0)).alias(f"{s}_known") for s in SIDES)
    )
    values = ranged.where(known)
    earlier = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = values.groupBy("column_name", "part").agg(*(F.sum(s).alias(f"{s}_part") for s in SIDES))
    offsets = offsets.select("column_name", "part", *(F.coalesce(F.sum(f"{s}_part").over(earlier), F.lit(0)).alias(f"{s}_before") for s in SIDES))
    within = Window.partitionBy("column_name", "part").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    running = values.select("*", *(F.sum(s).over(within).alias(f"{s}_upto") for s in SIDES)).join(offsets, ["column_name", "part"]).join(sizes, "column_name")

    def gap(train_count: F.Column, serving_count: F.Column) -> F.Column:
        return F.abs(F.try_divide(train_count, F.col("train_known")) - F.try_divide(serving_count, F.col("serving_known")))

    upto = gap(*(F.col(f"{s}_before") + F.col(f"{s}_upto") for s in SIDES))
    shifts = running.groupBy("column_name").agg(
        F.coalesce(F.max(F.when(F.col("x").isNotNull(), upto)), F.sum(F.when(F.col("label").isNotNull(), gap(F.col("train"), F.col("serving")))) / 2).alias("shift")
    )
    names = train.sparkSession.createDataFrame([(c,) for c in [*DOMAINS, *STORED_NUMERIC]], "column_name string")
    missing = (F.try_divide(F.col(f"{s}_rows") - F.col(f"{s}_known"), F.nullif(F.col(f"{s}_rows"), F.lit(0))).alias(f"{s}_missing") for s in SIDES)
    return names.join(sizes, "column_name", "left").join(shifts, "column_name", "left").select("column_name", *missing, "shift")


def serving_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift of every stored feature between the training trips and the valid pre-featurised rows."""
    valid = feature_rows(spark, tables_dir).where(F.size(va.feature_row_failures()) == 0)
    return distribution_shift(training_trips(spark, tables_dir), valid)
