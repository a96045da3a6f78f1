"""Hourly demand, kept up to date as quote requests arrive.

A request counts in the hour it was sent, however late it arrives, and once, however often it is delivered.
Spark's streaming de-duplication lets each request id through once; each micro-batch then writes its counts to a
folder of its own, which a repeated batch overwrites, so a restart at any point changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.sources.trips import QUOTE_REQUEST_SCHEMA
from tripframe.streaming.quotes import read_or_empty

COUNTS = "hour_start timestamp_ntz, channel string, requests bigint, batch bigint"


def update_demand(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count the requests in ``source`` that have arrived since the last call; returns all counts so far.

    ``folder`` keeps the checkpoint and the counts. Requests without a send time have a null ``hour_start``.
    """
    reader = spark.readStream.schema(QUOTE_REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrived = reader.parquet(source).dropDuplicates(["request_id"])
    # date_trunc would pass through the session's time zone.
    hour = F.expr("sent_at - make_dt_interval(0, 0, minute(sent_at), extract(SECOND FROM sent_at))")
    hours = arrived.select(hour.alias("hour_start"), "channel")

    def write(batch: DataFrame, number: int) -> None:
        counts = batch.groupBy("hour_start", "channel").agg(F.count(F.lit(1)).alias("requests"))
        counts.write.mode("overwrite").parquet(f"{folder}/counts/batch={number}")

    query = hours.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    written = read_or_empty(spark, f"{folder}/counts", COUNTS)
    return written.groupBy("hour_start", "channel").agg(F.sum("requests").alias("requests"))
