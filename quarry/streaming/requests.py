"""Continuous request landing: raw request files in, Bronze events and rejected requests out.

Requests arrive as files of (request_id, received_at, body) rows. Each
micro-batch removes exact repeats, drops requests already landed (the same
request_id in the same arrival folder: a repeated request has the same
arrival time, so the check reads only the batch's dt/hour partitions),
then appends the events to Bronze and the rejected requests to the
quarantine, both partitioned by arrival date and hour. A replayed batch
finds its requests landed and writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from quarry.functions.text import utc_date_text, utc_hour_text
from quarry.operators import requests as rq
from quarry.schemas import BRONZE_LANDED, REQUEST_QUARANTINE
from quarry.sources.lake import Lake, append_to_partitions, materialize, only_partitions_of, path_exists

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("body", StringType()),
    ]
)


def _not_landed_yet(spark: SparkSession, requests: DataFrame, lake: Lake) -> DataFrame:
    keyed = requests.withColumn("dt", utc_date_text("received_at")).withColumn("hour", utc_hour_text("received_at"))
    seen = []
    if path_exists(spark, lake.bronze_events):
        bronze = spark.read.schema(BRONZE_LANDED).parquet(lake.bronze_events)
        seen.append(only_partitions_of(bronze, keyed, ["dt", "hour"]).select("dt", "hour", "request_id"))
    if path_exists(spark, lake.request_quarantine):
        rejects = spark.read.schema(REQUEST_QUARANTINE).parquet(lake.request_quarantine)
        seen.append(only_partitions_of(rejects, keyed, ["dt", "hour"]).select("dt", "hour", "request_id"))
    for s in seen:
        keyed = keyed.join(s.distinct(), ["dt", "hour", "request_id"], "left_anti")
    return keyed.drop("dt", "hour")


def land_requests(batch: DataFrame, lake: Lake) -> DataFrame:
    """Land one batch of raw requests; returns the events of all of them, also of those landed before."""
    spark = batch.sparkSession
    rq.allow_repeated_keys(spark)
    parsed = materialize(rq.with_parsed_body(rq.distinct_requests(batch)))
    fresh = materialize(_not_landed_yet(spark, parsed, lake))
    append_to_partitions(rq.landed_events(fresh), lake.bronze_events, ["dt", "hour"])
    append_to_partitions(rq.request_rejects(fresh), lake.request_quarantine, ["dt", "hour"])
    return rq.landed_events(parsed)


def start_request_landing(
    spark: SparkSession, inbox: str, lake: Lake, *, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Stream the request files of `inbox` into Bronze; returns the running query."""
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            land_requests(batch, lake)

    writer = reader.parquet(inbox).writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", lake.checkpoint("request-landing")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
