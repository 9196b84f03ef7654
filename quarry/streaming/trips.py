"""Zone and hour trip counts kept up to date while trip records stream in.

Each row is validated by the monthly-load rules; a trip key counted in an
earlier micro-batch of the same period is a duplicate. Both the seen keys
and the counts are Structured Streaming state in the checkpoint
(`dropDuplicates` and a streaming aggregate), so a restart neither loses
nor double-counts trips, and results do not depend on batch boundaries.

Monthly files arrive in the order of their months. The start of a trip's
month is its event time, so once a later month's trips have come, Spark drops
the seen keys of the months before, and rows of a file that is delivered again.

A month's keys need not fit in memory: the state lies in RocksDB, on the local
disks of the executors, and is saved in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.trips import conform_trips, with_trip_checks

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB; the session's settings are the same afterwards."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def zone_hour_count_stream(raw_stream: DataFrame) -> DataFrame:
    """Streaming counts per (pickup zone, pickup hour) of distinct valid trips."""
    valid = with_trip_checks(raw_stream).filter(F.col("reason").isNull())
    month = F.to_timestamp(F.concat("period", F.lit("-01")), "yyyy-MM-dd").alias("month")
    trips = conform_trips(valid).select(month, "trip_key", "pu_location_id", "pickup_hour")
    distinct = trips.withWatermark("month", "1 day").dropDuplicates(["month", "trip_key"])
    return distinct.groupBy("pu_location_id", "pickup_hour").agg(F.count(F.lit(1)).alias("trips"))


def start_zone_hour_counts(
    spark: SparkSession, inbox: str, schema, table_path: str, checkpoint: str, *, files_per_batch: int = 1
) -> StreamingQuery:
    """Stream trip files from `inbox` and keep the counts table at `table_path` current."""
    raw = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(inbox)
    )

    def publish(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(table_path)

    writer = (
        zone_hour_count_stream(raw)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with state_on_disk(spark):
        return writer.start()
