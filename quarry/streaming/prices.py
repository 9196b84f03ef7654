"""Streaming price loads: requests -> Bronze -> cleaned prices -> Gold, and running price state.

`start_price_stream` lands each micro-batch of raw requests and loads its
events like the catch-up job does (quarantine, Silver partition, insert-if-
absent Gold append, in which an earlier arrival takes the place of a later
one, one ledger row `streaming_api_<stamp>` per non-empty
micro-batch). The first event per key is chosen by (arrival, request_id,
pos); late events (event time long before arrival) are accepted like any
other. A micro-batch that fails logs an ERROR row and is retried from the
checkpoint; a replay finds its requests landed and its keys in Gold.

`start_price_state_stream` reads landed Bronze files as a stream, loads
them like the catch-up job, and keeps a small table per label up to date
from what each batch changed in the fact table: the latest price (by event
time, ties to the larger key; a late event never replaces a later one) and
the running sales amount. A row that gives way to an earlier arrival is
taken out of both again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import utc_iso_text
from quarry.operators.events import landed_from_bronze
from quarry.operators.ranking import numbered
from quarry.plans.event_jobs import BRONZE_EVENT_SCHEMA, BatchLoad
from quarry.plans.price_reports import label
from quarry.sources.lake import Lake, delete_folder, folder_names, materialize, path_exists
from quarry.sources.price_facts import read_price_facts
from quarry.streaming.requests import REQUEST_SCHEMA, land_requests

STREAM_ORDER = ("received_at", "request_id", "pos")


def events_to_load(landed: DataFrame) -> DataFrame:
    """The events of a batch's requests as the load takes them."""
    return landed.select(
        "event_id",
        "request_id",
        "pos",
        "received_at",
        utc_iso_text("received_at").alias("received_text"),
        "payload",
        "dt",
        "hour",
        F.lit(1).cast("bigint").alias("copies"),
    )


def start_price_stream(
    spark: SparkSession, inbox: str, lake: Lake, *, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    checkpoint = lake.checkpoint("price-stream")
    load = BatchLoad(lake, "streaming_api", checkpoint, order_cols=STREAM_ORDER)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        load(events_to_load(land_requests(batch, lake)), batch_id)

    reader = spark.readStream.schema(REQUEST_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(inbox).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


class LabelPrices:
    """Latest price and total sales of each product label, kept up to date from changes of the fact table.

    Each load writes a new version next to the last one, made from that one
    and the load's changes. A load that is tried again starts from the same
    version, and a stop leaves the last complete version in place. Versions
    that this object wrote are deleted when two newer ones exist.
    """

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark, self.lake, self.written = spark, lake, []

    def _path(self, version: int) -> str:
        return f"{self.lake.label_prices}/version={version}"

    def _last(self, below: int | None = None) -> int | None:
        found = [
            int(name.split("=")[1]) for name in folder_names(self.spark, self.lake.label_prices) if name.startswith("version=")
        ]
        complete = (v for v in sorted(found, reverse=True) if below is None or v < below)
        return next((v for v in complete if path_exists(self.spark, f"{self._path(v)}/_SUCCESS")), None)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self._path(self._last()))

    def _write(self, rows: DataFrame, version: int) -> None:
        rows.write.mode("overwrite").parquet(self._path(version))
        if version not in self.written:
            self.written.append(version)
        while len(self.written) > 3:
            delete_folder(self.spark, self._path(self.written.pop(0)))

    def start(self) -> None:
        """The first version, from the facts that are already there."""
        self._write(label_prices(read_price_facts(self.spark, self.lake)), 0)

    def update(self, changes: DataFrame, batch_id: int) -> None:
        """Add the rows of a load and take away those that they replaced.

        Where a label's latest row was replaced, its new latest one is looked
        up in the fact table.
        """
        version = batch_id + 1
        before = self.spark.read.parquet(self._path(self._last(below=version)))
        added = label_prices(changes.where("sign = 1"))
        gone = label_prices(changes.where("sign = -1"))
        taken_back = gone.withColumns({"last": F.when(F.lit(False), F.col("last")), **{c: -F.col(c) for c in TOTALS}})
        merged = merge_labels(before.unionByName(added).unionByName(taken_back))
        replaced = changes.where("sign = -1").select("event_key").distinct()
        stale = materialize(
            before.join(replaced, F.col("last.event_key") == F.col("event_key"), "left_semi").select("label")
        )
        if not stale.isEmpty():
            facts = read_price_facts(self.spark, self.lake).withColumn("label", label())
            right = label_prices(facts.join(stale, "label", "left_semi"))
            merged = merged.join(stale, "label", "left_anti").unionByName(right)
        self._write(merged.where("events > 0"), version)


TOTALS = ["events", "amount", "amount_rows"]


def label_prices(rows: DataFrame) -> DataFrame:
    """Per label its last event (by event time, then key) and its totals."""
    last = F.struct("event_timestamp", "event_key", "price", "currency")
    return rows.groupBy(label().alias("label")).agg(
        F.max(last).alias("last"), F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"), F.count("amount").alias("amount_rows"),
    )


def merge_labels(parts: DataFrame) -> DataFrame:
    return parts.groupBy("label").agg(F.max("last").alias("last"), *(F.sum(c).alias(c) for c in TOTALS))


def start_price_state_stream(
    spark: SparkSession, lake: Lake, *, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    checkpoint = lake.checkpoint("price-state-stream")
    load = BatchLoad(lake, "streaming_batch", checkpoint, on_appended=LabelPrices(spark, lake).update)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            load(landed_from_bronze(batch), batch_id)

    reader = spark.readStream.schema(BRONZE_EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(lake.bronze_events).writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_prices(spark: SparkSession, lake: Lake) -> DataFrame:
    return LabelPrices(spark, lake).read().select("label", "last.price", "last.currency", "last.event_timestamp")


def revenue_ranking(spark: SparkSession, lake: Lake) -> DataFrame:
    """Running sales per label, ranked; empty when no fact row has an amount."""
    totals = LabelPrices(spark, lake).read()
    some = totals.agg(F.sum("amount_rows") > 0).scalar()
    ranked = numbered(totals.filter(some), [F.desc("amount"), F.asc("label")], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "label", "amount")
