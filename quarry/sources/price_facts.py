"""The price fact table: a Parquet table that is only appended to.

A key can have several rows, numbered by `revision`; readers take the highest.
A load adds a row for a key the table does not hold, and a further revision
where its event arrived earlier than the one held. So the table ends up the
same in whatever order events are read, and however they are divided into
loads. Rows of an older loader, which have no `run_id`, never give way.

The table is partitioned by the UTC date of the event time. A key fixes its
time text and so its date, so a load reads only the dates it touches.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.functions.text import utc_date_text
from quarry.schemas import PRICE_FACT
from quarry.sources.lake import Lake, append_to_partitions, materialize, only_partitions_of, path_exists

# Which run added a row and the event it came from; null in rows that were there before this loader.
ORIGIN = (
    StructType().add("run_id", "string").add("request_id", "long").add("pos", "integer").add("event_id", "string")
    .add("revision", "integer")
)
GOLD_PRICE_SCHEMA = StructType([*PRICE_FACT.fields, *ORIGIN.fields, StructField("event_date", StringType())])
FACT_COLUMNS = [f.name for f in PRICE_FACT.fields]
KEYS = ["event_date", "event_key"]
#: Revised keys, of about 100 bytes each, that are sent to every task rather than shuffled with the whole table.
FEW_KEYS = 200_000


def event_date(ts_col: str = "event_timestamp") -> Column:
    return utc_date_text(ts_col)


def newly_loaded() -> Column:
    """Whether a row brought a key that the table did not hold."""
    return F.coalesce("revision", F.lit(0)) == 0


def stored_rows(spark: SparkSession, lake: Lake) -> DataFrame:
    """All rows with all their revisions; columns that older files lack are null."""
    if not path_exists(spark, lake.gold_prices):
        return spark.createDataFrame([], GOLD_PRICE_SCHEMA)
    return spark.read.schema(GOLD_PRICE_SCHEMA).parquet(lake.gold_prices)


def last_revisions(rows: DataFrame) -> DataFrame:
    """One row per key. Files without revised rows are skipped when looking for them."""
    revised = rows.where("revision > 0").groupBy(*KEYS).agg(F.max("revision").alias("_last"))
    n = revised.limit(FEW_KEYS + 1).count()
    if not n:
        return rows
    if n <= FEW_KEYS:
        revised = F.broadcast(revised)
    newest = F.coalesce("revision", F.lit(0)) == F.coalesce("_last", F.lit(0))
    return rows.join(revised, KEYS, "left").where(newest).select(*rows.columns)


def read_price_facts(spark: SparkSession, lake: Lake) -> DataFrame:
    """The price fact table, one row per key."""
    return last_revisions(stored_rows(spark, lake))


def append_new_prices(
    spark: SparkSession, clean: DataFrame, lake: Lake, load_ts: datetime, run_id: str, replace_later: bool = True
) -> DataFrame:
    """Append cleaned rows, one per key, that the table lacks or holds from a later arrival.

    Returns all that the run has changed, including what an earlier try of it
    wrote: the rows it added with `sign` 1, and those they replaced with -1.
    """
    stamped = clean.withColumns({"event_date": event_date(), "load_ts": F.lit(load_ts).cast("timestamp"), "run_id": F.lit(run_id)})
    missing = {f.name: F.lit(None).cast(f.dataType) for f in ORIGIN.fields if f.name not in stamped.columns}
    fresh = materialize(stamped.withColumns(missing))
    held = last_revisions(only_partitions_of(stored_rows(spark, lake), fresh, KEYS))
    arrival = F.struct("received_at", "request_id", "pos", "event_id")
    known = held.select(
        *KEYS, F.struct(arrival.alias("arrival"), "run_id", F.coalesce("revision", F.lit(0)).alias("revision")).alias("_held")
    )
    wanted = F.col("_held").isNull()
    if replace_later:
        wanted |= F.col("_held.run_id").isNotNull() & (arrival < F.col("_held.arrival"))
    new = fresh.join(known, KEYS, "left").where(wanted).withColumn("revision", F.coalesce(F.col("_held.revision") + 1, F.lit(0)))
    append_to_partitions(materialize(new.select(*GOLD_PRICE_SCHEMA.names)), lake.gold_prices, ["event_date"])

    stored = only_partitions_of(stored_rows(spark, lake), fresh, KEYS)
    added = stored.where(F.col("run_id") == run_id)
    before = added.where("revision > 0").select(*KEYS, (F.col("revision") - 1).alias("_before"))
    gone = stored.join(before, KEYS).where(F.coalesce("revision", F.lit(0)) == F.col("_before")).drop("_before")
    return added.withColumn("sign", F.lit(1)).unionByName(gone.withColumn("sign", F.lit(-1)))
