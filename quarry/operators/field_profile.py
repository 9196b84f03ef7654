"""Which field names senders use in event payloads, and which of them the loader reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.payload import JSON_OPTIONS, AcceptedNames, Field, kind
from quarry.functions.text import col_of
from quarry.operators.events import landed_from_bronze, resolve_events


def payload_entries(payload: Column | str) -> Column:
    """Name and VARIANT value of each top-level field; a repeated name is there once, with its last value."""
    entries = F.map_entries(F.from_json(col_of(payload), "map<string, variant>", JSON_OPTIONS))
    names = F.transform(entries, lambda entry: entry["key"])
    n = F.size(names)
    last = F.filter(entries, lambda entry, i: F.array_position(F.reverse(names), entry["key"]) == n - i)
    return F.when(F.size(F.array_distinct(names)) == n, entries).otherwise(last)


def payload_field_profile(bronze: DataFrame, names: AcceptedNames = AcceptedNames()) -> DataFrame:
    """One row per field name at the top level of landed events.

    Tells whether the loader reads the name (`known`), how many events have
    it, in how many its value is neither null nor empty (`filled`) and would
    do as a price (`numeric`), how many of the events are rejected for want of
    an id or a price (`missing_field`), and when they first and last arrived.
    A frequent unknown name among rejected events is one to accept.
    """
    judged = resolve_events(landed_from_bronze(bronze), names).select("event_id", "received_at", "payload", "reason")
    events = judged.where("reason IS NULL OR reason <> 'corrupt'").dropDuplicates(["event_id"])
    used = events.select("received_at", "reason", F.explode(payload_entries("payload")).alias("entry")).select(
        "received_at", "reason", F.col("entry.key").alias("field_name"), F.col("entry.value").alias("value")
    )
    field = Field(F.col("field_name"), F.col("value"), F.col("kind"))
    judged_values = used.withColumn("kind", kind(F.col("value"))).select(
        "field_name", "received_at", "reason", field.present().alias("filled"), field.number().isNotNull().alias("numeric")
    )
    return judged_values.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("filled").alias("filled"),
        F.count_if(F.col("filled") & F.col("numeric")).alias("numeric"),
        F.count_if(F.col("reason") == "missing_field").alias("missing_field"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    ).select("field_name", F.col("field_name").isin(names.fields()).alias("known"), "events", "filled", "numeric",
             "missing_field", "first_received_at", "last_received_at")
