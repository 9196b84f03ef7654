"""Schemas of the curated tables (Gold facts and the run ledger)."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TRIP_FACT = StructType(
    [
        StructField("trip_key", StringType(), False),
        StructField("vendor_id", IntegerType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("pu_location_id", IntegerType()),
        StructField("do_location_id", IntegerType()),
        StructField("payment_type", IntegerType()),
        StructField("fare_amount", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("trip_duration_min", DoubleType()),
        StructField("pickup_hour", IntegerType()),
        StructField("pickup_dow", IntegerType()),
        StructField("load_ts", TimestampType()),
        StructField("period", StringType()),
    ]
)

SILVER_TRIP = StructType([field for field in TRIP_FACT.fields if field.name != "load_ts"])

PRICE_FACT = StructType(
    [
        StructField("event_key", StringType(), False),
        StructField("component_id", StringType()),
        StructField("component_name", StringType()),
        StructField("price", DoubleType()),
        StructField("currency", StringType()),
        StructField("quantity", IntegerType()),
        StructField("amount", DoubleType()),
        StructField("payment_method", StringType()),
        StructField("customer", StringType()),
        StructField("event_timestamp", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("load_ts", TimestampType()),
    ]
)

LEDGER = StructType(
    [
        StructField("run_id", LongType(), False),
        StructField("process", StringType(), False),
        StructField("kind", StringType(), False),
        StructField("run_ts", TimestampType(), False),
        StructField("status", StringType(), False),
        StructField("rows_read", LongType()),
        StructField("rows_loaded", LongType()),
        StructField("rows_rejected", LongType()),
        StructField("rows_duplicate", LongType()),
        StructField("rows_already_loaded", LongType()),
        StructField("detail", StringType()),
        StructField("run_key", StringType()),
    ]
)

# Landed events from the request landing, partitioned by arrival dt and hour (UTC).
BRONZE_LANDED = StructType(
    [
        StructField("event_id", StringType()),
        StructField("request_id", LongType()),
        StructField("pos", IntegerType()),
        StructField("received_at", TimestampType()),
        StructField("payload", StringType()),
        StructField("dt", StringType()),
        StructField("hour", StringType()),
    ]
)

REQUEST_QUARANTINE = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("body", StringType()),
        StructField("reason", StringType()),
        StructField("dt", StringType()),
        StructField("hour", StringType()),
    ]
)

EVENT_QUARANTINE = StructType(
    [
        StructField("event_id", StringType()),
        StructField("received_at", TimestampType()),
        StructField("payload", StringType()),
        StructField("reason", StringType()),
        StructField("dt", StringType()),
        StructField("hour", StringType()),
    ]
)

# What became of a quarantined event when it was judged anew; a null reason releases it.
EVENT_RULING = StructType(
    [
        StructField("event_id", StringType()),
        StructField("reason", StringType()),
        StructField("ruled_at", TimestampType()),
        StructField("dt", StringType()),
        StructField("hour", StringType()),
    ]
)
