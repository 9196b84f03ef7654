"""Laws of the price loads: order, division into batches and stops change nothing. All events are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F
from quarry.sources.lake import Lake, new_work_dir
from quarry.sources.price_facts import FACT_COLUMNS, read_price_facts
from quarry.streaming import prices

VALUES = [c for c in FACT_COLUMNS if c != "load_ts"]
COUNTERS = ["rows_read", "rows_rejected", "rows_duplicate", "rows_already_loaded", "rows_loaded"]


def event(n, name, second, price=1, **more):
    """A landed event; events of one id, time and price share a key."""
    payload = {"id": "A", "price": price, "timestamp": "2024-01-05T00:00:00Z", "component_name": name, **more}
    return (f"e{n}", f"2024-01-06T00:00:{second:02d}+00:00", json.dumps(payload), "2024-01-06", "00")


FIRST, SECOND, THIRD = event(1, "First", 1, monto=3), event(2, "Second", 2, monto=9), event(3, "Third", 3, monto=27)
OTHER, BAD = event(4, "Second", 4, 2, monto=5), event(5, "x", 5, -1)


def table_rows(spark, lake):
    return sorted(map(str, read_price_facts(spark, lake).select(*VALUES).collect()))


class Stopped(Exception):
    """Stands for a machine that fails."""


def test_streamed_requests_keep_keys_of_landed_events(spark):
    lake = Lake(new_work_dir(spark, "test-stream-keys"))
    body = '{"id": 7.0, "price": 1.50, "timestamp": "2024-01-05T00:00:00Z"}'
    later = spark.createDataFrame([(2, body), (3, f"[[{body}]]")], "request_id bigint, body string")
    first = spark.createDataFrame([(1, f"[{body}]")], "request_id bigint, body string")
    for k, part in enumerate((later, first)):
        arrival = F.timestamp_seconds(F.lit(1_704_500_000) + F.col("request_id"))
        part.select("request_id", arrival.alias("received_at"), "body").write.parquet(lake.path("inbox", str(k)))
        prices.start_price_stream(spark, lake.path("inbox"), lake).awaitTermination()
    assert [(r.component_id, r.received_at.timestamp()) for r in read_price_facts(spark, lake).collect()] == [("7.0", 1_704_500_001)]
