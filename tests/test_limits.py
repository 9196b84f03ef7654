"""Unusual inputs that once stopped a load or gave a wrong value. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.payload import is_json_object_text
from quarry.functions.text import parse_time_text, python_float, utc_hour_text, utc_iso_text
from quarry.operators import requests as rq
from quarry.operators.events import event_outcomes, collapse_copies, landed_from_bronze, resolve_events
from quarry.operators.trips import RAW_TRIP_COLUMNS, trip_copies


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column(F.col("t"))).first()[0]


def test_long_texts_need_no_recursion(spark):
    rq.allow_repeated_keys(spark)
    body = '[{"name": "%s"}]' % ("long [text] \\\" " * 70_000)
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), body)], "request_id bigint, received_at timestamp, body string")
    assert [len(p) > 900_000 for p in rq.with_parsed_body(rows).first().payloads] == [True]
    assert one(spark, "1" * 100_000, python_float) == float("inf")
    assert one(spark, "1" * 100_000 + "x", python_float) is None


def test_line_breaks_around_values(spark):
    assert one(spark, '\n\t {"a": 1}', is_json_object_text) is True
    assert one(spark, "2024-01-01\n", parse_time_text) is None


def test_utc_texts_in_a_zone_with_daylight_saving(spark):
    rows = spark.createDataFrame([("2024-03-10T02:30:00Z",), ("2024-11-03T05:30:00.5Z",)], "t string")
    rows = rows.select(F.col("t").cast("timestamp").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [tuple(r) for r in rows.select(utc_hour_text("t"), utc_iso_text("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [("02", "2024-03-10T02:30:00+00:00"), ("05", "2024-11-03T05:30:00.500000+00:00")]


def test_last_of_repeated_keys_keeps_its_digits(spark):
    rq.allow_repeated_keys(spark)
    payloads = ['{"id":7.5,"id":8.50,"price":1}', '{"id":7.0,"price":1}', '{"id":7,"price":1}']
    bronze = spark.createDataFrame(
        [(str(i), "2024-01-01T00:00:00+00:00", p, "2024-01-01", "00") for i, p in enumerate(payloads)],
        "event_id string, received_at string, payload string, dt string, hour string",
    )
    got = event_outcomes(collapse_copies(resolve_events(landed_from_bronze(bronze))), ["received_at", "event_id"])
    assert {r.event_id: float(r.component_id) for r in got.collect()} == {"0": 8.5, "1": 7.0, "2": 7.0}
    assert {r.event_id: r.component_id for r in got.collect()}["1"] == "7.0"


@pytest.fixture()
def month(spark):
    def rows(*changes):
        base = {c: None for c in RAW_TRIP_COLUMNS} | {
            "VendorID": 1, "tpep_pickup_datetime": dt.datetime(2024, 1, 5, 10), "tpep_dropoff_datetime": dt.datetime(2024, 1, 5, 11),
            "passenger_count": 1.0, "trip_distance": 2.0, "PULocationID": 3, "DOLocationID": 4, "fare_amount": 9.5,
        }
        kinds = {"VendorID": "bigint", "PULocationID": "bigint", "DOLocationID": "bigint", "payment_type": "bigint", "store_and_fwd_flag": "string"}
        schema = ", ".join(f"{c} {kinds.get(c, 'timestamp_ntz' if 'datetime' in c else 'double')}" for c in RAW_TRIP_COLUMNS)
        data = [(*(base | change).values(), "trips_2024-01.parquet", i) for i, change in enumerate(changes)]
        return spark.createDataFrame(data, schema + ", src_file string, src_row bigint")

    return rows


def test_copies_that_differ_by_a_microsecond(month):
    later = {"tpep_dropoff_datetime": dt.datetime(2024, 1, 5, 11, 0, 0, 1)}
    assert [r.differing for r in trip_copies(month({}, later)).collect()] == [True]
    assert [r.differing for r in trip_copies(month({}, {})).collect()] == [False]
