"""Trip validation, keys and de-duplication on small hand-made files."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quarry.operators.trips import normalize_period, silver_trips, trip_outcomes

RAW_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, airport_fee double, src_file string, src_row bigint"
)

# A trip row made up for the test; each case changes one field of it.
BASE = dict(
    VendorID=1, tpep_pickup_datetime=datetime(2022, 1, 1, 0, 35, 40), tpep_dropoff_datetime=datetime(2022, 1, 1, 0, 53, 29),
    passenger_count=2.0, trip_distance=3.8, RatecodeID=1.0, store_and_fwd_flag="N", PULocationID=142, DOLocationID=236,
    payment_type=1, fare_amount=14.5, extra=0.5, mta_tax=0.5, tip_amount=3.0, tolls_amount=0.0,
    improvement_surcharge=0.3, total_amount=18.8, congestion_surcharge=2.5, airport_fee=0.0,
    src_file="trips_2022-01.parquet", src_row=0,
)
COLS = [c.split()[0] for c in RAW_SCHEMA.split(", ")]


def frame(spark, *changes):
    rows = []
    for i, ch in enumerate(changes):
        r = dict(BASE, src_row=i)
        r.update(ch)
        rows.append(tuple(r[c] for c in COLS))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def outcome_of(spark, change):
    return trip_outcomes(frame(spark, change)).first()["outcome"]


def test_base_row_key_and_derived_columns(spark):
    row = silver_trips(frame(spark, {})).first()
    assert row.trip_key == "582ee60e442a5f4b2147c6cf0307791c"
    assert abs(row.trip_duration_min - 1069 / 60) < 1e-12
    assert (row.pickup_hour, row.pickup_dow, row.passenger_count) == (0, 5, 2)


@pytest.mark.parametrize(
    "change,outcome",
    [
        ({"tpep_pickup_datetime": datetime(2021, 12, 31, 23, 59, 59)}, "period"),
        ({"tpep_pickup_datetime": datetime(2022, 1, 31, 23, 0), "tpep_dropoff_datetime": datetime(2022, 2, 1, 0, 10)}, "kept"),
        ({"trip_distance": -1.0}, "distance"),
        ({"trip_distance": None}, "distance"),
        ({"trip_distance": float("nan")}, "distance"),
        ({"fare_amount": -0.5}, "fare"),
        ({"fare_amount": float("nan")}, "fare"),
        ({"trip_distance": 0.0}, "kept"),
        ({"fare_amount": 0.0}, "kept"),
        ({"tip_amount": -2.0}, "kept"),
        ({"passenger_count": -1.0}, "passengers"),
        ({"tpep_dropoff_datetime": datetime(2022, 1, 1, 0, 35, 40)}, "time_order"),
        ({"tpep_dropoff_datetime": None}, "time_order"),
        ({"PULocationID": None}, "required"),
        ({"DOLocationID": None}, "required"),
        ({"VendorID": None}, "vendor"),
        ({"src_file": "trips_2022-02.parquet"}, "period"),
    ],
)
def test_rules(spark, change, outcome):
    assert outcome_of(spark, change) == outcome


@pytest.mark.parametrize("value,expected", [(None, 1), (float("nan"), 1), (0.0, 0), (2.7, 2)])
def test_passenger_imputation(spark, value, expected):
    assert silver_trips(frame(spark, {"passenger_count": value})).first().passenger_count == expected


def test_first_copy_survives(spark):
    out = trip_outcomes(frame(spark, {}, {"tip_amount": 9.0})).orderBy("src_row").collect()
    assert [r.outcome for r in out] == ["kept", "duplicate"]
    kept = silver_trips(frame(spark, {}, {"tip_amount": 9.0})).collect()
    assert len(kept) == 1 and kept[0].tip_amount == 3.0


def test_broken_copy_before_original(spark):
    out = trip_outcomes(frame(spark, {"trip_distance": -1.0}, {})).orderBy("src_row").collect()
    assert [r.outcome for r in out] == ["distance", "kept"]


def test_fractional_pickup_key_text(spark):
    import hashlib

    row = silver_trips(frame(spark, {"tpep_pickup_datetime": datetime(2022, 1, 1, 0, 35, 40, 500000)})).first()
    assert row.trip_key == hashlib.md5(b"1|2022-01-01 00:35:40.500000|142|236|14.5").hexdigest()


def test_period_normalization():
    assert normalize_period("2024-1") == "2024-01"
    assert normalize_period("2024-01") == "2024-01"
    with pytest.raises(ValueError):
        normalize_period("2024-13")
    with pytest.raises(ValueError):
        normalize_period("24-01")


def test_result_does_not_depend_on_partitioning(spark, tables_small):
    from quarry.sources.tables import trip_records

    raw = trip_records(spark, tables_small)
    a = silver_trips(raw).select("trip_key").collect()
    b = silver_trips(raw.repartition(7)).select("trip_key").collect()
    assert sorted(a) == sorted(b)


def test_availability_counts_each_trip_at_both_ends(spark):
    from quarry.plans.trip_reports import zone_hour_availability

    trips = spark.sql(
        "SELECT * FROM VALUES (1, 2, TIMESTAMP_NTZ'2024-01-01 23:50:00', TIMESTAMP_NTZ'2024-01-02 00:10:00'), "
        "(1, 1, TIMESTAMP_NTZ'2024-01-01 23:00:00', TIMESTAMP_NTZ'2024-01-01 23:05:00') "
        "AS t(pu_location_id, do_location_id, pickup_datetime, dropoff_datetime)"
    )
    assert {tuple(r) for r in zone_hour_availability(trips).collect()} == {(1, 23, 2, 1, -1), (2, 0, 0, 1, 1)}


def test_rows_of_unrepeated_trips_are_not_shuffled(spark):
    out = trip_outcomes(frame(spark, {}, {"tip_amount": 9.0}, {"fare_amount": 3.0}))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert [r.outcome for r in out.orderBy("src_row").collect()] == ["kept", "duplicate", "kept"]
