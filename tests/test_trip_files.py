"""Monthly trip files that differ in their columns, and months published anew. All trips are made up for the tests."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from quarry.operators.trips import RAW_TRIP_COLUMNS, TRIP_ID_COLUMNS, TRIP_TIME_COLUMNS, standard_trip_columns

FILE = "trips_2024-02.parquet"


def kind(name):
    if name in TRIP_TIME_COLUMNS:
        return "timestamp_ntz"
    return "bigint" if name in TRIP_ID_COLUMNS else "string" if name == "store_and_fwd_flag" else "double"


SCHEMA = ", ".join(f"{c} {kind(c)}" for c in RAW_TRIP_COLUMNS) + ", src_file string, src_row bigint"


def trip(row, minute, fare=10.0, tip=1.0, month=2, file=FILE):
    """A valid trip; trips of one minute and fare share a key."""
    start = datetime(2024, month, 3, 8, minute)
    return (1, start, start.replace(hour=9), 1.0, 2.5, 1.0, "N", 161, 7, 1, fare, 0.0, 0.5, tip, 0.0, 1.0, fare + tip, 2.5, 0.0, file, row)


def test_an_id_that_is_no_whole_number_is_missing(spark):
    rows = spark.createDataFrame([trip(0, 1)], SCHEMA).withColumn("PULocationID", F.explode(F.array(*map(F.lit, (7.0, 7.5, float("nan"))))))
    assert [r.PULocationID for r in standard_trip_columns(rows).collect()] == [7, None, None]
