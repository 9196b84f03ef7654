"""The dashboard's datasets are published together or not at all. All rows are made up for the tests."""

from unittest.mock import patch

import pytest

from quarry.plans import dashboard, ledger_reports
from quarry.sources.lake import Lake, new_work_dir
from tests.test_report_values import at, fact_table

TRIPS = [(5, 7, 8, 10.0, 2.0)] * 20 + [(7, 5, 9, 4.0, 1.0)]
RUNS = [
    (1, "batch_taxi_2024-01", "batch", at(1), "SUCCESS", 9, 5, 3, 1),
    (2, "batch_taxi_2024-02", "batch", at(2), "ERROR", 4, 0, 0, 0),
]


def refresh(spark, lake, trips):
    dashboard.refresh_dashboard(
        spark, lake,
        spark.createDataFrame(trips, "pu_location_id int, do_location_id int, pickup_hour int, fare_amount double, trip_distance double"),
        fact_table(spark),
        spark.createDataFrame(
            RUNS, "run_id bigint, process string, kind string, run_ts timestamp, status string, rows_read int, rows_loaded int, "
            "rows_rejected int, rows_duplicate int",
        ),
    )


def published(spark, lake):
    rows = dashboard.dataset_numbers(dashboard.read_dashboard(spark, lake)).collect()
    found = {(r.report, r.row_key, r.measure): r.value for r in rows}
    assert len(found) == len(rows)
    return found


def test_all_datasets_change_together(spark):
    lake = Lake(new_work_dir(spark, "test-dashboard"))
    assert dashboard.read_dashboard(spark, lake) == {}
    refresh(spark, lake, TRIPS)
    first = published(spark, lake)
    assert {report for report, _, _ in first} == set(dashboard.DATASET_KEYS)
    wanted = {
        ("trips_by_hour", "8", "trips"): 20, ("top_routes", "1", "avg_fare"): 10, ("zone_hour_heatmap", "7", "h09"): 1,
        ("price_event_count", "", "events"): 5, ("latest_price_by_product", "Lamp", "price"): None,
        ("units_by_product", "C", "units"): 4, ("run_history", "2", "rank"): 1, ("quality_totals", "", "failed_runs"): 1,
    }
    assert {cell: first[cell] for cell in wanted} == wanted

    # the last dataset cannot be computed, so the others are written but not published
    broken = spark.sql("SELECT raise_error('stopped') AS runs")
    with patch.object(ledger_reports, "quality_totals", return_value=broken), pytest.raises(Exception, match="stopped"):
        refresh(spark, lake, TRIPS[:1])
    assert published(spark, lake) == first

    refresh(spark, lake, TRIPS[:1])
    second = published(spark, lake)
    assert second["trips_by_hour", "8", "trips"] == 1 and ("trips_by_hour", "9", "trips") not in second
