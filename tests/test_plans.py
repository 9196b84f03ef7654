"""Physical plans: no Python per row, pruned scans, partial aggregation before shuffles."""

import pytest

from quarry.plans import price_reports, trip_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        trip_reports.busiest_routes_answer,
        trip_reports.zone_hour_heatmap_from_tables,
        trip_reports.route_fare_quantiles_from_tables,
        trip_reports.trip_row_outcomes_from_tables,
        price_reports.latest_price_by_product_from_tables,
        price_reports.price_changes_from_tables,
    ],
)
def test_no_python_in_plans(spark, tables_small, query):
    text = plan_text(query(spark, tables_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_route_report_reads_only_needed_columns(spark, tables_small):
    df = trip_reports.busiest_routes_answer(spark, tables_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    for unused in ("RatecodeID", "store_and_fwd_flag", "tolls_amount", "airport_fee", "congestion_surcharge"):
        assert unused not in text


def test_route_report_aggregates_partially_and_limits_before_the_final_sort(spark, tables_small):
    df = trip_reports.busiest_routes_answer(spark, tables_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_avg" in text or "partial_count" in text
    assert "TakeOrderedAndProject" in text
    assert "WindowGroupLimit" in text


def test_latest_price_uses_an_aggregate_not_a_window(spark, tables_small):
    df = price_reports.latest_price_by_product_from_tables(spark, tables_small)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Window " not in text
