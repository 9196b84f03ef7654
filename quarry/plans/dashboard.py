"""Building all datasets of the dashboard and publishing them together.

A refresh writes its datasets into a folder of its own and, as the last step,
the list of them. Readers take the newest refresh that has its list. So no
reader sees two refreshes mixed, and one that fails leaves the last in place.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import ledger_reports, price_reports, trip_reports
from quarry.sources.lake import Lake, folder_names, materialize, new_work_dir, path_exists
from quarry.sources.tables import run_log

#: The datasets and the column that tells the rows of each apart; None where there is one row.
DATASET_KEYS = {
    "zone_hour_heatmap": "pu_location_id",
    "trips_by_hour": "pickup_hour",
    "top_pickup_zones": "rank",
    "top_routes": "rank",
    "price_series": "event_key",
    "price_event_count": None,
    "latest_price_by_product": "label",
    "revenue_by_product": "label",
    "units_by_product": "label",
    "payment_distribution": "payment_method",
    "run_history": "run_id",
    "quality_totals": None,
}


def dashboard_datasets(trips: DataFrame, facts: DataFrame, ledger: DataFrame) -> dict[str, DataFrame]:
    """Every dataset by name, all from the state that the three tables have now."""
    trips, facts, ledger = materialize(trips), materialize(facts), materialize(ledger)
    return {
        "zone_hour_heatmap": trip_reports.zone_hour_heatmap(trips),
        "trips_by_hour": trip_reports.trips_by_hour(trips),
        "top_pickup_zones": trip_reports.top_pickup_zones(trips),
        "top_routes": trip_reports.top_routes(trip_reports.route_fares(trips)),
        "price_series": price_reports.price_series(facts),
        "price_event_count": price_reports.price_event_count(facts),
        "latest_price_by_product": price_reports.latest_price_by_product(facts),
        "revenue_by_product": price_reports.revenue_by_product(facts),
        "units_by_product": price_reports.units_by_product(facts),
        "payment_distribution": price_reports.payment_distribution(facts),
        "run_history": ledger_reports.run_history(ledger),
        "quality_totals": ledger_reports.quality_totals(ledger),
    }


def refresh_dashboard(spark: SparkSession, lake: Lake, trips: DataFrame, facts: DataFrame, ledger: DataFrame) -> None:
    """Build all datasets and publish them; earlier refreshes stay for readers that are still at them."""
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    folder = f"{lake.dashboard}/{started}-{uuid.uuid4().hex[:8]}"
    datasets = dashboard_datasets(trips, facts, ledger)
    for name, rows in datasets.items():
        rows.write.parquet(f"{folder}/{name}")
    spark.createDataFrame([(name,) for name in datasets], "dataset string").write.parquet(f"{folder}/published")


def read_dashboard(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """The datasets of the newest refresh that was published whole; none if there is no such refresh."""
    for refresh in sorted(folder_names(spark, lake.dashboard), reverse=True):
        folder = f"{lake.dashboard}/{refresh}"
        if path_exists(spark, f"{folder}/published/_SUCCESS"):
            return {name: spark.read.parquet(f"{folder}/{name}") for name in DATASET_KEYS}
    return {}


def dataset_numbers(datasets: dict[str, DataFrame]) -> DataFrame:
    """One row per number: report, row_key (text of the row's key, or ''), measure and value."""

    def numbers(name: str, rows: DataFrame) -> DataFrame:
        key = DATASET_KEYS[name]
        measures = [c for c, kind in rows.dtypes if kind in ("int", "bigint", "double") and c != key]
        cells = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures]
        row_key = F.col(key).cast("string") if key else F.lit("")
        return rows.select(F.lit(name).alias("report"), row_key.alias("row_key"), F.inline(F.array(*cells)))

    return reduce(DataFrame.unionByName, (numbers(name, rows) for name, rows in datasets.items()))


def dashboard_refresh_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the dashboard from the loaded trips, the loaded prices and the ledger; returns all published numbers."""
    lake = Lake(new_work_dir(spark, "dashboard-refresh"))
    trips, facts = trip_reports.trip_facts(spark, tables_dir), price_reports.price_fact_table(spark, tables_dir)
    refresh_dashboard(spark, lake, trips, facts, run_log(spark, tables_dir))
    return dataset_numbers(read_dashboard(spark, lake))
