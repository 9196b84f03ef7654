"""Readers of the input tables.

Each table is one Parquet dataset named after the table inside a folder
given by the caller. Readers select nothing: Catalyst prunes columns and
pushes filters into the scan from whatever the caller's plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
API_REQUESTS = "api_requests"
BRONZE_EVENTS = "bronze_events"
PRICE_FACTS = "price_facts"
RUN_LOG = "run_log"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRIP_RECORDS)


def api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, API_REQUESTS)


def bronze_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BRONZE_EVENTS)


def price_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRICE_FACTS)


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RUN_LOG)
