"""Reports over the run ledger: history, data-quality totals and process status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import numbered
from quarry.sources.tables import run_log

SUCCESS, ERROR = "SUCCESS", "ERROR"


def run_history(ledger: DataFrame) -> DataFrame:
    """Every run, newest first (ties to the lower run_id), without the detail text."""
    order = [F.desc("run_ts"), F.asc("run_id")]
    return numbered(ledger, order, "rank").select(
        F.col("rank").cast("int").alias("rank"),
        "run_id", "process", "kind", "run_ts", "status",
        "rows_read", "rows_loaded", "rows_rejected", "rows_duplicate",
    )


def quality_totals(ledger: DataFrame) -> DataFrame:
    """Rows loaded, rejected and duplicate over every run, failed runs included (64-bit sums)."""
    return ledger.agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == ERROR).alias("failed_runs"),
        F.coalesce(F.sum(F.col("rows_loaded").cast("bigint")), F.lit(0)).alias("rows_loaded"),
        F.coalesce(F.sum(F.col("rows_rejected").cast("bigint")), F.lit(0)).alias("rows_rejected"),
        F.coalesce(F.sum(F.col("rows_duplicate").cast("bigint")), F.lit(0)).alias("rows_duplicate"),
    )


def process_status(ledger: DataFrame) -> DataFrame:
    """Per process: completed (any SUCCESS), runs, failures and the latest run's status."""
    last = F.max(F.struct("run_ts", "run_id", "status"))
    return ledger.groupBy("process").agg(
        F.max(F.col("status") == SUCCESS).alias("completed"),
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == ERROR).alias("failures"),
        last["status"].alias("last_status"),
        last["run_ts"].alias("last_run_ts"),
    )


def run_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_history(run_log(spark, tables_dir))


def quality_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_totals(run_log(spark, tables_dir))


def process_status_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return process_status(run_log(spark, tables_dir))
