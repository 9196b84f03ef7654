"""The run ledger: one appended row per run with its status and counters.

The ledger is an append-only Parquet table. A run is identified by its
process name (e.g. 'batch_taxi_2024-01'); a process with a SUCCESS row is
complete and later runs of it are skipped unless forced. A micro-batch
carries a `run_key` (query id and batch id), so a replayed batch does not
log twice.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.schemas import LEDGER
from quarry.sources.lake import path_exists

SUCCESS, ERROR = "SUCCESS", "ERROR"
BATCH, STREAMING = "batch", "streaming"


@dataclass
class RunCounters:
    rows_read: int = 0
    rows_rejected: int = 0
    rows_duplicate: int = 0
    rows_already_loaded: int = 0
    rows_loaded: int = 0

    def balanced(self) -> bool:
        return self.rows_read == (
            self.rows_rejected + self.rows_duplicate + self.rows_already_loaded + self.rows_loaded
        )


@dataclass
class RunRecord:
    process: str
    kind: str
    status: str
    counters: RunCounters = field(default_factory=RunCounters)
    detail: str = ""
    run_ts: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    run_key: str | None = None


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(path)


def is_completed(spark: SparkSession, path: str, process: str) -> bool:
    """Whether the exact process name has a SUCCESS row (ERROR rows never count)."""
    done = read_ledger(spark, path).filter((F.col("process") == process) & (F.col("status") == SUCCESS))
    return not done.isEmpty()


def has_run_key(spark: SparkSession, path: str, run_key: str) -> bool:
    done = read_ledger(spark, path).filter((F.col("run_key") == run_key) & (F.col("status") == SUCCESS))
    return not done.isEmpty()


def append_run(spark: SparkSession, path: str, record: RunRecord) -> None:
    """Append one run row. The row is built on the driver: it is one row."""
    c = record.counters
    row = (
        time.time_ns() // 1000,
        record.process,
        record.kind,
        record.run_ts,
        record.status,
        c.rows_read,
        c.rows_loaded,
        c.rows_rejected,
        c.rows_duplicate,
        c.rows_already_loaded,
        record.detail,
        record.run_key,
    )
    spark.createDataFrame([row], LEDGER).coalesce(1).write.mode("append").parquet(path)


def stamp(ts: datetime) -> str:
    return ts.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S")


def ledger_columns_from_run_log() -> list:
    """Columns of an existing ledger table (run_log layout) as this ledger stores them."""
    return [
        F.col("run_id").cast("bigint").alias("run_id"),
        "process",
        "kind",
        "run_ts",
        "status",
        F.col("rows_read").cast("bigint").alias("rows_read"),
        F.col("rows_loaded").cast("bigint").alias("rows_loaded"),
        F.col("rows_rejected").cast("bigint").alias("rows_rejected"),
        F.col("rows_duplicate").cast("bigint").alias("rows_duplicate"),
        F.lit(None).cast("bigint").alias("rows_already_loaded"),
        "detail",
        F.lit(None).cast("string").alias("run_key"),
    ]


def create_tables(spark: SparkSession, lake) -> None:
    """Create the trip fact, price fact and ledger tables where absent (empty, with their schemas)."""
    from quarry.sources.price_facts import GOLD_PRICE_SCHEMA
    from quarry.schemas import TRIP_FACT

    for path, schema, parts in (
        (lake.gold_trips, TRIP_FACT, ["period"]),
        (lake.gold_prices, GOLD_PRICE_SCHEMA, ["event_date"]),
        (lake.ledger, LEDGER, []),
    ):
        if not path_exists(spark, path):
            spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*parts).parquet(path)
