"""Where intermediate and curated tables are written.

Jobs write into folders they are given. Intermediate results that several
branches of a plan reuse are computed once, into the shared checkpoint folder
the cluster names in `spark.checkpoint.dir`. This cuts the lineage: a lost
executor recomputes nothing upstream.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of one partition that a task writes to one file.
ROWS_IN_FILE = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (spark.checkpoint.dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/quarry/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, into the shared checkpoint folder, and go on from there.

    Spark deletes the files when the result is no longer used, provided that
    spark.cleaner.referenceTracking.cleanCheckpoints is on.
    """
    return df.checkpoint()


def _located(spark: SparkSession, path: str):
    """A path's Hadoop-compatible file system, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if it does not exist."""
    fs, hpath = _located(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hpath)] if fs.exists(hpath) else []


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    fs, hpath = _located(spark, path)
    fs.delete(hpath, True)


def append_to_partitions(rows: DataFrame, path: str, columns: list[str]) -> None:
    """Append rows to a table partitioned by `columns`, in one file for each partition, or more for a large one.

    Without gathering them first, each task would write a file to nearly every
    partition, and later readers would open them all. `rows` are read twice.
    """
    spark = rows.sparkSession
    files = rows.groupBy(*columns).agg(F.ceil(F.count(F.lit(1)) / ROWS_IN_FILE).alias("_files"))
    same = reduce(and_, (F.col(f"rows.{c}").eqNullSafe(F.col(f"files.{c}")) for c in columns))
    dealt = rows.alias("rows").join(F.broadcast(files.alias("files")), same).select(
        "rows.*", F.pmod(F.monotonically_increasing_id(), F.col("_files")).alias("_file")
    )
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    gathered = dealt.repartition(tasks, *columns, "_file").drop("_file")
    gathered.write.mode("append").partitionBy(*columns).parquet(path)


class Lake:
    """Folder layout of one lake: raw (Bronze), quarantine, Silver, Gold and the ledger."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # trips
    @property
    def bronze_trips(self) -> str:
        return self.path("bronze", "trips")

    def bronze_trip_file(self, file_name: str, edition: int = 1) -> str:
        """A monthly file as first published, or a later edition beside it."""
        return self.path("bronze", "trips", file_name if edition == 1 else f"{file_name}.{edition}")

    @property
    def trip_quarantine(self) -> str:
        return self.path("quarantine", "trips")

    @property
    def silver_trips(self) -> str:
        return self.path("silver", "trips")

    @property
    def gold_trips(self) -> str:
        return self.path("gold", "taxi_trips")

    # events
    @property
    def bronze_events(self) -> str:
        return self.path("bronze", "events")

    @property
    def request_quarantine(self) -> str:
        return self.path("quarantine", "requests")

    @property
    def event_quarantine(self) -> str:
        return self.path("quarantine", "events")

    @property
    def event_rulings(self) -> str:
        return self.path("quarantine", "event_rulings")

    @property
    def event_files(self) -> str:
        return self.path("bronze", "event_files")

    @property
    def line_quarantine(self) -> str:
        return self.path("quarantine", "event_lines")

    @property
    def file_accounts(self) -> str:
        return self.path("ledger", "event_files")

    @property
    def silver_prices(self) -> str:
        return self.path("silver", "prices")

    @property
    def gold_prices(self) -> str:
        return self.path("gold", "component_prices")

    @property
    def label_prices(self) -> str:
        return self.path("gold", "label_prices")

    @property
    def dashboard(self) -> str:
        return self.path("gold", "dashboard")

    # runs
    @property
    def ledger(self) -> str:
        return self.path("ledger", "runs")

    def checkpoint(self, name: str) -> str:
        return self.path("_checkpoints", name)


def only_partitions_of(existing: DataFrame, batch: DataFrame, columns: list[str]) -> DataFrame:
    """Restrict a partitioned table to the partitions between a batch's lowest and highest value.

    Used before insert-if-absent anti-joins: dynamic partition pruning does
    not prune the right side of a left-anti join. Only the two values of the
    first partition column pass through the driver, whatever the batch holds.
    """
    first = columns[0]
    low, high = batch.agg(F.min(first), F.max(first)).first()
    return existing.limit(0) if low is None else existing.filter(F.col(first).between(low, high))
