"""A bound on the texts that a task passes to Python at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Makes the session's Arrow batches end after BATCH_BYTES, or after one row that is longer.

    By default a batch has up to 10,000 rows or 64 MB, of which a task holds
    several copies in the JVM and in Python.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
