"""Row numbers over a whole table, without bringing the table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.lake import materialize


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """`rows` with the column `name`: the position, from 1, in the given total order.

    Rows are range-partitioned and sorted, each partition numbers its own,
    and the rows of all earlier partitions are added from a table that has
    one row per partition.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    ordered = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    local = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    staged = materialize(ordered.withColumns({"_part": part, "_local": local}))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    position = F.col("_offset") + F.col("_local") + 1
    return staged.join(F.broadcast(offsets), "_part").withColumn(name, position).drop("_part", "_local", "_offset")
