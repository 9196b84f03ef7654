"""Bounded samples of documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, id_column: str, bound: int, group: Column | None = None) -> DataFrame:
    """The `bound` rows of each group with the smallest hashed ids.

    The ids are chosen first, without reading other columns; only they pass
    through the driver.
    """
    group = F.lit(0) if group is None else group
    ids = rows.select(F.col(id_column).alias("id"), group.alias("part"))
    chosen: list = []
    for part in [r.part for r in ids.select("part").distinct().collect()]:
        of_part = ids.where(F.col("part").eqNullSafe(F.lit(part)))
        chosen += [r.id for r in of_part.orderBy(F.xxhash64("id"), "id").limit(bound).collect()]
    return rows.where(F.col(id_column).isin(chosen))
