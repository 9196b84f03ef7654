"""Joins whose work stays spread over all tasks when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.lake import materialize

#: A key is common when it holds more than one in so many rows; fewer than that many keys can be.
COMMON_SHARE = 10_000
#: Rows of some keys and a place, of about 100 bytes each, that are sent to every task.
FEW_ROWS = 500_000


def sent_if_few(rows: DataFrame) -> DataFrame:
    """The stored `rows`; if they are few, a join sends them to every task and leaves its other side in place."""
    stored = materialize(rows)
    return F.broadcast(stored) if stored.limit(FEW_ROWS + 1).count() <= FEW_ROWS else stored


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str = "n") -> DataFrame:
    """Inner join of `rows` with `groups`, which has one row per key and counts the key's rows in `size`.

    Common keys, fewer than COMMON_SHARE whatever the number of rows, are
    broadcast, so their rows stay where they are; only the others are
    shuffled. Both inputs are read more than once and should be stored. Null
    keys match nothing.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_common = F.col(size) * COMMON_SHARE > F.lit(total)
    common = F.broadcast(groups.where(is_common))
    others = rows.join(common.select(key), key, "left_anti").join(groups.where(~is_common), key)
    return rows.join(common, key).unionByName(others)
