"""Joins that keep common keys spread, against plain joins."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators import joins


@pytest.mark.parametrize("share", [1, 4, 10_000])
def test_join_groups_equals_a_plain_join(spark, monkeypatch, share):
    monkeypatch.setattr(joins, "COMMON_SHARE", share)
    keys = ["hot"] * 60 + ["warm"] * 20 + [f"k{i % 15}" for i in range(40)] + [None, None]
    rows = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    groups = rows.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last")).where("key <> 'k3'")
    got = joins.join_groups(rows, groups, "key")
    last = {key: i for i, key in enumerate(keys)}
    sizes = Counter(keys)
    assert sorted(got.select("id", "key", "n", "last").collect()) == [
        (i, key, sizes[key], last[key]) for i, key in enumerate(keys) if key not in (None, "k3")
    ]


def test_join_groups_of_nothing(spark):
    rows = spark.createDataFrame([(1, "a")], "id int, key string")
    groups = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    assert joins.join_groups(rows, groups, "key").collect() == []
