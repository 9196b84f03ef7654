"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Links the larger neighbours of each node to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    others = down.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def components(edges: DataFrame, folder: str) -> DataFrame:
    """(id, component) of every node of edges(a, b): the smallest node that it is connected with.

    Each round turns the graph into flatter stars until nothing changes, in a
    number of rounds that grows with the logarithm of the longest path. Rounds
    are written to `folder`, so none depends on those before.
    """
    spark = edges.sparkSession

    def written(edges: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        edges.write.parquet(f"{folder}/{name}")
        edges = spark.read.parquet(f"{folder}/{name}")
        return edges, tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    now, state = written(edges.where("a <> b").select("a", "b").distinct(), "edges")
    turn, before = 0, None
    while state != before:
        before, turn = state, turn + 1
        now, state = written(_small_star(_large_star(now)), f"round-{turn}")
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
