"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected to, for every node in ``links`` (a, b).

    Each round points every node at its smallest neighbour and replaces the
    neighbours by it, first for larger neighbours and then for smaller ones,
    until the links form stars.  A round is written to ``folder``, a new
    shared folder, so lost executors cost one round at most and the graph
    never leaves the cluster.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    before, step = None, 0
    while True:
        # Larger neighbours of a node move to its smallest neighbour, or to itself if it is smaller.
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("to")).unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        moved = both.join(least, "node").where("to > node").select(F.col("to").alias("high"), F.least("least", "node").alias("low")).distinct()
        # The smaller neighbours of a node, and the node itself, move to the smallest of them.
        least = moved.groupBy("high").agg(F.min("low").alias("least"))
        moved = moved.join(least, "high")
        moved = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(moved.select("high", F.col("least").alias("low")))
        moved.where("high > low").distinct().write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        # A star graph has one link per node; links that no longer change are stars.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if before == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before, step = state, step + 1
