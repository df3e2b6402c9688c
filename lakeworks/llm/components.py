"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.session import scratch_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (a, b) can reach (node, component).

    Nodes may be of any type that has an order. Edges with a null end and loops
    count for nothing. Edges are rewired towards smaller nodes, first those to
    larger neighbours and then those to smaller ones, until each component is a
    star around its smallest node. Minima are combined before they are
    shuffled, and the joins are plain ones whose busy nodes Spark can split.
    Every round is written to the shared scratch folder, so that a lost
    executor costs one round at most.
    """
    spark = edges.sparkSession
    folder = scratch_dir(spark, "components")

    def saved(frame: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        frame.write.parquet(f"{folder}/{name}")
        back = spark.read.parquet(f"{folder}/{name}")
        return back, tuple(back.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, state = saved(ordered, "0")
    turn = 0
    while state[0]:
        turn += 1
        # Larger neighbours of each node move to the smallest node next to it.
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large, _ = saved(large, f"{turn}-large")
        # Smaller neighbours of each node, and the node itself, move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), "m")
        joined = large.join(least, F.col("a") == F.col("n"))
        small = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select(F.col("n").alias("a"), F.col("m").alias("b")))
        current, after = saved(small.distinct(), str(turn))
        if after == state:
            break
        state = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
