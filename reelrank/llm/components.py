"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import new_work_dir


def components(edges: DataFrame) -> DataFrame:
    """Takes edges (a, b); returns (node, root) for every node but the roots, the smallest of each component.

    Each round ties every node's larger neighbours to its smallest one, then
    its smaller neighbours too, until only stars are left.  A round's edges
    go to the shared folder, which keeps plans short and survives lost
    executors.
    """
    spark, root = edges.sparkSession, new_work_dir(edges.sparkSession, "components")

    def stored(number: int, frame: DataFrame) -> tuple[DataFrame, tuple]:
        frame.write.parquet(f"{root}/{number}")
        kept = spark.read.schema("a long, b long").parquet(f"{root}/{number}")
        return kept, tuple(kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current, state = stored(0, edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    number = 0
    while state[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(smallest.select("a", F.col("low").alias("b"))))
        number += 1
        before = state
        current, state = stored(number, small.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        if state == before:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
