"""Connected components of a graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonflow.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node of ``edges`` (longs ``a``, ``b``).

    Each round merges every node into the first of itself and its neighbours, and keeps the distinct
    edges between what is left, until none is. The first round takes the smallest node, which settles
    stars at once; later rounds take a scrambled order, in which chains shrink by a constant share.
    Nodes and edges stay distributed; merging pre-aggregates, so a node with many edges is no hot key.
    """
    left = edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).where("a != b").distinct()
    left = stored(left, "edges")
    names = None
    turn = 0
    while not left.isEmpty():
        order = F.struct(F.lit(0) if turn == 0 else F.xxhash64("b", F.lit(turn)), "b")
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        both = both.unionByName(left.select(F.explode(F.array("a", "b")).alias("a")).withColumn("b", F.col("a")))
        merged = stored(both.groupBy("a").agg(F.min(order)["b"].alias("into")), "merged")
        ends = merged.select(F.col("a").alias("b"), F.col("into").alias("into_b"))
        left = stored(left.join(merged, "a").join(ends, "b").where("into != into_b").select(F.col("into").alias("a"), F.col("into_b").alias("b")).distinct(), "edges")
        step = merged.select(F.col("a").alias("name"), "into")
        if names is None:
            names = step.select(F.col("name").alias("node"), F.col("into").alias("name"))
        else:
            names = names.join(step, "name", "left").select("node", F.coalesce("into", "name").alias("name"))
        turn += 1
    if names is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    names = stored(names, "names")
    return names.join(names.groupBy("name").agg(F.min("node").alias("component")), "name").select("node", "component")
