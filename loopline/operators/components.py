"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopline.session import work_dir


def components(edges: DataFrame) -> DataFrame:
    """For every node of edges (a, b): node and component, its smallest reachable node.

    Nodes may be of any type that can be ordered.  Nodes whose only edges lead to
    themselves are left out.  In each pass every node joins its neighbour of lowest
    rank, or stays if it ranks lowest itself; edges then run between the merged
    nodes.  The first pass ranks nodes by themselves, which settles groups whose
    members all have an edge to the smallest.  Later ranks are random, so long chains
    shrink by a constant factor per pass.  No edge reaches the driver.
    """
    work_dir(edges.sparkSession)  # a local session without a checkpoint folder gets one
    edges = edges.where("a != b").select("a", "b").distinct().checkpoint()
    members = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct() \
        .withColumn("merged", F.col("node"))
    rank = F.col
    while not edges.isEmpty():
        into = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min_by("b", rank("b")).alias("lowest")) \
            .select("a", F.when(rank("lowest") < rank("a"), F.col("lowest")).otherwise(F.col("a")).alias("into")).checkpoint()
        members = members.join(into.withColumnRenamed("a", "merged"), "merged", "left") \
            .select("node", F.coalesce("into", "merged").alias("merged"))
        edges = edges.join(into.withColumnRenamed("into", "x"), "a") \
            .join(into.select(F.col("a").alias("b"), F.col("into").alias("y")), "b") \
            .where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().checkpoint()
        rank = F.xxhash64
    members = members.checkpoint()
    smallest = members.groupBy("merged").agg(F.min("node").alias("component"))
    return members.join(smallest, "merged").select("node", "component")
