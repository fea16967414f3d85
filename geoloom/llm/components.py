"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.session import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is the smallest node reachable.

    Each round points every node at its smallest neighbour and keeps one edge
    between each two nodes pointed at.  What one round doesn't settle has longer
    chains, so later rounds follow the pointers to their ends in doubling steps.
    Only the remaining edges shuffle, and everything stays in Spark.
    """
    left = cut(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    member, first = None, True
    while not left.isEmpty():
        smallest = cut(left.union(left.select("b", "a")).groupBy("a").agg(F.min("b").alias("m"))
                       .select(F.col("a").alias("v"), F.least("a", "m").alias("m")))
        while not first:
            ahead = smallest.select(F.col("v").alias("_v"), F.col("m").alias("_m"))
            jumped = cut(smallest.join(ahead, F.col("m") == F.col("_v"))
                         .select("v", F.col("_m").alias("m"), (F.col("_m") < F.col("m")).alias("moved")))
            smallest = jumped.drop("moved")
            if jumped.where("moved").isEmpty():
                break
        first = False
        if member is None:
            member = smallest.select(F.col("v").alias("node"), F.col("m").alias("component"))
        else:
            member = (member.join(smallest, member.component == smallest.v, "left")
                      .select("node", F.coalesce("m", "component").alias("component")))
        member = cut(member)
        ends = (left.join(smallest.select(F.col("v").alias("a"), F.col("m").alias("ma")), "a")
                .join(smallest.select(F.col("v").alias("b"), F.col("m").alias("mb")), "b"))
        left = cut(ends.select(F.greatest("ma", "mb").alias("a"), F.least("ma", "mb").alias("b"))
                   .where("a <> b").distinct())
    return member if member is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
