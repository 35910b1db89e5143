"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.frames import kept


def connected(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each end of an edge (a, b) can reach.

    Every node takes the smallest label around it, then the label of its
    label, until nothing changes; the second step halves long chains each
    time. Sums over a node's edges start before the shuffle, so one node may
    have most of them.
    """
    both = kept(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct())
    labels = kept(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                  .select("node", F.least("node", "near").alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                 F.least("component", "near").alias("component"))
        heads = lower.select(F.col("node").alias("component"), F.col("component").alias("head"))
        lower = kept(lower.join(heads, "component", "left").select(
            "node", "old", F.least("component", F.coalesce("head", "component")).alias("component")))
        labels = lower.select("node", "component")
        if lower.where("component != old").isEmpty():
            return labels
