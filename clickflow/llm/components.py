"""Connected components of an edge table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.workspace import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` -> ``(node, component)`` with each node that has an edge
    and the smallest node that it is connected to.

    Every node points at the smallest node known so far.  A round lets both
    ends of an edge learn the smaller of their two pointers, hands that to the
    nodes they pointed at, and then follows each pointer once more, so that
    chains halve.  Aggregates combine before they shuffle, and joins are plain
    equi-joins that adaptive execution can split, so a hub needs no task of its
    own.  Each round's pointers are written to the shared checkpoint folder.
    """
    edges = checkpointed(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        left = labels.select(F.col("node").alias("a"), F.col("component").alias("la"))
        right = labels.select(F.col("node").alias("b"), F.col("component").alias("lb"))
        open_edges = checkpointed(edges.join(left, "a").join(right, "b").where("la <> lb").select(F.least("la", "lb").alias("low"), F.greatest("la", "lb").alias("high")).distinct())
        if open_edges.isEmpty():
            return labels
        # Join the trees at their roots, then point every node at its new root.
        hooked = open_edges.groupBy(F.col("high").alias("component")).agg(F.min("low").alias("lower"))
        moved = labels.join(hooked, "component", "left").select("node", F.coalesce("lower", "component").alias("component"))
        up = moved.select(F.col("node").alias("component"), F.col("component").alias("upper"))
        labels = checkpointed(moved.join(up, "component", "left").select("node", F.coalesce("upper", "component").alias("component")))
