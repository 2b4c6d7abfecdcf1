"""Connected groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b): the smallest node reachable.

    Each round takes the smallest label among the neighbours and then the label of that label, so labels
    travel twice as far in every round.
    """
    edges = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component")).checkpoint()
    while True:
        reached = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(reached, labels.node == reached.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        new = lower.join(jump, "component", "left").select(
            "node", "old", F.least("component", F.coalesce("beyond", "component")).alias("component")).checkpoint()
        labels = new.select("node", "component")
        if new.where("old != component").isEmpty():
            return labels
