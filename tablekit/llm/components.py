"""Connected components of links between items, as a distributed job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has columns ``a`` and ``b`` of one ordered type, in any
    direction and repeated at will. Returns ``(node, component)`` for every
    node of a link. Each round gives a node the smallest label among its
    neighbours and then that label's own label, so long chains shrink by
    halves; rounds end when no label changes. Nothing is collected.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = cut_lineage(both.where("a != b").distinct())
    labels = cut_lineage(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).select("node", F.least("node", "label").alias("label")))
    while True:
        near = edges.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = lower.select(F.col("node").alias("label"), F.col("label").alias("next"))
        after = cut_lineage(lower.join(jump, "label").select("node", "old", F.least("label", "next").alias("label")))
        if after.where("label != old").isEmpty():
            return after.select("node", F.col("label").alias("component"))
        labels = after.select("node", "label")
