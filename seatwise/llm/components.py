"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.staging import looked_up, staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); the component is its smallest node.

    Each round gives a node the smallest label among its neighbours and itself, then replaces that label by the
    label's own label, so the number of rounds grows with the logarithm of the longest path in usual graphs.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "component-links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "component-labels")
    while True:
        near = looked_up(both, labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("seen"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "seen").alias("step"))
        jump = labels.select(F.col("node").alias("step"), F.col("component").alias("beyond"))
        after = staged(looked_up(lower, jump, "step").select("node", "before", F.least("step", "beyond").alias("component")), "component-labels")
        labels = after.select("node", "component")
        if after.where("component <> before").isEmpty():
            return labels
