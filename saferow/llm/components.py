"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saferow.llm.columns import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is the smallest node that can be reached.

    In each round a node takes the smallest label among its neighbours and then
    the label of that label, so distances about halve. Rounds end when no label
    changes. Labels stay in tables; only the number of changes reaches the driver.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = saved(both.where("a <> b").distinct())
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via")
        )
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        moved = saved(nearer.join(jump, "via", "left").select("node", "old", F.least("via", F.coalesce("next", "via")).alias("component")))
        changed = moved.where("component < old").limit(1).count()
        labels = moved.select("node", "component")
        if not changed:
            return labels
