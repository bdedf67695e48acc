"""Connected components of a link table, with nothing but joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.packing import checkpointed


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links(a, b)``: ``node, component``.

    Every pass takes the smallest label among a node, its neighbours and its label's own label,
    so the passes needed grow with the logarithm of a chain's length. Nodes without a link are
    not returned.
    """
    both = checkpointed(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    )
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    labels = checkpointed(labels.select("node", F.least("node", "low").alias("component"), F.lit(True).alias("moved")))
    while not labels.filter("moved").isEmpty():
        seen = labels.select(F.col("node").alias("b"), F.col("component").alias("low"))
        near = both.join(seen, "b").groupBy(F.col("a").alias("node")).agg(F.min("low").alias("low"))
        hop = labels.select(F.col("node").alias("component"), F.col("component").alias("hop"))
        best = F.least("component", "low", "hop")
        labels = checkpointed(
            labels.drop("moved")
            .join(near, "node")
            .join(hop, "component")
            .select("node", best.alias("component"), (best < F.col("component")).alias("moved"))
        )
    return labels.select("node", "component")
