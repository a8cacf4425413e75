"""Connected components of a link table, computed by Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; root is the component's smallest node.

    ``links`` has two long columns ``a`` and ``b``. Nodes are moved to the smallest
    neighbour of their neighbourhood, alternately over larger and smaller
    neighbours, until every component is a star around its smallest node; the
    number of rounds grows with the logarithm of the longest path. Links to nowhere
    (null) and from a node to itself are ignored; no links give an empty table.
    """
    ordered = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    edges, seen = stored(ordered.distinct()), None
    while True:
        # Larger neighbours of a node join the smallest node next to it.
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Smaller neighbours of a node, and the node itself, join the smallest of them.
        lowest = moved.groupBy("a").agg(F.min("b").alias("low"))
        aside = moved.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(aside.union(lowest).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct()
    )
