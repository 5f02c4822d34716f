"""Connected components of a large graph, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in `links` (a, b); the component is its smallest node.

    Each round first ties a node's larger neighbours to its smallest neighbour, then
    its smaller ones, which halves the depth of long chains. It ends when every node
    points straight at its component's smallest node. Each round's links are stored, so
    plans stay short; nodes with very many neighbours are aggregated before they
    are shuffled. Links with a null end, and of a node to itself, say nothing and are left out.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = stored(small.where("a > b").distinct())
        after = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
