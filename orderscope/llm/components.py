"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Links (a, b) between integer nodes to (node, component), the component
    being its smallest node. Nodes without a link to another one are left out.

    Every round hangs each node's larger neighbours on its smallest one and
    then its smaller neighbours likewise, until only stars around the smallest
    nodes are left. The number of rounds grows with the logarithm of the
    longest chain. Neighbour lists are never gathered: each step is a minimum
    per node and a join, so a node with very many links is no hot spot.
    """
    tree = stored(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).filter("node != up").distinct(), "links"
    )
    before = None
    while True:
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("node", "up").cast("decimal(38,0)"))).first()
        if now == before:
            return tree.withColumnRenamed("up", "component")
        before = now
        both = tree.union(tree.select("up", "node"))
        lowest = both.groupBy(F.col("node").alias("at")).agg(F.min("up").alias("low"))
        large = (
            both.join(lowest, F.col("node") == F.col("at")).filter("up > node")
            .select(F.col("up").alias("node"), F.least("low", "at").alias("up")).distinct()
        )
        lowest = large.groupBy(F.col("node").alias("at")).agg(F.min("up").alias("low"))
        hung = large.join(lowest, F.col("node") == F.col("at"))
        small = hung.filter("up != low").select(F.col("up").alias("node"), F.col("low").alias("up")).union(lowest.select("at", "low"))
        tree = stored(small.distinct(), "links")
