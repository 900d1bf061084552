"""Distributed union-find: connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.tables import drop_staged, stage


def _signature(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node of its component.

    Alternates two star operations until nothing changes: each node hands its larger
    neighbours to its smallest one, then keeps only its link to the smallest and passes
    the others on.  The rounds grow with the logarithm of the longest chain.  Nodes are
    grouped by partial minima only, so a node with very many links is no special case.
    Returns ``node, root`` for the nodes that have links, roots included.
    """
    links = stage(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    known = _signature(links)
    while known[0]:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        up = both.join(lowest, "node").filter("root > node").select(
            F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct()
        up = stage(up, "links")
        lowest = up.groupBy("node").agg(F.min("root").alias("low"))
        down = up.join(lowest, "node").filter("root <> low").select(
            F.col("root").alias("node"), F.col("low").alias("root"))
        old, links = links, stage(down.unionByName(lowest.withColumnRenamed("low", "root")).distinct(), "links")
        drop_staged(old, up)
        before, known = known, _signature(links)
        if known == before:
            break
    return links.unionByName(links.select(F.col("root").alias("node"), "root").distinct())
