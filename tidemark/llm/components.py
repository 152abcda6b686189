"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node around it.

    The large star moves the neighbours above the node, the small star those below
    it and the node itself.  The smallest neighbour is a plain aggregate; it is written
    and joined back, so Spark can split a node with very many links.
    """
    if large:
        around = links.union(links.select("b", "a")).toDF("u", "v")
        smallest = stored(around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "smallest")
        moved = around.filter("v > u").join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        below = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        smallest = stored(below.groupBy("u").agg(F.min("v").alias("m")), "smallest")
        moved = (below.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
                 .union(smallest.select("u", "m")))
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round is written to the shared folder; the rounds grow with the logarithm
    of the longest chain.  Self-links and repeated links do no harm.
    """
    links = stored(links.toDF("a", "b").filter("a != b").distinct(), "links")
    state = None
    while True:
        links = stored(_star(links, large=True), "links")
        links = stored(_star(links, large=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            # Only stars around smallest nodes are left.
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now
