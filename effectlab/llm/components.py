"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.llm.storage import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or else the smaller) neighbours of every node on its least neighbour."""
    both = links.union(links.select("b", "a")) if larger else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    hung = both.join(least, "a")
    if larger:
        return hung.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return hung.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
        least.select("a", F.col("m").alias("b"))).filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach.

    ``links`` has two columns of one type, in either direction; null ends and self-links are left out. Returns
    ``node, root`` for every node with a link to another one. Alternates the large-star and small-star
    steps, which need a number of rounds that grows with the logarithm of the longest chain; only
    minima are gathered per node, never its neighbours.
    """
    a, b = links.columns[:2]
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b")
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(now) == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = tuple(now)
        links = stored(_star(_star(links, larger=True), larger=False), "links")
