"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest vertex reachable from every linked vertex.

    ``links`` has columns ``a`` and ``b`` (BIGINT, either order). Each pass
    joins every vertex and its neighbours to the smallest of them, which keeps
    the components and shortens all paths, until only stars around each
    component's smallest vertex are left. The number of links never grows
    beyond two for each link of the pass before. Returns ``vertex`` and
    ``root``; vertices without links (or linked only to themselves) are absent.
    """
    stars = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = stars.select("a", "b").union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hops = both.join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored(
            hops.union(nearest.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "links")
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
        seen = state
