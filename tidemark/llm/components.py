"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for all linked nodes.

    `links` has columns ``a`` and ``b``.  Each round points every node's
    neighbours at the smallest of them, first the larger ones, then the
    smaller ones, until every link leads to its component.  Only minima are
    aggregated, so a node may have any number of neighbours.
    """
    edges = stored(_directed(links.select("a", "b")), "components")
    before = _digest(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = _directed(both.where("b > a").join(least, "a").select("b", F.col("least").alias("a")))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(least, "a")
        smaller = stored(_directed(joined.select("b", F.col("least").alias("a")).unionAll(
            least.select(F.col("a").alias("b"), F.col("least").alias("a")))), "components")
        after = _digest(smaller)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        edges, before = smaller, after


def _directed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node `a` to the smaller node `b`."""
    return links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
