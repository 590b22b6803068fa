"""Connected components of links between ids, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.tables import stored


def _are_stars(edges: DataFrame) -> bool:
    """Whether every larger id hangs on one id, which hangs on none."""
    if not edges.groupBy("b").count().where("count > 1").isEmpty():
        return False
    return edges.join(edges.select(F.col("b").alias("a")), "a", "left_semi").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, as ``(id, component)``.

    ``links`` has columns ``a`` and ``b``; order, repeats and links to oneself
    don't matter. Each round hangs every id's larger neighbours, then its
    smaller ones, on its smallest neighbour, until all links form stars.
    Rounds pass links only, never lists of neighbours, so a hub with many
    links is spread over tasks.
    """
    edges = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = stored(edges.distinct(), "links")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct()
        joined = large.join(large.groupBy("b").agg(F.min("a").alias("m")), "b")
        hung = joined.select(F.col("m").alias("a"), F.when(F.col("a") == F.col("m"), F.col("b")).otherwise(F.col("a")).alias("b"))
        edges = stored(hung.unionByName(joined.select(F.col("m").alias("a"), "b")).distinct(), "links")
    tops = edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    return edges.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(tops)
