"""Connected components of links between rows, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Link every row to the smallest row of its component: columns ``row`` and ``root``.

    ``links`` has two long columns ``a`` and ``b``.  Rows that are the smallest
    of their component, or have no link, have no row in the result.

    Each pass first links the larger neighbours of a row to its smallest
    neighbour, then the smaller ones.  Both are a minimum per row and a join,
    so a hub with very many links is summed before the shuffle.  The number of
    passes grows with the logarithm of the longest chain.
    """
    edges = stored(_ordered(links), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _ordered(larger)
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(_ordered(smaller.unionByName(least.select("a", F.col("m").alias("b")))), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("row"), F.col("b").alias("root"))
        before = now


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger row to the smaller."""
    return links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
