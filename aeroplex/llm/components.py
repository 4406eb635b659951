"""Connected components of a table of links, by stars that shrink towards the least member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroplex.llm.tables import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Each node with the least of itself and its neighbours."""
    return links.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("least"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component``, the least id reachable, for every id in the links' columns a and b.

    Each step turns a node's neighbours to its least one, first the larger
    neighbours, then the smaller, until only stars are left. Steps are written to
    shared storage; a node with very many links is summed up before it is joined.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        small = large.join(_nearest(large), "a")
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", F.col("least").alias("b")))
        links = stored(small.where("a <> b").distinct())
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", F.col("id").alias("component")))
