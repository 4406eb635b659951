"""Triangle counting on the undirected simple graph of routes.

Self-loops are dropped, direction is ignored and parallel flights merge into
one undirected edge. Each edge is then oriented from the endpoint of lower
(degree, id) to the higher one. Every triangle {a < b < c} in that order is
found exactly once, as the path a -> b -> c closed by the edge a -> c.

Orienting by degree bounds the out-degree of every vertex by sqrt(2m), so the
path join emits O(m^1.5) rows even when a hub touches most airports; the hub
ends up last in the order and its edges only arrive, never fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def undirected_edges(edges: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Distinct unordered pairs ``(a, b)`` with ``a < b`` and no self-loops."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(*group_cols,
                    F.least("src", "dst").alias("a"),
                    F.greatest("src", "dst").alias("b"))
            .distinct())


def _oriented(und: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
    g = list(group_cols)
    deg = (und.select(*g, F.explode(F.array("a", "b")).alias("v"))
           .groupBy(*g, "v").agg(F.count(F.lit(1)).alias("d")))
    da = deg.select(*g, F.col("v").alias("a"), F.col("d").alias("da"))
    db = deg.select(*g, F.col("v").alias("b"), F.col("d").alias("db"))
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    return (und.join(da, g + ["a"]).join(db, g + ["b"])
            .select(*g,
                    F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("lo"),
                    F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("hi")))


def triangles(edges: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per triangle: group columns and its corners ``x, y, z``."""
    g = list(group_cols)
    o = _oriented(undirected_edges(edges, group_cols), group_cols)
    first = o.select(*g, F.col("lo").alias("x"), F.col("hi").alias("y"))
    second = o.select(*g, F.col("lo").alias("y"), F.col("hi").alias("z"))
    closing = o.select(*g, F.col("lo").alias("x"), F.col("hi").alias("z"))
    paths = first.join(second, g + ["y"])
    return paths.join(closing, g + ["x", "z"], "left_semi").select(*g, "x", "y", "z")


def triangle_counts(edges: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """``(group cols, id, value)``: triangles through each vertex that has one."""
    g = list(group_cols)
    return (triangles(edges, group_cols)
            .select(*g, F.explode(F.array("x", "y", "z")).alias("id"))
            .groupBy(*g, "id").agg(F.count(F.lit(1)).alias("value")))


def triangle_total(edges: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Number of distinct triangles (per group)."""
    return triangles(edges, group_cols).groupBy(*group_cols).agg(F.count(F.lit(1)).alias("triangles"))
