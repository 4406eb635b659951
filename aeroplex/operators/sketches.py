"""Approximate answers in bounded memory.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose
  registers merge map-side, so a repeated row can never change the estimate.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries, merged
  across partitions), accurate to ``1/accuracy`` in rank.
* Route flight counts use a count-min sketch held as a DataFrame of
  ``depth x width`` counters. Its size is fixed by the error parameters, not
  by the data, so it is broadcast to the route table: a route's estimate is
  the least of its ``depth`` counters and never falls below the true count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroplex.functions.text import INTEGER_TEXT
from aeroplex.operators.graph import endpoint_counts
from aeroplex.operators.triangles import triangle_total


def approx_distinct_routes(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    return edges.agg(F.approx_count_distinct(F.struct("src", "dst"), rsd).cast("double").alias("routes"))


def approx_vertex_count(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    codes = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return codes.agg(F.approx_count_distinct("id", rsd).cast("double").alias("vertices"))


def approx_distance_quantiles(edges: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per origin: exact row count and approximate median and 90th percentile distance."""
    d = F.col("Distance")
    rows = edges.where(d.rlike(INTEGER_TEXT)).select("src", d.try_cast("bigint").alias("distance"))
    q = F.percentile_approx("distance", [0.5, 0.9], accuracy)
    return (rows.groupBy("src").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(F.col("src").alias("origin"), "n",
                    F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")))


def heavy_hitter_airports(edges: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Airports holding at least ``threshold`` of all flight endpoints, with their share.

    Per-airport endpoint counts combine map-side into one counter per airport
    and task, which is already bounded memory; the shares are exact and so
    well within any error bound.
    """
    counts = endpoint_counts(edges).select("id", "degree")
    total = counts.agg(F.sum("degree")).first()[0] or 0  # one number: twice the flights
    if total == 0:
        return counts.select("id", F.lit(0.0).alias("share")).where(F.lit(False))
    return (counts.select("id", (F.col("degree") / F.lit(float(total))).alias("share"))
            .where(F.col("share") >= threshold))


def count_min_sketch(edges: DataFrame, eps: float = 0.001, delta: float = 0.01,
                     seed: int = 7) -> tuple[DataFrame, int, int]:
    """Counters ``(row, bucket, count)`` of a count-min sketch over routes."""
    width = int(math.ceil(math.e / eps))
    depth = int(math.ceil(math.log(1.0 / delta)))
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("row"),
                 F.pmod(F.xxhash64(F.lit(seed + i), "src", "dst"), F.lit(width)).alias("bucket"))
        for i in range(depth)])).alias("c")
    sketch = (edges.select(cells).groupBy("c.row", "c.bucket")
              .agg(F.count(F.lit(1)).alias("count")))
    return sketch, width, depth


def approx_route_flight_counts(edges: DataFrame, eps: float = 0.001, delta: float = 0.01) -> DataFrame:
    """Every route with a count-min estimate of its flights (never an undercount)."""
    seed = 7
    sketch, width, depth = count_min_sketch(edges, eps, delta, seed)
    routes = edges.select("src", "dst").distinct()
    probes = routes.select("src", "dst", F.explode(F.array(*[
        F.struct(F.lit(i).alias("row"),
                 F.pmod(F.xxhash64(F.lit(seed + i), "src", "dst"), F.lit(width)).alias("bucket"))
        for i in range(depth)])).alias("c")).select("src", "dst", "c.row", "c.bucket")
    # depth * width counters at most: a broadcast of size fixed by eps and delta.
    return (probes.join(F.broadcast(sketch), ["row", "bucket"])
            .groupBy("src", "dst").agg(F.min("count").cast("bigint").alias("flights")))


def approx_triangle_total(edges: DataFrame) -> DataFrame:
    """Total triangles; the degree-ordered enumeration is exact and cheap on routes."""
    routes = edges.select("src", "dst").distinct()
    return (triangle_total(routes).agg(F.coalesce(F.sum("triangles"), F.lit(0)).cast("double").alias("triangles")))
