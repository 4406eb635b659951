"""Per-carrier networks and route reliability.

``carrier_network_summary`` treats each carrier's flights as its own graph
and reports its size and cohesion (airports, flights, routes, self-loops,
triangles), reusing the grouped graph operators so all carriers are
computed in the same jobs. ``route_delay_ranking`` ranks directed routes by
how late their flown flights arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroplex.functions.text import INTEGER_TEXT
from aeroplex.operators.graph import route_counts, vertex_ids
from aeroplex.operators.ranking import with_position
from aeroplex.operators.triangles import triangle_total
from aeroplex.session import Scratch


def carrier_network_summary(edges: DataFrame) -> DataFrame:
    """One row per carrier: airports, flights, routes, self-loop flights, triangles."""
    g = ("carrier",)
    e = (edges.where(F.col("UniqueCarrier").isNotNull())
         .select(F.col("UniqueCarrier").alias("carrier"), "src", "dst"))
    routes = route_counts(e, g)
    sizes = routes.groupBy("carrier").agg(
        F.sum("flights").cast("bigint").alias("flights"),
        F.count(F.lit(1)).alias("routes"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("flights"))), F.lit(0))
        .cast("bigint").alias("self_loop_flights"))
    airports = vertex_ids(routes, g).groupBy("carrier").agg(F.count(F.lit(1)).alias("airports"))
    tri = triangle_total(routes, g)
    return (sizes.join(airports, "carrier").join(tri, "carrier", "left")
            .select("carrier", "airports", "flights", "routes", "self_loop_flights",
                    F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def route_delay_ranking(edges: DataFrame, scratch: Scratch, min_flights: int = 1,
                        accuracy: int = 10_000) -> DataFrame:
    """Directed routes by median arrival delay of flown flights, worst first.

    Flown: not cancelled, not diverted, arrival delay as integer text.
    ``late_share`` is the fraction arriving 15 or more minutes late; median
    and 90th percentile come from mergeable quantile summaries.
    """
    flown = (edges.where((F.col("Cancelled") == "0") & (F.col("Diverted") == "0")
                         & F.col("ArrDelay").rlike(INTEGER_TEXT))
             .select("src", "dst", F.col("ArrDelay").try_cast("bigint").alias("delay")))
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    per_route = (flown.groupBy("src", "dst")
                 .agg(F.count(F.lit(1)).alias("flights"), q.alias("q"),
                      F.avg((F.col("delay") >= 15).cast("double")).alias("late_share"))
                 .where(F.col("flights") >= min_flights)
                 .select("src", "dst", "flights", F.col("q")[0].cast("bigint").alias("median_delay"),
                         F.col("q")[1].cast("bigint").alias("p90_delay"), "late_share"))
    ranked = with_position(per_route, [F.col("median_delay").desc(), F.col("late_share").desc(),
                                       F.col("src").asc(), F.col("dst").asc()], scratch)
    return ranked.select("position", "src", "dst", "flights", "median_delay", "p90_delay", "late_share")
