"""Filtered flights for the route map: triplets, points and segments.

The state filter depends only on a flight's two endpoints, so it is decided
once per route: kept flights are aggregated to routes, routes get both
airport records and the state test, and only then do flights meet airports.
Date and distance conditions reach the parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroplex.functions.geo import DEFAULT_VIEWPORT, Viewport
from aeroplex.functions.records import triplet_json
from aeroplex.operators.filters import RouteFilter
from aeroplex.operators.graph import FlightGraph, attach_airports
from aeroplex.schemas import AIRPORT_COLUMNS
from aeroplex.session import Scratch
from aeroplex.sources.sinks import write_json_array

TRIPLET_COLUMNS = (
    [f"src_{c}" for c in AIRPORT_COLUMNS] + [f"dest_{c}" for c in AIRPORT_COLUMNS]
    + ["year", "month", "day_of_month", "day_of_week", "unique_carrier", "origin", "dest", "distance"])

_EDGE_OUT = [("Year", "year"), ("Month", "month"), ("DayofMonth", "day_of_month"),
             ("DayOfWeek", "day_of_week"), ("UniqueCarrier", "unique_carrier"),
             ("Origin", "origin"), ("Dest", "dest"), ("Distance", "distance")]


def routes_with_records(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Attach ``src_*`` and ``dest_*`` airport records to a route table."""
    with_src = attach_airports(routes, "src", airports, prefix="src_")
    return attach_airports(with_src, "dst", airports, prefix="dest_")


def kept_routes(graph: FlightGraph, flt: RouteFilter) -> DataFrame:
    """Routes of kept flights with their flight count and both records."""
    edges = graph.edges.where(flt.edge_predicate())
    routes = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("flights"))
    return routes_with_records(routes, graph.airports).where(flt.state_predicate())


def kept_edges(graph: FlightGraph, flt: RouteFilter) -> DataFrame:
    """The flights (edges) the filters keep, repeats included."""
    edges = graph.edges.where(flt.edge_predicate())
    if not flt.state_on:
        return edges
    keep = kept_routes(graph, flt).select("src", "dst")
    return edges.join(keep, ["src", "dst"], "left_semi")


def filtered_triplets(graph: FlightGraph, flt: RouteFilter) -> DataFrame:
    """One row per kept flight with both airport records and its record fields."""
    edges = graph.edges.where(flt.edge_predicate())
    joined = routes_with_records(edges, graph.airports).where(flt.state_predicate())
    return joined.select(*[F.col(c) for c in TRIPLET_COLUMNS[:14]],
                         *[F.col(src).alias(dst) for src, dst in _EDGE_OUT])


def export_triplets(triplets: DataFrame, path: str, scratch: Scratch) -> DataFrame:
    """Write the route-map JSON array of ``{src, dest, edge}`` objects; returns the triplets as stored for it.

    Each flight repeats both airport records, so the text is written compressed.
    """
    triplets = scratch.save(triplets, "triplets")
    edge_cols = {src: dst for src, dst in _EDGE_OUT}
    records = triplets.select(triplet_json("src_", "dest_", edge_cols).alias("json"))
    write_json_array(records, "json", path, compressed=True)
    return triplets


def route_map_segments(graph: FlightGraph, flt: RouteFilter,
                       viewport: Viewport = DEFAULT_VIEWPORT) -> DataFrame:
    """One projected segment per kept route, with its number of flights."""
    routes = kept_routes(graph, flt)
    return routes.select(
        "src", "dst", "flights",
        viewport.x("src_longitude").alias("x1"), viewport.y("src_latitude").alias("y1"),
        viewport.x("dest_longitude").alias("x2"), viewport.y("dest_latitude").alias("y2"))


def route_map_points(graph: FlightGraph, flt: RouteFilter,
                     viewport: Viewport = DEFAULT_VIEWPORT) -> DataFrame:
    """One projected point per airport on a kept flight."""
    routes = kept_routes(graph, flt)
    ends = routes.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.col("src_latitude").alias("lat"),
                 F.col("src_longitude").alias("lon")),
        F.struct(F.col("dst").alias("id"), F.col("dest_latitude").alias("lat"),
                 F.col("dest_longitude").alias("lon")))).alias("p"))
    points = ends.select("p.*").dropDuplicates(["id"])
    return points.select("id", viewport.x("lon").alias("x"), viewport.y("lat").alias("y"))


def project_coordinates(airports: DataFrame, viewport: Viewport = DEFAULT_VIEWPORT) -> DataFrame:
    """Every airport-list row with its map coordinates (repeats kept)."""
    return airports.select("iata", "latitude", "longitude",
                           viewport.x("longitude").alias("x"), viewport.y("latitude").alias("y"))
