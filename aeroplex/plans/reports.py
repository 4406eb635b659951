"""Whole-graph reports: sizes, metrics per airport, distributions and data quality.

Flights are reduced to routes (or per-vertex counts) before anything meets
the airport list, so joins run on thousands of routes instead of millions of
flights, and every aggregation combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroplex.functions.dates import flight_date, is_calendar_date, iso_weekday
from aeroplex.functions.text import INTEGER_TEXT
from aeroplex.operators.graph import FlightGraph, endpoint_counts, route_counts, vertex_ids
from aeroplex.operators.pagerank import delta_pagerank
from aeroplex.operators.ranking import with_position
from aeroplex.operators.triangles import triangle_counts, triangle_total, undirected_edges
from aeroplex.plans.routemaps import routes_with_records
from aeroplex.schemas import FLIGHT_COLUMNS
from aeroplex.session import Scratch


def _one_row(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """Fold single-value frames ``(name, v)`` into one row with a column per name."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.max(F.when(F.col("name") == n, F.col("v"))).cast("bigint").alias(n)
                       for n in names])


def _value(df: DataFrame, name: str, expr) -> DataFrame:
    return df.agg(F.coalesce(expr, F.lit(0)).cast("bigint").alias("v")).select(F.lit(name).alias("name"), "v")


def vertex_count(graph: FlightGraph) -> DataFrame:
    return graph.vertex_ids.agg(F.count(F.lit(1)).alias("num_vertices"))


def edge_count(graph: FlightGraph) -> DataFrame:
    return graph.edges.agg(F.count(F.lit(1)).alias("num_edges"))


def graph_summary(graph: FlightGraph) -> DataFrame:
    """Vertices, edges, routes, loops, sources, sinks, unknown codes, triangles.

    Everything derives from the route table; if that is stored, flights are scanned once.
    """
    routes = graph.routes
    ends = endpoint_counts(routes, weight=F.col("flights"))
    known = graph.airports.select(F.col("iata").alias("id"))
    parts = [
        _value(ends, "vertices", F.count(F.lit(1))),
        _value(routes, "edges", F.sum("flights")),
        _value(routes, "routes", F.count(F.lit(1))),
        _value(undirected_edges(routes), "undirected_edges", F.count(F.lit(1))),
        _value(routes, "self_loop_edges", F.sum(F.when(F.col("src") == F.col("dst"), F.col("flights")))),
        _value(ends, "source_vertices", F.count(F.when(F.col("in_degree") == 0, 1))),
        _value(ends, "sink_vertices", F.count(F.when(F.col("out_degree") == 0, 1))),
        _value(ends.join(known, "id", "left_anti"), "unknown_vertices", F.count(F.lit(1))),
        _value(triangle_total(routes), "triangles", F.sum("triangles")),
    ]
    return _one_row(parts, [
        "vertices", "edges", "routes", "undirected_edges", "self_loop_edges",
        "source_vertices", "sink_vertices", "unknown_vertices", "triangles"])


def airport_metrics(graph: FlightGraph, scratch: Scratch) -> DataFrame:
    """Arrivals, departures, degree, triangles and PageRank of every vertex."""
    ends = endpoint_counts(graph.routes, weight=F.col("flights"))
    tri = triangle_counts(graph.routes).withColumnRenamed("value", "triangles")
    pr = delta_pagerank(graph.routes, scratch, weight_col="flights").ranks.withColumnRenamed("value", "pagerank")
    return (ends.join(tri, "id", "left").join(pr, "id", "left")
            .select("id", "in_degree", "out_degree", "degree",
                    F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
                    "pagerank"))


def degree_distribution(graph: FlightGraph) -> DataFrame:
    return (endpoint_counts(graph.edges).groupBy("degree")
            .agg(F.count(F.lit(1)).alias("vertices")))


def route_ranking(graph: FlightGraph, scratch: Scratch) -> DataFrame:
    ranked = with_position(graph.routes,
                           [F.col("flights").desc(), F.col("src").asc(), F.col("dst").asc()], scratch)
    return ranked.select("position", "src", "dst", "flights")


def _route_states(graph: FlightGraph) -> DataFrame:
    return routes_with_records(graph.routes, graph.airports).select(
        "src", "dst", "flights", "src_state", "dest_state")


def state_flight_counts(graph: FlightGraph) -> DataFrame:
    """Flights touching each state; a flight inside one state counts once."""
    states = F.explode(F.array_distinct(F.array("src_state", "dest_state"))).alias("state")
    return (_route_states(graph).select(states, "flights")
            .where(F.col("state").isNotNull())
            .groupBy("state").agg(F.sum("flights").cast("bigint").alias("flights")))


def state_pair_flows(graph: FlightGraph) -> DataFrame:
    return (_route_states(graph).groupBy("src_state", "dest_state")
            .agg(F.sum("flights").cast("bigint").alias("flights")))


def unknown_airport_codes(graph: FlightGraph, airport_master: DataFrame) -> DataFrame:
    listed = airport_master.where(F.col("iata").isNotNull()).select(F.col("iata").alias("id")).distinct()
    return (endpoint_counts(graph.edges).join(listed, "id", "left_anti")
            .select(F.col("id").alias("code"), F.col("out_degree").alias("departures"),
                    F.col("in_degree").alias("arrivals")))


def unused_airports(graph: FlightGraph, airport_master: DataFrame) -> DataFrame:
    listed = (airport_master.where(F.col("iata").isNotNull())
              .groupBy("iata").agg(F.count(F.lit(1)).alias("rows")))
    used = graph.vertex_ids.select(F.col("id").alias("iata"))
    return listed.join(used, "iata", "left_anti")


def duplicate_airport_codes(airport_master: DataFrame) -> DataFrame:
    listed = airport_master.where(F.col("iata").isNotNull())
    rows = listed.groupBy("iata").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    records = listed.distinct().groupBy("iata").agg(F.count(F.lit(1)).alias("records"))
    return rows.join(records, "iata").select("iata", "rows", "records")


def flight_quality_report(flights: DataFrame, airport_master: DataFrame) -> DataFrame:
    """Rows breaking each rule the graph jobs rely on (all eight rules listed)."""
    o, d, dist = F.col("Origin"), F.col("Dest"), F.col("Distance")
    date = flight_date()
    per_row = flights.agg(
        F.count(F.when(o.isNull() | d.isNull(), 1)).alias("null_endpoint"),
        F.count(F.when(o == d, 1)).alias("self_loop"),
        F.count(F.when(dist.isNull() | (dist == ""), 1)).alias("blank_distance"),
        F.count(F.when((dist != "") & ~dist.rlike(INTEGER_TEXT), 1)).alias("bad_distance"),
        F.count(F.when(~is_calendar_date(), 1)).alias("bad_date"),
        F.count(F.when(is_calendar_date() & F.col("DayOfWeek").isNotNull()
                       & (F.col("DayOfWeek") != iso_weekday(date)), 1)).alias("weekday_mismatch"),
    )
    fixed = per_row.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("rows"))
        for r in ["null_endpoint", "self_loop", "blank_distance", "bad_distance",
                  "bad_date", "weekday_mismatch"]])).alias("x")).select("x.*")

    # Unknown endpoints, decided once per (Origin, Dest) pair.
    listed = airport_master.where(F.col("iata").isNotNull()).select("iata").distinct()
    pairs = flights.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("n"))
    lo = listed.select(F.col("iata").alias("Origin"), F.lit(True).alias("o_known"))
    ld = listed.select(F.col("iata").alias("Dest"), F.lit(True).alias("d_known"))
    flagged = pairs.join(lo, "Origin", "left").join(ld, "Dest", "left")
    unknown = (o.isNotNull() & F.col("o_known").isNull()) | (d.isNotNull() & F.col("d_known").isNull())
    unknown_rows = flagged.agg(F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0))
                               .cast("bigint").alias("rows")).select(F.lit("unknown_code").alias("rule"), "rows")

    # Rows are told apart by 128 bits of hash. Hashes pass over nulls, so where these stand is hashed too.
    whole = [*FLIGHT_COLUMNS, *(F.isnull(c) for c in FLIGHT_COLUMNS)]
    copies = (flights.groupBy(F.xxhash64(F.lit(1), *whole).alias("one"), F.xxhash64(F.lit(2), *whole).alias("two")).agg(F.count(F.lit(1)).alias("n"))
              .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("rows"))
              .select(F.lit("repeated_row").alias("rule"), "rows"))
    return fixed.unionByName(unknown_rows).unionByName(copies)


def monthly_graph_summary(edges: DataFrame) -> DataFrame:
    g = ["year", "month"]
    e = _monthly(edges)
    routes = route_counts(e, tuple(g))
    sizes = routes.groupBy(*g).agg(
        F.sum("flights").cast("bigint").alias("edges"),
        F.count(F.lit(1)).alias("routes"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("flights"))), F.lit(0))
        .cast("bigint").alias("self_loop_edges"))
    verts = vertex_ids(routes, tuple(g)).groupBy(*g).agg(F.count(F.lit(1)).alias("vertices"))
    return sizes.join(verts, g).select(*g, "vertices", "edges", "routes", "self_loop_edges")


def _monthly(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
            .select(F.col("Year").alias("year"), F.col("Month").alias("month"), "src", "dst"))


def monthly_edges(edges: DataFrame) -> DataFrame:
    """Edges with lower-case ``year``/``month`` group columns, both non-null."""
    return _monthly(edges)

