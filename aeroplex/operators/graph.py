"""The flight graph: a directed property multigraph held as DataFrames.

* An **edge** is one flight row with both endpoints set: repeats, parallel
  flights, self-loops, cancelled and diverted flights all count.
* A **vertex** is a code that appears on an edge, compared exactly.
* Its **airport record** is the least airport-list row with that code
  (comparing the attributes in column order, null lowest); a code with no row
  gets a blank record with coordinates 0.0, 0.0.

The graph algorithms only look at ``src``/``dst`` (and optional group columns),
so they run on any edge table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroplex.schemas import AIRPORT_ATTRIBUTES, AIRPORT_COLUMNS, DEFAULT_AIRPORT
from aeroplex.session import Scratch


def flight_edges(flights: DataFrame) -> DataFrame:
    """Every flight with both endpoints set, as ``src``, ``dst`` plus its columns."""
    return (flights
            .where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
            .select(F.col("Origin").alias("src"), F.col("Dest").alias("dst"), *flights.columns))


def airports_by_code(airports: DataFrame) -> DataFrame:
    """One record per non-null code: the least row among that code's rows.

    ``min`` over a struct compares field by field with null lowest, strings by
    code point and doubles numerically. It aggregates map-side, so a code
    listed many times never gathers its rows in one task.
    """
    least = F.min(F.struct(*[F.col(c) for c in AIRPORT_ATTRIBUTES])).alias("r")
    return (airports.where(F.col("iata").isNotNull())
            .groupBy("iata").agg(least)
            .select("iata", *[F.col(f"r.{c}").alias(c) for c in AIRPORT_ATTRIBUTES]))


def attach_airports(df: DataFrame, key: str, records: DataFrame,
                    prefix: str = "", keep_key: bool = True) -> DataFrame:
    """Left-join airport records on ``df[key]``.

    Only a failed match gets the blank default record; a listed airport keeps
    its own nulls. Output columns are ``prefix + <airport column>``.
    """
    right = records.select(*[F.col(c).alias(f"__a_{c}") for c in AIRPORT_COLUMNS])
    joined = df.join(right, df[key] == right["__a_iata"], "left")
    matched = F.col("__a_iata").isNotNull()
    attached = [F.when(matched, F.col(f"__a_{c}")).otherwise(F.lit(DEFAULT_AIRPORT[c])).alias(prefix + c)
                for c in AIRPORT_COLUMNS]
    base = [F.col(c) for c in df.columns if keep_key or c != key]
    return joined.select(*base, *attached)


def vertex_ids(edges: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Distinct endpoint codes (per group), as column ``id``."""
    gc = [F.col(c) for c in group_cols]
    return edges.select(*gc, F.explode(F.array("src", "dst")).alias("id")).distinct()


def route_counts(edges: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Directed routes with their number of flights: the weighted edge list."""
    return edges.groupBy(*group_cols, "src", "dst").agg(F.count(F.lit(1)).alias("flights"))


def endpoint_counts(edges: DataFrame, group_cols: tuple[str, ...] = (),
                    weight: Column | None = None) -> DataFrame:
    """Arrivals and departures of every vertex in one aggregation.

    Each edge contributes (src: out 1) and (dst: in 1), so the key set is the
    vertex set and no join is needed; a self-loop adds one to each side.
    """
    w = weight if weight is not None else F.lit(1).cast("bigint")
    sides = F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).cast("bigint").alias("i"), w.alias("o")),
        F.struct(F.col("dst").alias("id"), w.alias("i"), F.lit(0).cast("bigint").alias("o")),
    )).alias("e")
    return (edges.select(*group_cols, sides)
            .groupBy(*group_cols, F.col("e.id").alias("id"))
            .agg(F.sum("e.i").alias("in_degree"), F.sum("e.o").alias("out_degree"))
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


@dataclass
class FlightGraph:
    """Edges (one per flight) plus the airport list they attach to."""

    edges: DataFrame
    airports: DataFrame

    @classmethod
    def from_tables(cls, flights: DataFrame, airport_master: DataFrame) -> FlightGraph:
        return cls(flight_edges(flights), airports_by_code(airport_master))

    @cached_property
    def vertex_ids(self) -> DataFrame:
        return vertex_ids(self.edges)

    @cached_property
    def vertices(self) -> DataFrame:
        """One row per vertex: ``id`` and its airport record."""
        return attach_airports(self.vertex_ids, "id", self.airports)

    @cached_property
    def routes(self) -> DataFrame:
        return route_counts(self.edges)

    def with_stored_routes(self, scratch: Scratch) -> FlightGraph:
        """The same graph with its routes written once; its vertices then come from them, not from the flights."""
        graph = FlightGraph(self.edges, self.airports)
        graph.routes = scratch.save(self.routes, "routes")
        graph.vertex_ids = vertex_ids(graph.routes)
        return graph

    def with_records(self, metric: DataFrame, fill=0) -> DataFrame:
        """Attach airport records to a per-vertex metric ``(id, value)``.

        ``metric`` is left-joined onto all vertices, a missing value becoming
        ``fill``; records come from the deduplicated airport list.
        """
        base = self.vertex_ids.join(metric, "id", "left")
        if fill is not None:
            base = base.withColumn("value", F.coalesce(F.col("value"), F.lit(fill)))
        return attach_airports(base, "id", self.airports)
