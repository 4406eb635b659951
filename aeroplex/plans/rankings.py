"""Airport rankings of the whole graph and their JSON exports.

Each ranking lists every vertex with its airport record and a metric value,
positioned by value descending with ties broken by code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroplex.functions.records import ranking_json
from aeroplex.operators.graph import FlightGraph, attach_airports, endpoint_counts
from aeroplex.operators.ranking import rank_by_value
from aeroplex.schemas import AIRPORT_COLUMNS
from aeroplex.session import Scratch
from aeroplex.sources.sinks import write_json_array

RANKING_COLUMNS = ["position", "id", *AIRPORT_COLUMNS, "value"]

DEGREE_KINDS = {"in": "in_degree", "out": "out_degree", "total": "degree"}


def degree_metric(graph: FlightGraph, kind: str) -> DataFrame:
    """``(id, value)``: arriving, departing or all flights of each vertex."""
    counts = endpoint_counts(graph.edges)
    return counts.select("id", F.col(DEGREE_KINDS[kind]).alias("value"))


def ranking(graph: FlightGraph, metric: DataFrame, scratch: Scratch) -> DataFrame:
    """Every vertex with its record, ``value`` (0 when missing) and position."""
    ranked = rank_by_value(graph.with_records(metric, fill=0), scratch)
    return ranked.select(*RANKING_COLUMNS)


def degree_ranking(graph: FlightGraph, kind: str, scratch: Scratch) -> DataFrame:
    # The aggregation already covers every vertex, so records attach directly.
    counts = degree_metric(graph, kind)
    ranked = rank_by_value(attach_airports(counts, "id", graph.airports), scratch)
    return ranked.select(*RANKING_COLUMNS)


def export_ranking(ranked: DataFrame, path: str, scratch: Scratch) -> None:
    """Write a ranking as one JSON array of ``{airport, value}`` in position order."""
    records = ranked.select("position", ranking_json().alias("json"))
    write_json_array(records, "json", path, seq_col="position")
