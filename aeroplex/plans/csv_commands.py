"""All analysis commands in one run, from the raw lines of delivered CSV files.

Lines are parsed once and the routes are counted once; every command works on these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroplex.operators.filters import RouteFilter
from aeroplex.operators.graph import FlightGraph, attach_airports
from aeroplex.operators.ranking import rank_by_value
from aeroplex.plans.rankings import export_ranking
from aeroplex.plans.reports import airport_metrics
from aeroplex.plans.routemaps import export_triplets, filtered_triplets
from aeroplex.session import Scratch
from aeroplex.sources.csv_lines import split_airport_lines, split_flight_lines
from aeroplex.sources.sinks import save_table

#: Each ranking's metric and file.
RANKINGS = {"pagerank": "pagerank.json", "in_degree": "indegree.json", "out_degree": "outdegree.json", "degree": "degree.json", "triangles": "triangle.json"}


def run_all(lines: DataFrame, folder: str, scratch: Scratch) -> DataFrame:
    """Runs every command over the latest deliveries and writes its file to ``folder``.

    Rejected lines go to ``flights_quarantine`` and ``airports_quarantine``, the numbers
    of airports and flights to ``counts``. Returns one row per airport: its code, name,
    city and state, and each metric.
    """
    flights, rejected = split_flight_lines(lines, scratch)
    airports, rejected_airports = split_airport_lines(lines, scratch)
    save_table(rejected, f"{folder}/flights_quarantine")
    save_table(rejected_airports, f"{folder}/airports_quarantine")

    graph = FlightGraph.from_tables(flights, airports).with_stored_routes(scratch)
    metrics = scratch.save(attach_airports(airport_metrics(graph, scratch), "id", graph.airports), "metrics")
    for metric, file in RANKINGS.items():
        export_ranking(rank_by_value(metrics.withColumn("value", F.col(metric)), scratch), f"{folder}/{file}", scratch)
    export_triplets(filtered_triplets(graph, RouteFilter()), f"{folder}/graph.json", scratch)
    save_table(metrics.agg(F.count("*").alias("airports"), F.coalesce(F.sum("in_degree"), F.lit(0)).cast("bigint").alias("flights")), f"{folder}/counts")
    return metrics.select("id", "airport", "city", "state", "in_degree", "out_degree", "degree", "triangles", "pagerank")
