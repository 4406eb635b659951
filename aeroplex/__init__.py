"""aeroplex: flight-network analytics on Apache Spark.

Flights become the edges and airports the vertices of a directed property
multigraph held as two DataFrames. On top of it the package ranks airports by
degree, PageRank and triangle count, filters flights for route maps, ingests
delivered CSV files, maintains streaming counts and writes JSON exports. Every
job is a plan of built-in DataFrame operators, so Catalyst and adaptive query
execution choose the physical strategy.
"""

from aeroplex.operators.graph import FlightGraph

__all__ = ["FlightGraph"]
