"""Readers for flight, airport, landing-line and request tables, and sinks."""

from aeroplex.sources.tables import (
    load_table,
    read_airport_master,
    read_airports_csv,
    read_flights,
    read_flights_csv,
    read_landing_lines,
    read_route_requests,
)

__all__ = [
    "load_table",
    "read_airport_master",
    "read_airports_csv",
    "read_flights",
    "read_flights_csv",
    "read_landing_lines",
    "read_route_requests",
]
