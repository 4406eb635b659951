"""Table readers.

Parquet tables are read by name from a data folder. The CSV readers take the
files the original application consumed: a headed flights CSV and a headed
airports CSV, bound by position to the fixed schemas (the airport header says
``lat,long``, not ``latitude,longitude``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroplex.schemas import AIRPORT_SCHEMA, FLIGHT_COLUMNS, FLIGHT_SCHEMA


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 29-column on-time flights table, columns in schema order."""
    return load_table(spark, data_dir, "ontime_flights").select(*FLIGHT_COLUMNS)


def read_airport_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 7-column airport list."""
    return load_table(spark, data_dir, "airport_master")


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines as they landed: file, line_no, delivered_at, line."""
    return load_table(spark, data_dir, "landing_lines")


def read_route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged analysis requests: one row per submission."""
    return load_table(spark, data_dir, "route_requests")


def _csv_reader(spark: SparkSession, schema, mode: str):
    # escape='"' makes doubled quotes inside a quoted field read as one quote.
    return (spark.read.schema(schema)
            .option("header", "true")
            .option("escape", '"')
            .option("mode", mode)
            .option("enforceSchema", "true"))


def read_flights_csv(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """A headed on-time CSV (file, folder or glob) with the fixed flight schema.

    In PERMISSIVE mode a value that is not a number in an int column becomes
    null; FAILFAST raises instead.
    """
    return _csv_reader(spark, FLIGHT_SCHEMA, mode).csv(path)


def read_airports_csv(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """A headed airports CSV with the fixed airport schema, bound by position."""
    return _csv_reader(spark, AIRPORT_SCHEMA, mode).csv(path)
