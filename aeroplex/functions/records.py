"""JSON records of the exports, as column expressions.

Every leaf of an airport or flight record is a string, coordinates and
numbers too; a ranking element pairs an airport record with an unquoted
number. Nulls are written as JSON null and strings are properly escaped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeroplex.schemas import AIRPORT_COLUMNS

# Keys of a flight record, in order, and the flight column each one shows.
FLIGHT_RECORD_KEYS = [
    ("year", "Year"), ("month", "Month"), ("dayOfMonth", "DayofMonth"),
    ("dayOfWeek", "DayOfWeek"), ("uniqueCarrier", "UniqueCarrier"),
    ("origin", "Origin"), ("dest", "Dest"), ("distance", "Distance"),
]

JSON_OPTIONS = {"ignoreNullFields": "false"}


def airport_record(prefix: str = "") -> Column:
    """Struct of the seven airport fields as strings, from ``prefix + column``."""
    return F.struct(*[F.col(prefix + c).cast("string").alias(c) for c in AIRPORT_COLUMNS])


def flight_record(columns: dict[str, str] | None = None) -> Column:
    """Struct of the eight flight-record keys as strings.

    ``columns`` maps a flight column name to the column holding it, for
    tables whose columns were renamed.
    """
    columns = columns or {}
    return F.struct(*[F.col(columns.get(src, src)).cast("string").alias(key)
                      for key, src in FLIGHT_RECORD_KEYS])


def to_json(record: Column) -> Column:
    return F.to_json(record, JSON_OPTIONS)


def ranking_json(value: str = "value", prefix: str = "") -> Column:
    """``{"airport": {...}, "value": n}`` for one ranked vertex."""
    return to_json(F.struct(airport_record(prefix).alias("airport"), F.col(value).alias("value")))


def triplet_json(src_prefix: str = "src_", dest_prefix: str = "dest_",
                 flight_columns: dict[str, str] | None = None) -> Column:
    """``{"src": {...}, "dest": {...}, "edge": {...}}`` for one flight."""
    return to_json(F.struct(airport_record(src_prefix).alias("src"),
                            airport_record(dest_prefix).alias("dest"),
                            flight_record(flight_columns).alias("edge")))
