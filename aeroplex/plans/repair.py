"""Repairs of the flights table (codes, distances, weekdays, repeated rows) and of the airport list (positions)."""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aeroplex.functions.dates import flight_date, iso_weekday
from aeroplex.functions.positions import locate
from aeroplex.operators.graph import airports_by_code, attach_airports, vertex_ids
from aeroplex.schemas import FLIGHT_COLUMNS
from aeroplex.session import Scratch

#: Neighbours that it takes to work out a position.
LEAST_NEIGHBOURS = 3


def readable_distance(distance: Column) -> Column:
    """Miles as a number of up to nine digits, read past blanks, commas and a final ``.0``."""
    digits = F.regexp_replace(F.regexp_replace(distance, "[ ,]", ""), r"\.0\z", "")
    return F.when(digits.rlike(r"^[0-9]{1,9}\z"), digits.try_cast("int"))


def code_repairs(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``code`` and ``listed``: unlisted codes that are listed in upper case without outer blanks."""
    listed = airports.where("iata is not null").select(F.col("iata").alias("listed")).distinct()
    codes = vertex_ids(flights.select(F.col("Origin").alias("src"), F.col("Dest").alias("dst")))
    unknown = codes.join(listed, codes["id"] == listed["listed"], "left_anti").select(F.col("id").alias("code"))
    tidy = F.translate(F.trim("code"), string.ascii_lowercase, string.ascii_uppercase)
    return unknown.withColumn("listed", tidy).join(listed, "listed", "left_semi")


def repaired_flights(flights: DataFrame, airports: DataFrame, scratch: Scratch) -> DataFrame:
    """Flights with both endpoints, repaired; rows that are then equal appear once.

    A distance that can't be read becomes the route's most frequent one (the
    lower one at a tie), or null if it has none. Code repairs are few and stored first, so
    that Spark knows their size: flights are shuffled by route alone.
    """
    rows = flights.where("Origin is not null and Dest is not null")
    repairs = scratch.save(code_repairs(rows, airports), "repairs")
    for end in ("Origin", "Dest"):
        rows = (rows.join(repairs.withColumnRenamed("code", end), end, "left")
                .withColumn(end, F.coalesce("listed", end)).drop("listed"))
    rows = rows.withColumn("miles", readable_distance(F.col("Distance")))
    usual = (rows.where("miles is not null").groupBy("Origin", "Dest", "miles").count()
             .groupBy("Origin", "Dest").agg(F.max(F.struct("count", (-F.col("miles")).alias("less"))).alias("usual")))
    rows = (rows.join(usual.hint("shuffle_hash"), ["Origin", "Dest"], "left")
            .withColumn("Distance", F.coalesce("miles", -F.col("usual.less")).cast("string"))
            .withColumn("DayOfWeek", F.coalesce(iso_weekday(flight_date()), "DayOfWeek")))
    return rows.select(*FLIGHT_COLUMNS).distinct()


def unusable_flights(flights: DataFrame) -> DataFrame:
    """Flights without an origin or a destination."""
    return flights.where("Origin is null or Dest is null")


@F.pandas_udf(StructType().add("latitude", "double").add("longitude", "double"))
def _located(neighbours: pd.Series) -> pd.DataFrame:
    found = [locate(*zip(*((n["latitude"], n["longitude"], n["miles"]) for n in near))) for near in neighbours]
    return pd.DataFrame(found, columns=["latitude", "longitude"])


def repaired_airports(flights: DataFrame, airports: DataFrame, scratch: Scratch) -> DataFrame:
    """One record for every code that is listed or flown, with ``position`` telling where its coordinates come from.

    'listed': the least of the code's rows that has a valid position. 'estimated': worked
    out from the usual distances to ``LEAST_NEIGHBOURS`` or more airports with a listed
    position. 'unknown': neither, and the coordinates are null.

    Flights are first summed up by route and distance. An airport's neighbours are at most
    as many as there are airports, so one task can hold them.
    """
    legs = repaired_flights(flights, airports, scratch).groupBy("Origin", "Dest", F.col("Distance").cast("int").alias("miles")).agg(F.count("*").alias("flights"))
    legs = scratch.save(legs, "legs")
    codes = airports.where("iata is not null").select(F.col("iata").alias("code")).union(vertex_ids(legs.select(F.col("Origin").alias("src"), F.col("Dest").alias("dst")))).distinct()
    valid = "latitude between -90 and 90 and longitude between -180 and 180 and not (latitude = 0 and longitude = 0)"
    listed = scratch.save(airports_by_code(airports.where(valid)).select(F.col("iata").alias("code"), "latitude", "longitude"), "listed")

    ends = F.explode(F.array(F.struct(F.col("Origin").alias("code"), F.col("Dest").alias("other")), F.struct(F.col("Dest").alias("code"), F.col("Origin").alias("other")))).alias("e")
    near = legs.where("miles is not null and Origin <> Dest").select(ends, "miles", "flights").select("e.*", "miles", "flights").join(listed, "code", "left_anti")
    near = near.groupBy("code", "other", "miles").agg(F.sum("flights").alias("n")).groupBy("code", "other").agg(F.max(F.struct("n", (-F.col("miles")).alias("less"))).alias("usual"))
    near = near.join(listed.withColumnRenamed("code", "other"), "other").select("code", F.struct("latitude", "longitude", (-F.col("usual.less")).alias("miles")).alias("n"))
    near = near.groupBy("code").agg(F.sort_array(F.collect_list("n")).alias("near")).where(F.size("near") >= LEAST_NEIGHBOURS)
    estimated = near.select("code", _located("near").alias("at")).select("code", "at.*", F.lit("estimated").alias("position"))

    placed = scratch.save(listed.withColumn("position", F.lit("listed")).unionByName(estimated), "placed")
    named = attach_airports(codes, "code", airports_by_code(airports)).drop("iata", "latitude", "longitude")
    return named.join(placed, "code", "left").select(F.col("code").alias("iata"), "airport", "city", "state", "country", "latitude", "longitude", F.coalesce("position", F.lit("unknown")).alias("position"))
