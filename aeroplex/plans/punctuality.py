"""Punctuality of flights along several dimensions, in one pass over the flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroplex.functions.text import INTEGER_TEXT

CAUSES = {"carrier_minutes": "CarrierDelay", "weather_minutes": "WeatherDelay", "nas_minutes": "NASDelay",
          "security_minutes": "SecurityDelay", "late_aircraft_minutes": "LateAircraftDelay"}


def _minutes(column: str) -> Column:
    return F.when(F.col(column).rlike(INTEGER_TEXT), F.col(column).try_cast("bigint"))


def departure_hour(time: str = "CRSDepTime") -> Column:
    """Hour of an hhmm text, midnight's 2400 being 0; null for anything else."""
    number = F.when(F.col(time).rlike(r"^[0-9]{1,4}\z"), F.col(time).try_cast("int"))
    return F.when(number <= 2400, F.floor(number / 100) % 24)


def on_time_report(flights: DataFrame) -> DataFrame:
    """Flights, cancellations, lateness and minutes by cause for each carrier, origin, destination, month and hour.

    A flight arrived if it was neither cancelled nor diverted and its arrival
    delay is a number. It is late from 15 minutes on.
    """
    members = {"carrier": F.col("UniqueCarrier"), "origin": F.col("Origin"), "dest": F.col("Dest"),
               "month": F.col("Month").cast("string"), "hour": departure_hour().cast("string")}
    flown = ~F.coalesce((F.col("Cancelled") == "1") | (F.col("Diverted") == "1"), F.lit(False))
    rows = flights.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), m.alias("member")) for d, m in members.items()])).alias("m"),
        (F.col("Cancelled") == "1").alias("cancelled"), (F.col("Diverted") == "1").alias("diverted"),
        F.when(flown, _minutes("ArrDelay")).alias("delay"), *[_minutes(c).alias(n) for n, c in CAUSES.items()])
    arrived = F.col("delay").isNotNull()
    return (rows.where(F.col("m.member").isNotNull())
            .groupBy(F.col("m.dimension").alias("dimension"), F.col("m.member").alias("member"))
            .agg(F.count(F.lit(1)).alias("flights"), F.count_if("cancelled").alias("cancelled"),
                 F.count_if("diverted").alias("diverted"), F.count("delay").alias("arrived"),
                 F.count_if(F.col("delay") >= 15).alias("late"), F.avg("delay").alias("mean_delay"),
                 *[F.coalesce(F.sum(F.when(arrived, F.col(n))), F.lit(0)).cast("bigint").alias(n) for n in CAUSES]))
