"""Alerts for planned departures whose aircraft is still on its way to the airport.

Departures and late arrivals of the same aircraft at the same airport may come in either
order and however late, so flights are kept, as a few numbers each. They are kept as tables
and not as streaming state: each batch of flights meets earlier ones only where their times
overlap, and Parquet's statistics skip the files of other times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroplex.plans.timetable import DAY, midnight, planned_flights
from aeroplex.streaming.flights import AVAILABLE_NOW, _run, read_flight_stream
from aeroplex.streaming.sinks import path_exists

ALERT_COLUMNS = "tail string, airport string, departs timestamp, late_minutes bigint"
KEPT_COLUMNS = "tail string, origin string, dest string, leaves bigint, arrives bigint, came bigint"
#: Minutes of a span of time in which arrivals and departures meet, and the longest delay that is cut into spans.
SPAN, MOST_SPANS = 240, 30 * DAY


def turnarounds(flights: DataFrame) -> DataFrame:
    """What alerts need of each flight: its aircraft, airports and planned times, and when it ``came`` if it was late.

    Cancelled and diverted flights don't arrive, but a cancelled departure can be missed.
    """
    timed = planned_flights(flights.where(~F.col("TailNum").rlike(r"^(0*|NA)\z")))
    delay = F.when(F.col("ArrDelay").rlike(r"^-?[0-9]{1,9}\z"), F.col("ArrDelay").try_cast("long"))
    came = F.coalesce(F.col("Cancelled") != "1", F.lit(True)) & F.coalesce(F.col("Diverted") != "1", F.lit(True))
    arrives = midnight() + F.col("arrives")
    return timed.select(F.col("TailNum").alias("tail"), F.col("Origin").alias("origin"), F.col("Dest").alias("dest"), (midnight() + F.col("leaves")).alias("leaves"),
                        arrives.alias("arrives"), F.when(came & (delay > 0), arrives + delay).alias("came"))


def missed_turnarounds(departing: DataFrame, arriving: DataFrame) -> DataFrame:
    """Each departure with the most minutes by which an aircraft, planned to arrive no later, came after it.

    Both are tables of :func:`turnarounds`. They meet by span of time, so an aircraft's
    flights of a year are never paired. Delays of over a month span too many and meet all
    departures of their aircraft at the airport instead.
    """
    span = lambda minute: F.floor(minute / SPAN)
    always = F.array(F.lit(None).cast("long"))
    spans = F.when(F.col("came") - F.col("arrives") > MOST_SPANS, always).otherwise(F.sequence(span(F.col("arrives")), span(F.col("came") - 1)))
    late = arriving.where("came is not null").select("tail", F.col("dest").alias("airport"), "arrives", "came", F.explode(spans).alias("span"))
    departures = departing.select("tail", F.col("origin").alias("airport"), "leaves").distinct()
    soon = departures.withColumn("span", span(F.col("leaves"))).join(late.where("span is not null"), ["tail", "airport", "span"])
    ever = departures.join(late.where("span is null").drop("span"), ["tail", "airport"])
    missed = soon.drop("span").unionByName(ever).where("arrives <= leaves and leaves < came")
    return missed.groupBy("tail", "airport", F.timestamp_seconds(F.col("leaves") * 60).alias("departs")).agg(F.max(F.col("came") - F.col("leaves")).alias("late_minutes"))


def turnaround_alerts(spark: SparkSession, source: str, state_dir: str, trigger: dict = AVAILABLE_NOW,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per aircraft, airport and planned departure it missed, with the most minutes it was late.

    Alerts are written in the batch that completes them, each once, also after a restart: a
    batch that is repeated replaces its own folders. A departure is written again only when
    a further arrival misses it by more.
    """
    root = state_dir.rstrip("/") + "/turnaround_alerts"
    earlier = lambda name, columns, batch_id: spark.read.schema(f"{columns}, batch_id bigint").parquet(f"{root}/{name}").where(F.col("batch_id") < batch_id).drop("batch_id")

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        folder = f"{root}/flights/batch_id={batch_id}"
        turnarounds(batch).write.mode("overwrite").parquet(folder)
        new = spark.read.schema(KEPT_COLUMNS).parquet(folder)
        found = missed_turnarounds(new, new)
        if batch_id > 0:
            times = new.agg(F.min("leaves").alias("first"), F.max("leaves").alias("last"), F.min(F.when(F.col("came").isNotNull(), F.col("arrives"))).alias("due"), F.max("came").alias("came")).first()
            old = earlier("flights", KEPT_COLUMNS, batch_id)
            found = found.unionByName(missed_turnarounds(new, old.where((F.col("arrives") <= times["last"]) & (F.col("came") > times["first"]))))
            found = found.unionByName(missed_turnarounds(old.where((F.col("leaves") >= times["due"]) & (F.col("leaves") < times["came"])), new))
            found = found.groupBy("tail", "airport", "departs").agg(F.max("late_minutes").alias("late_minutes"))
            known = earlier("result", ALERT_COLUMNS, batch_id).withColumnRenamed("late_minutes", "known")
            known = known.groupBy("tail", "airport", "departs").agg(F.max("known").alias("known"))
            found = found.join(known, ["tail", "airport", "departs"], "left").where("known is null or late_minutes > known").drop("known")
        found.write.mode("overwrite").parquet(f"{root}/result/batch_id={batch_id}")

    query = (read_flight_stream(spark, source, max_files_per_trigger).writeStream
             .option("checkpointLocation", f"{root}/checkpoint").foreachBatch(raise_alerts).trigger(**trigger).start())
    _run(query, trigger)
    if not path_exists(spark, f"{root}/result"):
        return spark.createDataFrame([], ALERT_COLUMNS)
    written = spark.read.schema(ALERT_COLUMNS).parquet(f"{root}/result")
    return written.groupBy("tail", "airport", "departs").agg(F.max("late_minutes").alias("late_minutes"))
