"""Turnaround alerts of a stream that stops and starts again while flights arrive."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from aeroplex.schemas import FLIGHT_SCHEMA
from aeroplex.sources.tables import read_flights
from aeroplex.streaming.turnarounds import missed_turnarounds, turnaround_alerts
from compare import assert_same_rows, duck, expected_sql


def test_alerts_across_restarts_in_any_order(spark, data_root, tmp_out):
    # Few flights share an aircraft in the small table, so it is made up that five fly most of them, a hundred times as late.
    tail = F.when(F.col("TailNum").rlike("[1-9]"), F.concat(F.lit("N"), F.pmod(F.xxhash64("TailNum"), F.lit(5)))).otherwise(F.col("TailNum"))
    late = F.when(F.col("ArrDelay").rlike("^[0-9]+$"), F.concat("ArrDelay", F.lit("00"))).otherwise(F.col("ArrDelay"))
    made = read_flights(spark, os.path.join(data_root, "sf0.001")).withColumns({"TailNum": tail, "ArrDelay": late})
    pq.write_table(made.toArrow(), f"{tmp_out}/ontime_flights.parquet")
    flights = read_flights(spark, tmp_out)
    part = F.pmod(F.xxhash64(*flights.columns), F.lit(3))
    source, state = f"{tmp_out}/source", f"{tmp_out}/state"
    seen = []
    for k in (2, 0, 1, 1):  # the last part arrives twice
        flights.where(part == k).write.mode("append").parquet(source)
        found = turnaround_alerts(spark, source, state)
        seen.append(found.count())
    cols, rows = duck(tmp_out, expected_sql("streaming_turnaround_alerts"))
    assert_same_rows(found, cols, rows)
    assert 0 < seen[0] < seen[2] == seen[3] == len(rows)
    written = spark.read.parquet(f"{state}/turnaround_alerts/result")
    assert written.count() == written.distinct().count()


def test_no_flights(spark, tmp_out):
    spark.createDataFrame([], FLIGHT_SCHEMA).write.parquet(f"{tmp_out}/source")
    assert turnaround_alerts(spark, f"{tmp_out}/source", f"{tmp_out}/state").collect() == []


def test_flights_meet_by_time_and_long_delays_everywhere(spark):
    # Made up: one aircraft leaves A every day for 100 days; once it comes an hour late, once 60 days.
    day, columns = 1440, "tail string, origin string, dest string, leaves long, arrives long, came long"
    departing = spark.createDataFrame([("N1", "A", "B", k * day, k * day + 90, None) for k in range(100)], columns)
    arriving = spark.createDataFrame([("N1", "B", "A", 0, 10 * day - 30, 10 * day + 30), ("N1", "B", "A", 0, 30 * day, 90 * day)], columns)
    missed = missed_turnarounds(departing, arriving)
    assert {r.departs.timestamp() // 86400: r.late_minutes for r in missed.collect()} == {10: 30} | {k: (90 - k) * day for k in range(30, 90)}
    assert "span" in missed._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")[1].splitlines()[0]
