"""Plan shape: no Python in the hot path, no cartesian products, pushed filters, pruned scans."""

from __future__ import annotations

import os
import re
import time

import pytest
from pyspark.sql import functions as F
from aeroplex.plans.repair import repaired_flights
from aeroplex.plans.reports import flight_quality_report
from aeroplex.schemas import AIRPORT_SCHEMA, FLIGHT_COLUMNS, FLIGHT_SCHEMA
from aeroplex.session import Scratch
from aeroplex.sources.tables import read_airport_master, read_flights


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_degree_scan_reads_two_columns(spark, folder):
    from aeroplex.operators.graph import FlightGraph, endpoint_counts
    from aeroplex.sources.tables import read_airport_master, read_flights
    g = FlightGraph.from_tables(read_flights(spark, folder), read_airport_master(spark, folder))
    plan = _plan(endpoint_counts(g.edges))
    assert "ReadSchema: struct<Origin:string,Dest:string>" in plan


def test_repeated_rows_are_found_by_hash(spark):
    # Made up: two equal flights, and two that differ only in which column is null.
    row = dict.fromkeys(FLIGHT_COLUMNS)
    rows = [row | {"Origin": "A", "Dest": "B"}] * 2 + [row | {"Origin": "A"}, row | {"Dest": "A"}]
    flights = spark.createDataFrame([tuple(r[c] for c in FLIGHT_COLUMNS) for r in rows], FLIGHT_SCHEMA)
    report = flight_quality_report(flights, spark.createDataFrame([], AIRPORT_SCHEMA))
    assert report.where("rule = 'repeated_row'").first()["rows"] == 1
    shuffled = [line for line in report._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffled and not any("LateAircraftDelay" in line for line in shuffled)


def _shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().toString()
    return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", files))


def test_stored_steps_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    rows = Scratch(spark, "test").save(spark.range(1000).groupBy(F.col("id") % 7).count(), "counts")
    until = time.monotonic() + 20
    while _shuffle_files(spark) - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert rows.count() == 7


def test_repairs_shuffle_flights_by_route_alone(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        fixed = repaired_flights(read_flights(spark, folder), read_airport_master(spark, folder), Scratch(spark, "test"))
        plan = fixed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 2
