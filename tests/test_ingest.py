"""Parsing landed CSV lines, and keeping a table current across deliveries."""

from __future__ import annotations

import csv
import io
import os
import re
from datetime import datetime, timedelta

import pandas as pd
import pytest
from aeroplex.schemas import FLIGHT_COLUMNS
from aeroplex.sources.deliveries import DeliveryStore
from aeroplex.streaming.ingest import delivery_ingest

HEADER = ",".join(FLIGHT_COLUMNS)
_INT = re.compile(r"-?[0-9]+")


def _brute(lines: pd.DataFrame):
    f = lines[lines.file.str.startswith("ontime/")]
    f = f[f.delivered_at == f.groupby("file").delivered_at.transform("max")]
    acc, rej = {}, {}
    for r in f.itertuples():
        t = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 and t.startswith("﻿"):
            t = t[1:]
        if t == "" or t.lower() == HEADER.lower():
            continue
        fields = next(csv.reader(io.StringIO(t), quotechar='"', doublequote=True, strict=False))
        if len(fields) != 29:
            rej[(r.file, r.line_no)] = "field_count"
        elif any(not (x == "" or _INT.fullmatch(x)) for x in fields[:4]):
            rej[(r.file, r.line_no)] = "bad_number"
        else:
            acc[(r.file, r.line_no)] = [None if x == "" else (int(x) if i < 4 else x) for i, x in enumerate(fields)]
    return acc, rej


def _row(y="2008", flight="1", origin="AAA", dest="BBB"):
    return f"{y},1,2,3,900,900,1000,1000,XX,{flight},N1,60,60,50,0,0,{origin},{dest},100,5,5,0,,0,NA,NA,NA,NA,NA"


def _delivery(spark, file, when, flights):
    rows = [(file, 1, when, HEADER)] + [(file, i + 2, when, _row(flight=str(f))) for i, f in enumerate(flights)]
    return spark.createDataFrame(rows, "file string, line_no bigint, delivered_at timestamp, line string")


def test_redelivery_replaces_and_older_never_wins(spark, tmp_path):
    t0 = datetime(2008, 3, 1)
    store = DeliveryStore(spark, str(tmp_path / "store"), track_degrees=True)
    first = _delivery(spark, "ontime/a.csv", t0, [1, 2, 3])
    second = _delivery(spark, "ontime/a.csv", t0 + timedelta(days=1), [4])
    other = _delivery(spark, "ontime/b.csv", t0, [5])
    store.apply(first.unionByName(other))
    assert sorted(r.FlightNum for r in store.flights().collect()) == ["1", "2", "3", "5"]
    store.apply(second)
    assert sorted(r.FlightNum for r in store.flights().collect()) == ["4", "5"]
    # The older delivery arriving again changes nothing; nor does a rerun.
    store.apply(first)
    store.apply(first.unionByName(second).unionByName(other))
    assert sorted(r.FlightNum for r in store.flights().collect()) == ["4", "5"]
    degrees = {r.id: (r.arrivals, r.departures) for r in store.degrees().collect()}
    assert degrees == {"AAA": (0, 2), "BBB": (2, 0)}


def test_restart_after_failed_commit(spark, tmp_path, monkeypatch):
    t0 = datetime(2008, 3, 1)
    store = DeliveryStore(spark, str(tmp_path / "store"), track_degrees=True)
    store.apply(_delivery(spark, "ontime/a.csv", t0, [1, 2]))
    later = _delivery(spark, "ontime/a.csv", t0 + timedelta(days=1), [7])

    def crash(*args, **kwargs):
        raise RuntimeError("stopped before the log was written")

    monkeypatch.setattr(DeliveryStore, "_log", crash)
    with pytest.raises(RuntimeError):
        store.apply(later)
    monkeypatch.undo()
    store.apply(later)
    assert [r.FlightNum for r in store.flights().collect()] == ["7"]
    assert {r.id: (r.arrivals, r.departures) for r in store.degrees().collect()} == {"AAA": (0, 1), "BBB": (1, 0)}


def test_restart_with_a_further_redelivery(spark, tmp_path, monkeypatch):
    t0 = datetime(2008, 3, 1)
    store = DeliveryStore(spark, str(tmp_path / "store"), track_degrees=True)
    store.apply(_delivery(spark, "ontime/a.csv", t0, [1, 2]).union(_delivery(spark, "ontime/b.csv", t0, [3, 4, 5])))
    later = _delivery(spark, "ontime/a.csv", t0 + timedelta(days=1), [7])

    def crash(*args, **kwargs):
        raise RuntimeError("stopped before the log was written")

    monkeypatch.setattr(DeliveryStore, "_log", crash)
    with pytest.raises(RuntimeError):
        store.apply(later)
    monkeypatch.undo()
    store.apply(later.union(_delivery(spark, "ontime/b.csv", t0 + timedelta(days=2), [8])))
    assert sorted(r.FlightNum for r in store.flights().collect()) == ["7", "8"]
    assert {r.id: (r.arrivals, r.departures) for r in store.degrees().collect()} == {"AAA": (0, 2), "BBB": (2, 0)}


def test_delivery_split_over_two_streaming_runs(spark, tmp_path):
    lines = _delivery(spark, "ontime/a.csv", datetime(2008, 3, 1), [1, 2, 3, 4])
    source, state = str(tmp_path / "lines"), str(tmp_path / "state")
    lines.where("line_no <= 3").write.parquet(source)
    assert sorted(r.FlightNum for r in delivery_ingest(spark, source, state).collect()) == ["1", "2"]
    lines.where("line_no > 3").write.mode("append").parquet(source)
    assert sorted(r.FlightNum for r in delivery_ingest(spark, source, state).collect()) == ["1", "2", "3", "4"]
