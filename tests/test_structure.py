"""The network's structure and its timetable against brute force on random graphs."""

from __future__ import annotations

import glob
import json
import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from aeroplex.operators.communities import communities
from aeroplex.operators.components import core_numbers, round_trip_groups
from aeroplex.operators.cuts import critical_routes
from aeroplex.plans import hubs
from aeroplex.plans.timetable import aircraft_rotations, earliest_arrivals, missed_connections, rebookings
from aeroplex.session import Scratch


def _routes(seed, airports=14, routes=26):
    rng = random.Random(seed)
    codes = [f"C{i}" for i in range(airports)] + ["c0", "C0 "]
    rows = [(rng.choice(codes), rng.choice(codes)) for _ in range(routes)]
    return [*rows, *rows[:3], ("loop", "loop")]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_round_trips(spark, seed):
    rows = _routes(seed)
    ways = defaultdict(set)
    for a, b in rows:
        ways[a].add(b)

    def reached(a):
        seen, todo = {a}, [a]
        while todo:
            for b in ways[todo.pop()] - seen:
                seen.add(b)
                todo.append(b)
        return seen

    reach = {a: reached(a) for row in rows for a in row}
    group = {a: min(b for b in reach[a] if a in reach[b]) for a in reach}
    sizes = Counter(group.values())
    found = round_trip_groups(spark.createDataFrame(rows, "src string, dst string"), Scratch(spark, "test")).collect()
    assert {tuple(r) for r in found} == {(a, g, sizes[g]) for a, g in group.items()} and len(found) == len(group)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_core_numbers(spark, seed):
    rows = _routes(seed, 12, 60)
    near = defaultdict(set)
    for a, b in rows:
        near[a] |= {b} - {a}
        near[b] |= {a} - {b}
    core = dict.fromkeys(near, 0)
    for k in range(1, len(near)):
        left = set(near)
        while bad := {a for a in left if len(near[a] & left) < k}:
            left -= bad
        core |= dict.fromkeys(left, k)
    found = core_numbers(spark.createDataFrame(rows, "src string, dst string"), Scratch(spark, "test")).collect()
    assert {r.id: r.core for r in found} == core and len(found) == len(core)


def _parts(ids, links):
    """Sizes of the groups that links join, by search."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    left, sizes = set(ids), []
    while left:
        todo, n = [left.pop()], 1
        while todo:
            new = near[todo.pop()] & left
            left -= new
            todo += new
            n += len(new)
        sizes.append(n)
    return sorted(sizes)


def _splits(rows):
    """Every route and airport is taken away in turn. What was one group and is now several is counted."""
    links = {(min(r), max(r)) for r in rows if r[0] != r[1]}
    ids = {a for link in links for a in link}
    group = {a: {b for b in ids if len(_parts(ids, links | {(a, b)})) == len(_parts(ids, links))} for a in ids}
    found = set()
    for a, b in links:
        parts = _parts(group[a], links - {(a, b)})
        if len(parts) > 1:
            found.add(("route", a, b, sum(parts[:-1])))
    for a in ids:
        parts = _parts(group[a] - {a}, {link for link in links if a not in link})
        if len(parts) > 1:
            found.add(("airport", a, "", sum(parts[:-1])))
    return found


@pytest.mark.parametrize("seed, airports, routes", [(1, 14, 16), (2, 24, 26), (3, 20, 30), (4, 30, 24)])
def test_critical_routes(spark, seed, airports, routes):
    rows = _routes(seed, airports, routes)
    found = critical_routes(spark.createDataFrame(rows, "src string, dst string"), Scratch(spark, "test")).collect()
    assert {tuple(r) for r in found} == _splits(rows) and len(found) == len(set(found))


def test_critical_routes_of_a_long_ring_with_a_tail(spark):
    ring = [(f"r{i:02}", f"r{(i + 1) % 15:02}") for i in range(15)]
    rows = [*ring, ("r07", "t1"), ("t2", "t1"), ("r07", "t1")]
    found = critical_routes(spark.createDataFrame(rows, "src string, dst string"), Scratch(spark, "test")).collect()
    assert {tuple(r) for r in found} == {("route", "r07", "t1", 2), ("route", "t1", "t2", 1), ("airport", "r07", "", 2), ("airport", "t1", "", 1)}


def test_rotations(spark):
    """Made-up flights of two aircraft, in the order they are flown."""
    columns = "TailNum string, DayofMonth int, Origin string, Dest string, CRSDepTime string, CRSArrTime string, DepDelay string, ArrDelay string, Cancelled string"
    rows = [
        ("N1", 1, "A", "B", "800", "900", "0", "45", "0"), ("N1", 1, "B", "C", "930", "1000", "20", "40", "0"), ("N1", 1, "C", "C", "1030", "1100", "50", "NA", "0"),
        ("N1", 1, "C", "A", "1100", "1200", "5", "0", "0"), ("N1", 1, "B", "A", "1300", "1400", "9", "0", "0"), ("N1", 1, "A", "B", "2330", "30", "0", "0", "0"),
        ("N1", 2, "B", "A", "30", "100", "3", "0", "0"), ("N2", 1, "B", "C", "930", "1000", "20", "40", None),
    ]
    left_out = [(t, *rows[0][1:]) for t in (None, "", "NA", "000")] + [("N1", 1, "B", "C", "920", "925", "0", "0", "1")]
    repeated = [(*rows[0][:6], "0", "12", "0")]
    frame = spark.createDataFrame([*rows[::-1], *left_out, *repeated], columns).withColumns({"Year": F.lit(2008), "Month": F.lit(1), "Diverted": F.lit("0")})
    found = aircraft_rotations(frame).orderBy("tail", "departs").collect()
    assert [(r.leg, r.inherited, r.chain) for r in found] == [(1, 0, 0), (2, 15, 1), (3, 10, 2), (4, 0, 0), (1, 0, 0), (2, 0, 0), (3, 0, 0), (1, 0, 0)]
    assert found[5].arrives == found[6].departs


def _modularity(rows, group):
    inside, ends, m = Counter(), Counter(), sum(n for *_, n in rows)
    for a, b, n in rows:
        inside[group[a]] += n * (group[a] == group[b])
        ends[group[a]] += n
        ends[group[b]] += n
    return sum(inside[g] / m - (ends[g] / 2 / m) ** 2 for g in ends)


def test_communities_of_two_rings(spark):
    rows = [(f"{r}{i}", f"{r}{j}", 5) for r in "ab" for i in range(6) for j in range(i)] + [("a0", "b0", 1)]
    found = communities(spark.createDataFrame(rows, "src string, dst string, flights long"), Scratch(spark, "test")).collect()
    assert {tuple(r) for r in found} == {(f"{r}{i}", f"{r}0", 6) for r in "ab" for i in range(6)}


@pytest.mark.parametrize("hour", [0, 9])
def test_earliest_arrivals(spark, hour):
    rng = random.Random(hour)
    clock = lambda: rng.randrange(24) * 100 + rng.randrange(60)
    rows = [(2008, 1, rng.choice([1, 2, 31]), *rng.sample("ABCDEFGH", 2), str(clock()), rng.choice([str(clock()), "2400"])) for _ in range(250)]
    odd = [(2008, 2, 30, "A", "B", "100", "200"), (2008, 1, 1, "A", "X", "1260", "1400"), (2008, 1, 1, "A", "Y", "NA", "1400"), (2008, 1, 1, "A", None, "100", "200")]
    frame = spark.createDataFrame([*rows, *rows[:9], *odd], "Year int, Month int, DayofMonth int, Origin string, Dest string, CRSDepTime string, CRSArrTime string")
    minute = lambda t: int(t) // 100 * 60 + int(t) % 100
    expected = {}
    for day in {r[2] for r in rows}:
        legs = [(a, b, minute(d), minute(e) + 1440 * (int(e) < int(d))) for _, _, on, a, b, d, e in rows if on == day]
        best, before = {"A": 60 * hour - 30}, None
        while best != before:
            before = dict(best)
            for a, b, leaves, arrives in legs:
                if b != "A" and a in best and leaves >= best[a] + 30:
                    best[b] = min(best.get(b, arrives), arrives)
        expected |= {(day, a): t for a, t in best.items() if a != "A"}
    found = earliest_arrivals(frame, Scratch(spark, "test"), "A", hour).collect()
    assert {(r.flight_date.day, r.id): r.arrival for r in found} == expected and len(found) == len(expected)


def _stored_rows(spark, scratch):
    """Rows of each table that a scratch space holds."""
    return [spark.read.parquet(folder).count() for folder in glob.glob(f"{scratch.root.removeprefix('file:')}/*")]


def test_many_changes_store_flights_once(spark):
    rows = [(2008, 1, 1, f"A{i:02}", f"A{i + 1:02}", f"{i}00", f"{i}20") for i in range(20)]
    frame = spark.createDataFrame(rows, "Year int, Month int, DayofMonth int, Origin string, Dest string, CRSDepTime string, CRSArrTime string")
    scratch = Scratch(spark, "test")
    found = earliest_arrivals(frame, scratch, "A00").collect()
    assert {r.id: r.arrival for r in found} == {f"A{i + 1:02}": 60 * i + 20 for i in range(20)}
    assert _stored_rows(spark, scratch) == [20]


def test_rebooking_looks_through_few_flights(spark):
    """Airports with many ways between them: what is stored grows with the flights, not with trips times airports of change."""
    rng = random.Random(5)
    vias = [f"V{i:02}" for i in range(60)]
    flight = lambda a, b, lost="0": (2008, rng.choice([1, 1, 1, 2, 12]), rng.randint(1, 28), a, b, f"{rng.randrange(22)}{rng.randrange(10, 60)}", f"{rng.randrange(1, 24)}{rng.randrange(10, 60)}", lost, "0")
    rows = [f for v in vias for f in (flight("A", v), flight("A", v), flight(v, "B"), flight(v, "B"))]
    rows += [flight("A", "B") for _ in range(3)] + [flight("A", "B", "1") for _ in range(110)] + [flight("B", "V00", "1"), flight("V01", "A", "1")]
    frame = spark.createDataFrame(rows, "Year int, Month int, DayofMonth int, Origin string, Dest string, CRSDepTime string, CRSArrTime string, Cancelled string, Diverted string")

    minute = lambda t: timedelta(minutes=int(t) // 100 * 60 + int(t) % 100)
    timed = [(a, b, datetime(y, m, d) + minute(s), datetime(y, m, d) + minute(e) + timedelta(days=int(e) < int(s)), lost) for y, m, d, a, b, s, e, lost, _ in rows]
    legs, expected = [f for f in timed if f[4] == "0"], {}
    for a, b, departs, arrives, lost in timed:
        if lost == "1":
            ways = [(f[3], 0) for f in legs if f[:2] == (a, b) and f[2] >= departs]
            ways += [(g[3], 1) for f in legs if f[0] == a and f[2] >= departs for g in legs if g[:2] == (f[1], b) and g[2] >= f[3] + timedelta(minutes=30)]
            arrival, changes = min(ways, default=(None, None))
            expected[a, b, str(departs), str(arrives)] = (arrival and str(arrival), changes)
    scratch = Scratch(spark, "test")
    found = rebookings(frame, scratch)
    found = found.select(*(F.col(c).cast("string") if c in ("departs", "arrives", "new_arrival") else c for c in found.columns)).collect()
    assert {(r.origin, r.dest, r.departs, r.arrives): (r.new_arrival, r.changes) for r in found} == expected
    assert sum(_stored_rows(spark, scratch)) < 4 * len(rows)


def test_missed_connections_are_counted_without_pairs(spark):
    # Made-up flights of a busy hub around midnight, some repeated.
    rng = random.Random(4)
    flights = []
    for k in range(500):
        way = ("HUB", f"A{k % 7}") if rng.random() < 0.5 else (f"A{k % 7}", "HUB")
        leaves, lasts = rng.randrange(1440), rng.randrange(30, 300)
        flights.append((*way, rng.randint(1, 3), leaves, leaves + lasts, *(rng.choice(["NA", "0", "-9", "45", "170", "99999999999999999999"]) for _ in "io"), *(rng.choice("00001") for _ in "cd")))
    flights += flights[:40]
    hhmm = lambda minute: str(minute % 1440 // 60 * 100 + minute % 60)
    rows = [("2008", "2", str(day), hhmm(a), hhmm(b), src, dst, late_out, late_in, c, d) for src, dst, day, a, b, late_out, late_in, c, d in flights]
    table = spark.createDataFrame(rows, "Year string, Month string, DayofMonth string, CRSDepTime string, CRSArrTime string, Origin string, Dest string, DepDelay string, ArrDelay string, Cancelled string, Diverted string")

    late = lambda text: 0 if text == "NA" else int(text)
    expected = defaultdict(lambda: [0, 0])
    for src, via, day, _, lands, _, late_in, c, d in flights:
        for start, dst, on, leaves, _, late_out, _, gone, _ in flights:
            wait = on * 1440 + leaves - day * 1440 - lands
            if via == start and src != dst and 30 <= wait <= 180:
                expected[via][0] += 1
                expected[via][1] += "1" in (c, d, gone) or wait + max(-10**12, min(10**12, late(late_out))) - max(-10**12, min(10**12, late(late_in))) < 30
    found = missed_connections(table)
    assert {r.id: [r.connections, r.missed] for r in found.collect()} == expected and expected["HUB"][1] > 1000
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_hub_reach_in_small_tables(spark, monkeypatch):
    monkeypatch.setattr(hubs, "ROUTES", 40)
    monkeypatch.setattr(hubs, "TABLE", 64)
    rows = [r for r in set(_routes(6, 40, 150)) if r[0] != r[1]]
    ways = defaultdict(set)
    for a, b in rows:
        ways[a].add(b)
    found = hubs.hub_connectivity(spark.createDataFrame([(*r, 1) for r in rows], "src string, dst string, flights bigint"), Scratch(spark, "test"))
    paths = {h: sum(a != b for a, via in rows if via == h for b in ways[h]) for h in {b for _, b in rows}}
    expected = {h: (len(set().union(ways[h], *(ways[v] for v in ways[h])) - {h}), n) for h, n in paths.items() if n}
    assert {r.id: (r.reachable, r.paths) for r in found.collect()} == expected
    assert "bitmap" not in found._jdf.queryExecution().optimizedPlan().toString()
