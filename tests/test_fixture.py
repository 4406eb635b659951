"""A ten-flight hand-made graph with every edge case the graph rules name.

The airports file has header names that differ from the columns, a quoted
comma, doubled quotes and an airport with no flights (BOS). The flights file
has an exact duplicate (flight 1), a reverse edge (2), a cancelled flight
(5), a blank distance (6), an airport with no arrivals (HNL), an unknown
airport with no departures (ZZZ), a non-numeric distance (8) and a
self-loop (9). All rows are made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest
from aeroplex.operators.graph import FlightGraph, endpoint_counts
from aeroplex.operators.triangles import triangle_counts, triangle_total
from aeroplex.plans import rankings, reports
from aeroplex.session import Scratch
from aeroplex.sources.tables import read_airports_csv, read_flights_csv

AIRPORTS_CSV = """iata,airport,city,state,country,lat,long
ATL,Atlanta Intl,Atlanta,GA,USA,33.64,-84.43
ORD,Chicago O'Hare,Chicago,IL,USA,41.98,-87.9
LAX,"Los Angeles, Intl",Los Angeles,CA,USA,33.94,-118.41
SFO,"San Francisco ""Bay"" Intl",San Francisco,CA,USA,37.62,-122.37
HNL,Honolulu Intl,Honolulu,HI,USA,21.32,-157.92
BOS,Boston Logan,Boston,MA,USA,42.36,-71.01
"""

HEADER = ("Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,FlightNum,"
          "TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,"
          "TaxiOut,Cancelled,CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,"
          "LateAircraftDelay")


def _flight(y, m, d, w, carrier, num, origin, dest, dist, cancelled="0", code="", diverted="0"):
    return (f"{y},{m},{d},{w},NA,900,NA,1000,{carrier},{num},N{num},NA,NA,NA,NA,NA,{origin},{dest},{dist},"
            f"NA,NA,{cancelled},{code},{diverted},NA,NA,NA,NA,NA")


FLIGHTS = [
    _flight(2008, 1, 3, 4, "DL", 1, "ATL", "ORD", 606),
    _flight(2008, 1, 3, 4, "DL", 1, "ATL", "ORD", 606),
    _flight(2008, 1, 4, 5, "UA", 2, "ORD", "ATL", 606),
    _flight(2008, 1, 6, 7, "UA", 3, "ORD", "LAX", 1745),
    _flight(2008, 2, 4, 1, "DL", 4, "LAX", "ATL", 1946),
    _flight(2008, 2, 29, 5, "UA", 5, "LAX", "SFO", 337, cancelled="1", code="B"),
    _flight(2008, 3, 3, 1, "UA", 6, "SFO", "ORD", ""),
    _flight(2007, 12, 31, 1, "HA", 7, "HNL", "LAX", 2556),
    _flight(2008, 1, 3, 4, "DL", 8, "ATL", "ZZZ", "NA"),
    _flight(2008, 3, 3, 1, "UA", 9, "SFO", "SFO", 0, diverted="1"),
]


@pytest.fixture(scope="module")
def fixture_dir(tmp_path_factory):
    root = tmp_path_factory.mktemp("fixture")
    (root / "airports.csv").write_text(AIRPORTS_CSV)
    (root / "flights.csv").write_text(HEADER + "\n" + "\n".join(FLIGHTS) + "\n")
    (root / "empty.csv").write_text(HEADER + "\n")
    return root


@pytest.fixture(scope="module")
def graph(spark, fixture_dir):
    flights = read_flights_csv(spark, str(fixture_dir / "flights.csv"))
    airports = read_airports_csv(spark, str(fixture_dir / "airports.csv"))
    return FlightGraph.from_tables(flights, airports)


def _by_id(df, value="value"):
    return {r["id"]: r[value] for r in df.collect()}


def test_csv_readers_bind_by_position(spark, fixture_dir):
    airports = read_airports_csv(spark, str(fixture_dir / "airports.csv"))
    rows = {r.iata: r for r in airports.collect()}
    assert rows["LAX"].airport == "Los Angeles, Intl"
    assert rows["SFO"].airport == 'San Francisco "Bay" Intl'
    assert rows["HNL"].longitude == pytest.approx(-157.92)
    flights = read_flights_csv(spark, str(fixture_dir / "flights.csv"))
    assert flights.count() == 10
    assert read_flights_csv(spark, str(fixture_dir / "empty.csv")).count() == 0


def test_sizes(graph):
    assert graph.vertex_ids.count() == 6
    assert graph.edges.count() == 10
    assert graph.routes.count() == 9
    assert triangle_total(graph.routes).first()["triangles"] == 2


def test_degrees_and_triangles(graph):
    counts = {r.id: (r.in_degree, r.out_degree, r.degree) for r in endpoint_counts(graph.edges).collect()}
    assert counts == {"ATL": (2, 3, 5), "HNL": (0, 1, 1), "LAX": (2, 2, 4), "ORD": (3, 2, 5),
                      "SFO": (2, 2, 4), "ZZZ": (1, 0, 1)}
    tri = _by_id(triangle_counts(graph.routes))
    assert tri == {"ATL": 1, "LAX": 2, "ORD": 2, "SFO": 1}


def test_degree_ranking_with_records(spark, graph):
    scratch = Scratch(spark, "fixture-rank")
    ranked = rankings.degree_ranking(graph, "total", scratch).orderBy("position").collect()
    assert [r.id for r in ranked] == ["ATL", "ORD", "LAX", "SFO", "HNL", "ZZZ"]
    assert [r.position for r in ranked] == [1, 2, 3, 4, 5, 6]
    zzz = ranked[-1]
    assert (zzz.iata, zzz.airport, zzz.state, zzz.latitude, zzz.longitude) == ("", "", "", 0.0, 0.0)


def test_summary(graph):
    row = reports.graph_summary(graph).first().asDict()
    assert row == {"vertices": 6, "edges": 10, "routes": 9, "undirected_edges": 7, "self_loop_edges": 1,
                   "source_vertices": 1, "sink_vertices": 1, "unknown_vertices": 1, "triangles": 2}


def test_odd_single_rows(spark):
    """Colliding hash codes, a null endpoint, a null city and a repeated code."""
    flights = spark.createDataFrame(
        [(2008, 1, 1, 2, "SFO", "SG0", "1"), (2008, 1, 1, 2, None, "SFO", "1"),
         (2008, 1, 1, 2, "SG0", "SFO", "1")],
        "Year int, Month int, DayofMonth int, DayOfWeek int, Origin string, Dest string, Distance string")
    airports = spark.createDataFrame(
        [("SFO", "B name", None, "CA", "USA", 1.0, 2.0), ("SFO", "A name", "X", "CA", "USA", 3.0, 4.0),
         ("SG0", "Other", None, "ZZ", "USA", None, 5.0)],
        "iata string, airport string, city string, state string, country string, latitude double, longitude double")
    g = FlightGraph.from_tables(flights, airports)
    assert sorted(r.id for r in g.vertex_ids.collect()) == ["SFO", "SG0"]
    assert g.edges.count() == 2
    recs = {r.id: r for r in g.vertices.collect()}
    assert recs["SFO"].airport == "A name"
    assert recs["SG0"].city is None and recs["SG0"].latitude is None


def test_csv_file_sources_in_a_folder(spark, tmp_path):
    """The flights reader takes a folder of delivered files as well."""
    folder = tmp_path / "ontime"
    folder.mkdir()
    (folder / "a.csv").write_text(HEADER + "\n" + FLIGHTS[0] + "\n")
    (folder / "b.csv").write_text(HEADER + "\n" + FLIGHTS[1] + "\n" + FLIGHTS[2] + "\n")
    assert read_flights_csv(spark, str(folder)).count() == 3
    assert os.path.isdir(folder)
