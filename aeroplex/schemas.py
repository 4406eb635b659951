"""Fixed schemas of the two inputs and of the parsed CSV tables.

Columns bind by position, never by header name, so these lists are the
single source of column order for the readers and the CSV line parser.
"""

from pyspark.sql import types as T

# On-time flight record: 29 columns in delivery order; the first four are int.
FLIGHT_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek",
    "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime",
    "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut",
    "Cancelled", "CancellationCode", "Diverted",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]
FLIGHT_INT_COLUMNS = FLIGHT_COLUMNS[:4]

FLIGHT_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c in FLIGHT_INT_COLUMNS else T.StringType())
     for c in FLIGHT_COLUMNS]
)

# Airport record: 7 columns; the CSV header names the last two lat, long.
AIRPORT_COLUMNS = ["iata", "airport", "city", "state", "country", "latitude", "longitude"]
AIRPORT_ATTRIBUTES = AIRPORT_COLUMNS[1:]

AIRPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c in ("latitude", "longitude") else T.StringType())
     for c in AIRPORT_COLUMNS]
)

# The record an endpoint gets when the airport list has no row for its code.
DEFAULT_AIRPORT = {"iata": "", "airport": "", "city": "", "state": "", "country": "",
                   "latitude": 0.0, "longitude": 0.0}

# Commands the analysis front end may submit, and the file each one writes.
COMMAND_OUTPUTS = {
    "pagerank": "pagerank.json",
    "inDegree": "indegree.json",
    "outDegree": "outdegree.json",
    "degree": "degree.json",
    "triangle": "triangle.json",
    "triplets": "graph.json",
    "numVertices": None,
    "numEdges": None,
}
