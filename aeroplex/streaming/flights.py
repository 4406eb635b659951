"""Streaming jobs over flight rows as they arrive.

Every job reads a folder (or glob) of parquet files with the fixed flight
schema as a stream, keeps its state in Spark's checkpoint under
``state_dir`` and writes results exactly once, so a stopped job restarts
where it left off without counting a row twice or missing one.

``trigger`` defaults to ``availableNow``: process everything present and stop.
Pass ``{"processingTime": "1 minute"}`` to keep a job running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeroplex.functions.dates import flight_date
from aeroplex.operators.filters import RouteFilter
from aeroplex.operators.graph import airports_by_code, attach_airports, flight_edges
from aeroplex.operators.pagerank import delta_pagerank
from aeroplex.operators.ranking import rank_by_value
from aeroplex.plans.routemaps import TRIPLET_COLUMNS
from aeroplex.schemas import FLIGHT_SCHEMA
from aeroplex.session import Scratch
from aeroplex.streaming.sinks import UpsertLog, path_exists

AVAILABLE_NOW = {"availableNow": True}


def read_flight_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FLIGHT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(query: StreamingQuery, trigger: dict) -> StreamingQuery:
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _upsert_stream(aggregated: DataFrame, log: UpsertLog, state_dir: str, name: str,
                   trigger: dict) -> StreamingQuery:
    query = (aggregated.writeStream.outputMode("update")
             .option("checkpointLocation", f"{state_dir.rstrip('/')}/{name}/checkpoint")
             .foreachBatch(lambda df, batch_id: log.write(df, batch_id))
             .trigger(**trigger).start())
    return _run(query, trigger)


def degree_counts(spark: SparkSession, source: str, state_dir: str,
                  trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running arrivals, departures and degree of every airport."""
    edges = flight_edges(read_flight_stream(spark, source, max_files_per_trigger))
    sides = F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).cast("bigint").alias("i"), F.lit(1).cast("bigint").alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).cast("bigint").alias("i"), F.lit(0).cast("bigint").alias("o"))))
    counts = (edges.select(sides.alias("e")).groupBy(F.col("e.id").alias("id"))
              .agg(F.sum("e.i").alias("in_degree"), F.sum("e.o").alias("out_degree")))
    log = UpsertLog(spark, f"{state_dir.rstrip('/')}/degree_counts/result", ["id"],
                    ["in_degree", "out_degree"], "id string, in_degree bigint, out_degree bigint")
    _upsert_stream(counts, log, state_dir, "degree_counts", trigger)
    return log.current().withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def route_counts(spark: SparkSession, source: str, state_dir: str,
                 trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running flight count of every directed route."""
    edges = flight_edges(read_flight_stream(spark, source, max_files_per_trigger))
    counts = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("flights"))
    log = UpsertLog(spark, f"{state_dir.rstrip('/')}/route_counts/result", ["src", "dst"], ["flights"],
                    "src string, dst string, flights bigint")
    _upsert_stream(counts, log, state_dir, "route_counts", trigger)
    return log.current()


def daily_departures(spark: SparkSession, source: str, state_dir: str,
                     trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None) -> DataFrame:
    """Departures per origin and flight date; late rows update their own date."""
    edges = flight_edges(read_flight_stream(spark, source, max_files_per_trigger))
    dated = edges.select(F.col("src").alias("origin"), flight_date().alias("flight_date")) \
        .where(F.col("flight_date").isNotNull())
    counts = dated.groupBy("origin", "flight_date").agg(F.count(F.lit(1)).alias("departures"))
    log = UpsertLog(spark, f"{state_dir.rstrip('/')}/daily_departures/result", ["origin", "flight_date"],
                    ["departures"], "origin string, flight_date date, departures bigint")
    _upsert_stream(counts, log, state_dir, "daily_departures", trigger)
    return log.current()


def late_flight_drop(spark: SparkSession, source: str, state_dir: str, lateness: str = "2 days",
                     trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily route counts by flight date, closing a day once rows are ``lateness`` past it.

    A day is closed when an earlier batch had flights ``lateness`` after it; days up to
    1970-01-01 always are. Rows that arrive for a closed day are discarded, so its counts
    never change again.

    Each batch adds its own counts to a table, and they are summed when it is read. So
    nothing is kept in memory between batches but the latest date, however many routes
    are flown on the open days. A batch that is repeated replaces its own folders.
    """
    root = f"{state_dir.rstrip('/')}/late_flight_drop"
    edges = flight_edges(read_flight_stream(spark, source, max_files_per_trigger))
    dated = edges.select(flight_date().alias("flight_date"), "src", "dst").where(F.col("flight_date").isNotNull())

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        closed = 0  # seconds since 1970
        if path_exists(session, f"{root}/latest"):
            earlier = session.read.schema("latest date, batch_id bigint").parquet(f"{root}/latest").where(F.col("batch_id") < batch_id)
            late = F.max("latest").cast("timestamp") - F.lit(lateness).cast("interval")
            closed = earlier.agg(F.greatest(F.lit(closed), late.cast("long"))).first()[0]
        counts = batch.where(F.col("flight_date").cast("timestamp").cast("long") > closed).groupBy("flight_date", "src", "dst").agg(F.count(F.lit(1)).alias("flights"))
        counts.write.mode("overwrite").parquet(f"{root}/counts/batch_id={batch_id}")
        added = session.read.schema(counts.schema).parquet(f"{root}/counts/batch_id={batch_id}")
        added.agg(F.max("flight_date").alias("latest")).write.mode("overwrite").parquet(f"{root}/latest/batch_id={batch_id}")

    _run(dated.writeStream.option("checkpointLocation", f"{root}/batches").foreachBatch(add).trigger(**trigger).start(), trigger)
    schema = "flight_date date, src string, dst string, flights bigint"
    if not path_exists(spark, f"{root}/counts"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/counts").groupBy("flight_date", "src", "dst").agg(F.sum("flights").alias("flights"))


def triplet_filter(spark: SparkSession, source: str, airport_master: DataFrame, flt: RouteFilter,
                   state_dir: str, trigger: dict = AVAILABLE_NOW,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving flights kept by fixed route-map filters, with both airport records.

    Bad filter parameters fail when ``flt`` is built, before the stream starts.
    The deduplicated airport records are written once before the stream
    starts, so each micro-batch joins a stored table of known size instead of
    re-aggregating the airport list.
    """
    records = Scratch(spark, "triplet-filter").save(airports_by_code(airport_master), "airports")
    edges = flight_edges(read_flight_stream(spark, source, max_files_per_trigger)).where(flt.edge_predicate())
    with_src = attach_airports(edges, "src", records, prefix="src_")
    both = attach_airports(with_src, "dst", records, prefix="dest_").where(flt.state_predicate())
    rows = both.select(*[F.col(c) for c in TRIPLET_COLUMNS[:14]],
                       F.col("Year").alias("year"), F.col("Month").alias("month"),
                       F.col("DayofMonth").alias("day_of_month"), F.col("DayOfWeek").alias("day_of_week"),
                       F.col("UniqueCarrier").alias("unique_carrier"), F.col("Origin").alias("origin"),
                       F.col("Dest").alias("dest"), F.col("Distance").alias("distance"))
    out = f"{state_dir.rstrip('/')}/triplet_filter/result"
    query = (rows.writeStream.outputMode("append").format("parquet")
             .option("path", out)
             .option("checkpointLocation", f"{state_dir.rstrip('/')}/triplet_filter/checkpoint")
             .trigger(**trigger).start())
    _run(query, trigger)
    return spark.read.schema(rows.schema).parquet(out)


def pagerank_refresh(spark: SparkSession, source: str, state_dir: str,
                     trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current PageRank ranking, recomputed after each micro-batch of flights.

    Route counts are kept as streaming state; after every batch the ranking
    of the routes seen so far is written under the batch id.
    """
    root = state_dir.rstrip("/") + "/pagerank_refresh"
    edges = flight_edges(read_flight_stream(spark, source, max_files_per_trigger))
    counts = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("flights"))
    routes_log = UpsertLog(spark, f"{root}/routes", ["src", "dst"], ["flights"],
                           "src string, dst string, flights bigint")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        routes_log.write(batch, batch_id)
        scratch = Scratch(spark, "pagerank-refresh")
        current = scratch.save(routes_log.current(), "routes")
        ranks = delta_pagerank(current, scratch, weight_col="flights").ranks
        ranked = rank_by_value(ranks, scratch).select("id", "value", "position")
        ranked.write.mode("overwrite").parquet(f"{root}/rankings/batch_id={batch_id}")

    query = (counts.writeStream.outputMode("update")
             .option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(refresh).trigger(**trigger).start())
    _run(query, trigger)
    rankings = spark.read.schema("id string, value double, position bigint, batch_id int").parquet(f"{root}/rankings")
    last = rankings.agg(F.max("batch_id")).first()[0]
    return rankings.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
