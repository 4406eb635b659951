"""Keeping a flights table current as CSV deliveries land.

A delivery is the set of landed lines sharing ``file`` and ``delivered_at``.
Deliveries apply in ``delivered_at`` order; applying one replaces every row
previously loaded from its file by its own accepted lines.

Storage layout under one state folder:

* ``flights/``: the loaded rows, partitioned by ``file``. A batch writes with
  dynamic partition overwrite, so it rewrites only the files it touches. A
  delivery without accepted lines leaves a marker row in its partition, so it
  still replaces what the file held before; readers drop the markers.
* ``quarantine/``: rejected lines of the applied deliveries, also by file.
* ``degree_contrib/``: with ``track_degrees``, each file's arrivals and
  departures per airport. The current counts are their sums, so replacing a
  file's part is all that a re-delivery takes.
* ``applied/``: one small table per committed batch listing the deliveries
  it applied (or skipped as older than what the file already holds), each with
  its number of lines. If more lines of a delivery arrive later, it counts as
  new and replaces the part that was loaded.

A batch writes its data first and its log entry last. A restart after a
failure recomputes the same batch from the log and overwrites the same
partitions with the same rows, so no delivery is applied twice or skipped.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroplex.schemas import FLIGHT_COLUMNS
from aeroplex.sources.csv_lines import (
    FLIGHT_PREFIX,
    accepted_flight_rows,
    classify_flight_lines,
    rejected_lines,
)

LOG_SCHEMA = "file string, delivered_at timestamp, lines bigint, batch bigint, replaced boolean"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


@dataclass
class DeliveryStore:
    spark: SparkSession
    root: str
    track_degrees: bool = False

    @property
    def flights_path(self) -> str:
        return f"{self.root.rstrip('/')}/flights"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    @property
    def log_path(self) -> str:
        return f"{self.root.rstrip('/')}/applied"

    def applied(self) -> DataFrame:
        if not _exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def flights(self) -> DataFrame:
        """The current table: file, line_no, delivered_at and 29 flight columns."""
        cols = ["file", "line_no", "delivered_at", *FLIGHT_COLUMNS]
        if not _exists(self.spark, self.flights_path):
            return self.spark.createDataFrame([], _table_schema())
        return (self.spark.read.parquet(self.flights_path)
                .where(~F.col("_marker")).select(*cols))

    def quarantine(self) -> DataFrame:
        if not _exists(self.spark, self.quarantine_path):
            return self.spark.createDataFrame([], "file string, line_no bigint, line string, reason string")
        return (self.spark.read.parquet(self.quarantine_path)
                .where(~F.col("_marker")).select("file", "line_no", "line", "reason"))

    def next_batch(self) -> int:
        last = self.applied().agg(F.max("batch")).first()[0]
        return 0 if last is None else int(last) + 1

    def apply(self, lines: DataFrame) -> int:
        """Apply every delivery in ``lines`` not applied yet; returns deliveries applied.

        ``lines`` must hold all lines landed so far of the deliveries it names.
        """
        spark = self.spark
        flight_lines = lines.where(F.col("file").startswith(FLIGHT_PREFIX))
        deliveries = flight_lines.groupBy("file", "delivered_at").agg(F.count(F.lit(1)).alias("lines"))
        log = self.applied()
        held = log.groupBy("file").agg(F.max("delivered_at").alias("held_at"))
        known = log.groupBy("file", "delivered_at").agg(F.max("lines").alias("known"))
        pending = (deliveries.join(known, ["file", "delivered_at"], "left")
                   .where(F.col("known").isNull() | (F.col("lines") > F.col("known"))).drop("known"))
        # Deliveries in delivered_at order: for each file only the latest
        # pending one decides its rows, and only if no newer one is held.
        newest = pending.groupBy("file").agg(F.max("delivered_at").alias("delivered_at"))
        winners = (newest.join(held, "file", "left")
                   .where(F.col("held_at").isNull() | (F.col("delivered_at") >= F.col("held_at")))
                   .select("file", "delivered_at"))
        batch = self.next_batch()
        scratch_winners = f"{self.root.rstrip('/')}/_staging/{batch}-{uuid.uuid4().hex}"
        winners.write.parquet(scratch_winners)
        winners = spark.read.parquet(scratch_winners)
        if winners.isEmpty():
            n_pending = pending.count()
            if n_pending:
                self._log(pending, winners, batch)
            return 0

        chosen = flight_lines.join(winners, ["file", "delivered_at"], "left_semi")
        classified = classify_flight_lines(chosen)
        rows = accepted_flight_rows(classified).withColumn("_marker", F.lit(False))
        markers = (winners.select("file", "delivered_at")
                   .select("file", F.lit(None).cast("bigint").alias("line_no"), "delivered_at",
                           *[F.lit(None).cast("int" if c in FLIGHT_COLUMNS[:4] else "string").alias(c)
                             for c in FLIGHT_COLUMNS],
                           F.lit(True).alias("_marker")))
        table = rows.unionByName(markers)
        rejected = (rejected_lines(classified).withColumn("_marker", F.lit(False))
                    .unionByName(winners.select("file", F.lit(None).cast("bigint").alias("line_no"),
                                                F.lit(None).cast("string").alias("line"),
                                                F.lit(None).cast("string").alias("reason"),
                                                F.lit(True).alias("_marker"))))
        if self.track_degrees:
            self._replace_degrees(rows, winners)
        with _dynamic_overwrite(spark):
            _by_file(table).write.mode("overwrite").partitionBy("file").parquet(self.flights_path)
            _by_file(rejected).write.mode("overwrite").partitionBy("file").parquet(self.quarantine_path)
        self._log(pending, winners, batch)
        return winners.count()

    # --- per-airport arrival and departure counts -------------------------------

    @property
    def contrib_path(self) -> str:
        return f"{self.root.rstrip('/')}/degree_contrib"

    def degrees(self) -> DataFrame:
        """Current ``(id, arrivals, departures, degree)``: the sums over all files."""
        if not _exists(self.spark, self.contrib_path):
            return self.spark.createDataFrame([], "id string, arrivals bigint, departures bigint, degree bigint")
        return (self.spark.read.parquet(self.contrib_path).where(F.col("id").isNotNull())
                .groupBy("id").agg(F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures"))
                .withColumn("degree", F.col("arrivals") + F.col("departures")))

    def _replace_degrees(self, rows: DataFrame, winners: DataFrame) -> None:
        """Puts the winners' counts in place of what their files held before."""
        markers = winners.select("file", F.lit(None).cast("string").alias("id"),
                                 F.lit(None).cast("bigint").alias("arrivals"),
                                 F.lit(None).cast("bigint").alias("departures"))
        parts = degree_contributions(rows).select("file", "id", "arrivals", "departures").unionByName(markers)
        with _dynamic_overwrite(self.spark):
            parts.repartition("file").write.mode("overwrite").partitionBy("file").parquet(self.contrib_path)

    def _log(self, pending: DataFrame, winners: DataFrame, batch: int) -> None:
        flagged = (pending.join(winners.withColumn("replaced", F.lit(True)), ["file", "delivered_at"], "left")
                   .select("file", "delivered_at", "lines", F.lit(batch).cast("bigint").alias("batch"),
                           F.coalesce("replaced", F.lit(False)).alias("replaced")))
        flagged.write.mode("overwrite").parquet(f"{self.log_path}/batch={batch}")


LINES_PER_PART = 1_000_000


def _by_file(df: DataFrame) -> DataFrame:
    """Cluster rows by file for a partitioned write, a large file's by ranges of its lines."""
    return df.repartition("file", F.floor(F.coalesce("line_no", F.lit(0)) / LINES_PER_PART))


class _dynamic_overwrite:
    """Overwrite only the partitions a write touches, for the duration of a block."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self):
        self.before = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", self.before)


def _table_schema() -> str:
    cols = ", ".join(f"{c} {'int' if c in FLIGHT_COLUMNS[:4] else 'string'}" for c in FLIGHT_COLUMNS)
    return f"file string, line_no bigint, delivered_at timestamp, {cols}"


def degree_contributions(flights: DataFrame) -> DataFrame:
    """Arrivals and departures per (file, code) of loaded rows with both endpoints."""
    e = flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    sides = F.explode(F.array(
        F.struct(F.col("Origin").alias("id"), F.lit(0).cast("bigint").alias("a"), F.lit(1).cast("bigint").alias("d")),
        F.struct(F.col("Dest").alias("id"), F.lit(1).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("d"))))
    return (e.select("file", sides.alias("s"))
            .groupBy("file", F.col("s.id").alias("id"))
            .agg(F.sum("s.a").alias("arrivals"), F.sum("s.d").alias("departures")))
