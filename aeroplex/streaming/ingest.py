"""Streaming ingest of landed CSV lines and streaming request dispatch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroplex.plans.requests import PARAMS, output_file, request_status
from aeroplex.sources.deliveries import DeliveryStore
from aeroplex.streaming.flights import AVAILABLE_NOW, _run
from aeroplex.streaming.sinks import UpsertLog

LINES_SCHEMA = "file string, line_no bigint, delivered_at timestamp, line string"
REQUESTS_SCHEMA = ("request_id bigint, submitted_at timestamp, command string, year string, month string, "
                   "day_of_month string, day_of_week string, state string, distance string")


def delivery_ingest(spark: SparkSession, source: str, state_dir: str, trigger: dict = AVAILABLE_NOW,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Load flight deliveries continuously as their lines land.

    Each micro-batch's lines are staged under its batch id. A delivery is
    taken as complete once a later delivery has landed, or when an
    ``availableNow`` run has consumed everything, and is then applied to a
    :class:`DeliveryStore`, which logs it, so that none applies twice. If more
    of its lines land after that, it is applied again as a whole.
    """
    root = state_dir.rstrip("/") + "/delivery_ingest"
    store = DeliveryStore(spark, f"{root}/store")
    staged_path = f"{root}/staged"
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.parquet(source)

    def stage_and_apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{staged_path}/batch_id={batch_id}")
        staged = spark.read.schema(LINES_SCHEMA + ", batch_id bigint").parquet(staged_path).drop("batch_id")
        newest = staged.agg(F.max("delivered_at")).first()[0]
        if newest is not None:
            store.apply(staged.where(F.col("delivered_at") < F.lit(newest)))

    query = (lines.writeStream.option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(stage_and_apply).trigger(**trigger).start())
    _run(query, trigger)
    if trigger.get("availableNow") or trigger.get("once"):
        from aeroplex.streaming.sinks import path_exists
        if path_exists(spark, staged_path):
            store.apply(spark.read.schema(LINES_SCHEMA + ", batch_id bigint").parquet(staged_path).drop("batch_id"))
    return store.flights()


def command_queue(spark: SparkSession, queue_dir: str):
    """An ``on_ok`` handler that starts ok requests by queueing them.

    Each batch's ok requests are written, with their filters, under its batch id
    (a replayed batch overwrites its own folder).
    :func:`aeroplex.plans.commands.run_queue` runs what waits there.
    """
    def enqueue(ok: DataFrame, batch_id: int) -> None:
        ok.select("request_id", "command", *PARAMS, "output").write.mode("overwrite").parquet(
            f"{queue_dir.rstrip('/')}/batch_id={batch_id}")
    return enqueue


def request_dispatch(spark: SparkSession, source: str, state_dir: str, trigger: dict = AVAILABLE_NOW,
                     max_files_per_trigger: int | None = None, on_ok=None) -> DataFrame:
    """Check requests as they are submitted; each batch's statuses are stored once.

    ``on_ok(batch_of_ok_requests, batch_id)`` starts the ok requests'
    commands once per committed batch; by default they go to a command
    queue under ``state_dir``.
    """
    if on_ok is None:
        on_ok = command_queue(spark, state_dir.rstrip("/") + "/request_dispatch/queue")
    root = state_dir.rstrip("/") + "/request_dispatch"
    reader = spark.readStream.schema(REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    checked = request_status(reader.parquet(source)).withColumn("output", output_file())
    log = UpsertLog(spark, f"{root}/result", ["request_id"], ["command", "status", "output"],
                    "request_id bigint, command string, status string, output string")

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        if on_ok is not None:
            on_ok(batch.where(F.col("status") == "ok"), batch_id)

    query = (checked.writeStream.option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(handle).trigger(**trigger).start())
    _run(query, trigger)
    return log.current()
