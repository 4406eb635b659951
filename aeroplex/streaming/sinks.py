"""Exactly-once result tables for streaming aggregations.

An aggregation in update mode emits, per micro-batch, the keys whose value
changed with their new value. ``UpsertLog`` stores each batch's rows in a
folder named by the batch id, overwriting it when a batch is replayed after a
restart, so a replay can never add rows twice. Reading takes, per key, the
row of the highest batch: ``max_by`` aggregates map-side, so a hot key never
collects its history in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


@dataclass
class UpsertLog:
    spark: SparkSession
    root: str
    keys: list[str]
    values: list[str]
    schema: str

    def write(self, batch: DataFrame, batch_id: int) -> None:
        (batch.select(*self.keys, *self.values)
         .write.mode("overwrite").parquet(f"{self.root.rstrip('/')}/batch_id={batch_id}"))

    def current(self) -> DataFrame:
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema)
        log = self.spark.read.parquet(self.root)
        latest = F.max_by(F.struct(*self.values), F.col("batch_id")).alias("v")
        return (log.groupBy(*self.keys).agg(latest)
                .select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in self.values]))
