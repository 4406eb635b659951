"""Small helpers for jobs that write intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from aeroplex.session import shuffles_freed


def scratch(spark: SparkSession) -> str:
    """A new folder name below ``spark.checkpoint.dir``, which every executor can read.

    Only a local session without that setting gets a folder of its own machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="corpus-")
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base}/{uuid.uuid4().hex}"


def stored(frame: DataFrame) -> DataFrame:
    """The rows written as Parquet to shared storage and read back.

    Later steps start from these files, also after executors are lost, and
    nothing before them is computed again.
    """
    spark = frame.sparkSession
    path = scratch(spark)
    with shuffles_freed(spark):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def lent(frame: DataFrame) -> Iterator[DataFrame]:
    """A stored table for the steps inside; its files are deleted afterwards."""
    spark = frame.sparkSession
    path = scratch(spark)
    with shuffles_freed(spark):
        frame.write.parquet(path)
    try:
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
