"""Session construction and the shared scratch space for multi-step jobs.

Iterative jobs (PageRank, breadth-first search, ranking positions) cut their
lineage by writing each step as a table under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so a step
survives the loss of the executor that wrote it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "aeroplex",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session. Only a local-mode session without one gets a fresh
    folder of its own, because there every task runs on this machine.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
    if current:
        return current
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder all executors share; "
            "iterative jobs write their steps there")
    local = tempfile.mkdtemp(prefix="aeroplex-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir()


#: With it, Spark deletes a query's shuffle files when the query ends, not when its plan happens to be collected as garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that end inside leave no shuffle files. Only for results that are written: nothing else may read their shuffles again."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)


class Scratch:
    """A run-private folder under the checkpoint dir for materialised steps."""

    def __init__(self, spark: SparkSession, label: str = "run"):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._n = 0
        self._written: list[str] = []

    def path(self, name: str) -> str:
        self._n += 1
        return f"{self.root}/{self._n:05d}-{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as parquet and read it back: lineage ends here and the
        planner sees the true size of the step."""
        target = self.path(name)
        with shuffles_freed(self.spark):
            df.write.mode("errorifexists").parquet(target)
        self._written.append(target)
        return self.spark.read.parquet(target)

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables this scratch space wrote, once nothing reads them any more.

        Only folders created by :meth:`save` of this object are removed.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            for location in table.inputFiles():
                folder = location.rsplit("/", 1)[0]
                owned = [w for w in self._written if folder.rstrip("/").endswith(w.split(":", 1)[-1].rstrip("/"))]
                for w in owned:
                    path = jvm.org.apache.hadoop.fs.Path(w)
                    path.getFileSystem(conf).delete(path, True)
                    self._written.remove(w)
