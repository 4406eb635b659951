"""Global 1-based positions without a single-partition window.

A window with no partition clause moves every row into one task. Instead the
rows are range-partitioned by the sort order, numbered inside each partition
and shifted by the sizes of the partitions before them. The numbered rows are
materialised first, so both uses see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroplex.session import Scratch

_ROW_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def with_position(df: DataFrame, order: list[Column], scratch: Scratch,
                  name: str = "position") -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (distinct, no gaps)."""
    tagged = (df.orderBy(*order)
              .withColumn("__part", F.spark_partition_id())
              .withColumn("__seq", F.monotonically_increasing_id()))
    tagged = scratch.save(tagged, "ordered")
    # One row per partition: the offsets table is bounded by the partition count.
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    within = F.col("__seq") - F.shiftleft(F.col("__part").cast("bigint"), _ROW_BITS)
    return (tagged.join(F.broadcast(offsets), "__part")
            .withColumn(name, (F.col("__off") + within + 1).cast("bigint"))
            .drop("__part", "__seq", "__off"))


def rank_by_value(df: DataFrame, scratch: Scratch, value: str = "value",
                  key: str = "id") -> DataFrame:
    """Position by ``value`` descending, ties by ``key`` ascending."""
    return with_position(df, [F.col(value).desc(), F.col(key).asc()], scratch)


def rank_within_groups(df: DataFrame, group_cols: list[str], value: str = "value",
                       key: str = "id", name: str = "position") -> DataFrame:
    """Position inside each group (value descending, ties by key).

    Each group is one window partition: used for per-month or per-weekday
    rankings, where a group holds one row per airport of that group.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(value).desc(), F.col(key).asc())
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))
