"""How well each airport connects others: reach within two flights, and changes of flight."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroplex.operators.graph import vertex_ids
from aeroplex.operators.ranking import with_position
from aeroplex.session import Scratch


#: Routes whose starts one task looks at, bytes of its table of airports reached by one flight, and bytes merged at once.
ROUTES, TABLE, MERGED = 1_000_000, 1 << 28, 1 << 25


def _reached(width: int):
    def reached(first: pd.DataFrame, onward: pd.DataFrame) -> pd.DataFrame:
        """For each start, how many of ``width`` airports are reached through the ends of its routes.

        Airports are bits: one row for each stop, and a start's stops are merged.
        """
        stops, stop = np.unique(onward["src"].to_numpy(), return_inverse=True)
        row = -(-width // 64) * 8  # bytes
        place = stop * np.int64(row) + (onward["dst"].to_numpy() % width >> 3)
        order = np.argsort(place)
        place, bit = place[order], np.left_shift(1, onward["dst"].to_numpy()[order] % width & 7).astype("uint8")
        new = np.flatnonzero(np.diff(place, prepend=-1))
        table = np.zeros((len(stops), row), "uint8")
        if len(new):
            table.reshape(-1)[place[new]] = np.bitwise_or.reduceat(bit, new)
        table = table.view("uint64")

        first = first[first["dst"].isin(stops)].sort_values("src")
        starts, start = np.unique(first["src"].to_numpy(), return_inverse=True)
        via = np.searchsorted(stops, first["dst"].to_numpy())
        found = np.zeros((len(starts), table.shape[1]), "uint64")
        step = max(1, MERGED // row)
        for part in (slice(at, at + step) for at in range(0, len(start), step)):
            new = np.flatnonzero(np.diff(start[part], prepend=-1))
            found[start[part][new]] |= np.bitwise_or.reduceat(table[via[part]], new, axis=0)
        return pd.DataFrame({"number": starts, "n": np.bitwise_count(found).sum(axis=1, dtype="int64")})

    return reached


def hub_connectivity(routes: DataFrame, scratch: Scratch) -> DataFrame:
    """For each airport where a two-flight path changes: ``reachable``, ``paths`` and its ``share`` of all paths.

    Paths are counted from arrivals times departures, less the returns to where
    a path began. Airports are numbered, so that the ones reached are bits: a hub's
    neighbours are merged, never paired. Each task merges for some starts and some of
    the airports reached, as many as fit in ``TABLE`` bytes however large the network is.
    """
    routes = scratch.save(routes.where(F.col("src") != F.col("dst")), "routes")
    back = routes.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("flights").alias("returning"))
    both = routes.join(back, ["src", "dst"], "left")
    leaving = both.groupBy(F.col("src").alias("id")).agg(
        F.sum("flights").alias("departures"), F.coalesce(F.sum(F.col("flights") * F.col("returning")), F.lit(0)).alias("returns"))
    arriving = routes.groupBy(F.col("dst").alias("id")).agg(F.sum("flights").alias("arrivals"))
    hubs = (leaving.join(arriving, "id")
            .select("id", (F.col("arrivals") * F.col("departures") - F.col("returns")).alias("paths"),
                    (F.col("returns") > 0).cast("int").alias("itself")).where("paths > 0"))

    airports = with_position(vertex_ids(routes), [F.col("id")], scratch, "number")
    named = lambda name: airports.select(F.col("id").alias(name), F.col("number").alias(f"{name}_number"))
    numbered = routes.join(named("src"), "src").join(named("dst"), "dst")
    numbered = scratch.save(numbered.select(F.col("src_number").alias("src"), F.col("dst_number").alias("dst")), "numbered")
    n = airports.count()
    width = max(8, min(n + 1, 8 * TABLE // (n + 1)))
    starts, blocks = numbered.count() // ROUTES + 1, n // width + 1
    # An airport is a stop on its own way, so what it reaches by one flight counts too.
    first = numbered.unionByName(numbered.select("src", F.col("src").alias("dst")).distinct())
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    first = first.withColumn("some", F.pmod(F.xxhash64("src"), F.lit(starts)).cast("int")).withColumn("block", every(blocks))
    onward = numbered.withColumn("block", F.floor(F.col("dst") / width).cast("int")).withColumn("some", every(starts))
    reached = first.groupBy("some", "block").cogroup(onward.groupBy("some", "block")).applyInPandas(_reached(width), "number bigint, n bigint")
    reached = reached.groupBy("number").agg(F.sum("n").alias("n")).join(airports, "number").select("id", "n")
    total = hubs.agg(F.sum("paths").alias("all_paths"))  # one row
    return (hubs.join(reached, "id").join(F.broadcast(total))
            .select("id", (F.col("n") - F.col("itself")).cast("bigint").alias("reachable"),
                    F.col("paths").cast("bigint").alias("paths"), (F.col("paths") / F.col("all_paths")).alias("share")))
