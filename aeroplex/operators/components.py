"""How airports hang together: round trips and depth, over a table of routes.

Both work on ``src`` and ``dst`` in steps that are written to shared storage, so plans
stay short and a lost executor costs one step at most. Repeats and self-loops change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroplex.operators.graph import vertex_ids
from aeroplex.session import Scratch


def _trimmed(links: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Links left when airports without a way in, or without a way out, are taken away again and again."""
    n = links.count()
    while n:
        both = links.select(F.col("src").alias("id")).intersect(links.select(F.col("dst").alias("id")))
        kept = links.join(both.withColumnRenamed("id", "src"), "src", "left_semi").join(both.withColumnRenamed("id", "dst"), "dst", "left_semi")
        kept = scratch.save(kept, "trimmed")
        before, n = n, kept.count()
        links = kept
        if n == before:
            break
    return links, n


def _least_before(links: DataFrame, scratch: Scratch) -> DataFrame:
    """For each airport, the least code from which it can be reached, itself included."""
    reached = scratch.save(vertex_ids(links).withColumn("root", F.col("id")), "roots")
    changed = True
    while changed:
        sent = links.join(reached.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(F.min("root").alias("sent"))
        step = reached.join(sent, "id", "left").select("id", F.least("root", "sent").alias("root"), (F.col("sent") < F.col("root")).alias("new"))
        step = scratch.save(step, "roots")
        changed = not step.where("new").isEmpty()
        scratch.discard(reached)
        reached = step.drop("new")
    return reached


def _reaching(links: DataFrame, roots: DataFrame, scratch: Scratch) -> DataFrame:
    """Airports that can reach the root they are reached from. Ways back never leave a root's airports."""
    colour = lambda end: roots.select(F.col("id").alias(end), F.col("root").alias(f"{end}_root"))
    own = links.join(colour("src"), "src").join(colour("dst"), "dst").where("src_root = dst_root").select("src", "dst")
    own = scratch.save(own, "own-links")
    frontier = members = scratch.save(roots.where("id = root"), "members")
    while not frontier.isEmpty():
        new = own.join(frontier.withColumnRenamed("id", "dst"), "dst").select(F.col("src").alias("id"), "root").distinct()
        frontier = scratch.save(new.join(members, "id", "left_anti"), "frontier")
        members = scratch.save(members.union(frontier), "members")
    return members


def round_trip_groups(routes: DataFrame, scratch: Scratch) -> DataFrame:
    """Groups of airports that can all reach each other: ``id``, ``group_id`` (the least code) and ``airports``.

    Each pass trims what can't lie on a round trip, finds the least code each airport is
    reached from, and takes out those that reach it in turn. The rest goes into the next pass.
    """
    links = scratch.save(routes.where("src <> dst").select("src", "dst").distinct(), "links")
    found = routes.sparkSession.createDataFrame([], "id string, group_id string")
    while True:
        links, n = _trimmed(links, scratch)
        if not n:
            break
        members = _reaching(links, _least_before(links, scratch), scratch)
        found = scratch.save(found.union(members), "groups")
        links = links.join(members.select(F.col("id").alias("src")), "src", "left_anti").join(members.select(F.col("id").alias("dst")), "dst", "left_anti")
        links = scratch.save(links, "links")
    groups = scratch.save(vertex_ids(routes).join(found, "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id")), "round-trips")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("airports"))
    return groups.join(sizes, "group_id").select("id", "group_id", "airports")


def core_numbers(routes: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``core``: the greatest k for which the airport lies in a set whose members all have k neighbours in it.

    Every airport starts with its number of neighbours. Then it takes the greatest k of
    which k neighbours have k or more, until nothing changes. Neighbours of equal value
    are counted together, so a hub's neighbours never have to be sorted in one task.
    """
    pairs = routes.where("src <> dst").select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("p"))
    pairs = scratch.save(pairs.select("p.*").distinct(), "neighbours")
    cores = scratch.save(pairs.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("core")), "cores")
    changed = True
    higher = Window.partitionBy("id").orderBy(F.desc("value"))
    while changed:
        values = pairs.join(cores.select(F.col("id").alias("dst"), F.col("core").alias("value")), "dst")
        values = values.groupBy(F.col("src").alias("id"), "value").agg(F.count("*").alias("n"))
        best = values.withColumn("so_many", F.sum("n").over(higher)).groupBy("id").agg(F.max(F.least("value", "so_many")).alias("new"))
        step = scratch.save(cores.join(best, "id").select("id", F.least("core", "new").alias("core"), (F.col("new") < F.col("core")).alias("fell")), "cores")
        changed = not step.where("fell").isEmpty()
        scratch.discard(cores)
        cores = step.drop("fell")
    return vertex_ids(routes).join(cores, "id", "left").select("id", F.coalesce("core", F.lit(0)).cast("bigint").alias("core"))
