"""Routes and airports whose loss splits the network.

A breadth-first tree joins the airports of each group. Every other route closes a loop
with the tree: its two ends climb the tree together until they meet, and tree routes on
one loop, or on loops that share a route, form a block. A route alone in its block is on
no loop, so its loss cuts off all that hangs below it; an airport whose blocks meet
nowhere else cuts off what hangs below it in each.

All loops climb at once, one level of the tree a step, and those that reach the same two
airports go on as one. A step has at most one row for each route, and there are as many
steps as flights between the two airports farthest apart. Steps are written to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroplex.session import Scratch


def _both_ways(links: DataFrame) -> DataFrame:
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return links.select(F.explode(ends).alias("l")).select("l.*").distinct()


def least_linked(ids: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``root``: the least id that links between ``a`` and ``b`` join it with, itself included.

    Each step takes the least root among the neighbours, then that root's own root, so
    long chains shorten quickly.
    """
    both = scratch.save(_both_ways(links), "links")
    roots = scratch.save(ids.select("id", F.col("id").alias("root")), "roots")
    changed = True
    while changed:
        sent = both.join(roots.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("sent"))
        near = roots.join(sent, "id", "left").select("id", F.least("root", "sent").alias("root"), F.coalesce(F.col("sent") < F.col("root"), F.lit(False)).alias("new"))
        near = scratch.save(near, "roots")
        changed = not near.where("new").isEmpty()
        scratch.discard(roots)
        roots = near.select("id", "root")
        if changed:
            further = near.select(F.col("id").alias("root"), F.col("root").alias("next"))
            roots = scratch.save(roots.join(further, "root").select("id", F.col("next").alias("root")), "roots")
            scratch.discard(near)
    return roots


def _tree(links: DataFrame, scratch: Scratch) -> DataFrame:
    """A breadth-first tree over each group of airports: ``id``, ``parent`` (null at the root), ``depth`` and ``root``."""
    roots = least_linked(links.select(F.col("a").alias("id")).distinct(), links, scratch)
    level = scratch.save(roots.where("id = root").select("id", F.lit(None).cast("string").alias("parent"), F.lit(0).alias("depth"), "root"), "level")
    tree = level
    while not level.isEmpty():
        found = links.join(level.select(F.col("id").alias("a"), "depth", "root"), "a").groupBy(F.col("b").alias("id"))
        found = found.agg(F.min("a").alias("parent"), (F.first("depth") + 1).alias("depth"), F.first("root").alias("root"))
        level = scratch.save(found.join(tree, "id", "left_anti"), "level")
        tree = scratch.save(tree.union(level), "tree")
    return tree


def _sizes(tree: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``size``: how many airports hang below each one in the tree, itself included."""
    below = scratch.save(tree.select("id", F.lit(1).cast("bigint").alias("n")), "below")
    total = below
    while not below.isEmpty():
        above = below.join(tree.where("parent is not null"), "id").groupBy(F.col("parent").alias("id")).agg(F.sum("n").alias("n"))
        below = scratch.save(above, "below")
        total = total.union(below)
    return scratch.save(total.groupBy("id").agg(F.sum("n").alias("size")), "sizes")


def _blocks(links: DataFrame, tree: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``block`` of each airport's route to its parent; routes on a common loop share a block."""
    end = lambda name: tree.select(F.col("id").alias(name), F.col("parent").alias(f"{name}_up"), F.col("depth").alias(f"{name}_depth"))
    climbing = links.where("a < b").join(end("a"), "a").join(end("b"), "b").where("not (a_up <=> b or b_up <=> a)")
    none = tree.sparkSession.createDataFrame([], "a string, b string")
    joined = none
    while True:
        climbing = scratch.save(climbing, "climbing")
        if climbing.isEmpty():
            break
        # The deeper end climbs alone, so that both are level from then on.
        up_a, up_b = F.col("a_depth") >= F.col("b_depth"), F.col("b_depth") >= F.col("a_depth")
        meet = F.col("a_up") == F.col("b_up")
        level = up_a & up_b
        steps = F.when(level & meet, F.array(F.struct("a", "b"))).otherwise(F.filter(F.array(
            F.when(up_a, F.struct("a", F.col("a_up").alias("b"))), F.when(up_b, F.struct(F.col("b").alias("a"), F.col("b_up").alias("b")))), lambda s: s.isNotNull()))
        joined = scratch.save(joined.union(climbing.select(F.explode(steps).alias("s")).select("s.*")).distinct(), "joined")
        ends = climbing.where(~(level & meet)).select(F.when(up_a, F.col("a_up")).otherwise(F.col("a")).alias("x"), F.when(up_b, F.col("b_up")).otherwise(F.col("b")).alias("y"))
        climbing = ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().join(end("a"), "a").join(end("b"), "b")
    return least_linked(tree.where("parent is not null").select("id"), joined, scratch).withColumnRenamed("root", "block")


def critical_routes(routes: DataFrame, scratch: Scratch) -> DataFrame:
    """Every route and airport without which some others can't reach each other any more, whatever the direction.

    Columns: ``kind`` ('route' or 'airport'), ``id`` (a route's lesser code), ``other`` (its
    greater one, '' for an airport) and ``cut_off``, the airports outside the largest part
    that is left of the group. Repeats, self-loops and a route's direction change nothing.
    """
    links = scratch.save(_both_ways(routes.where("src <> dst").select(F.col("src").alias("a"), F.col("dst").alias("b"))), "pairs")
    tree = _tree(links, scratch)
    nodes = tree.join(_sizes(tree, scratch), "id").join(_blocks(links, tree, scratch), "id", "left")
    nodes = nodes.join(tree.groupBy("root").agg(F.count("*").alias("airports")), "root")
    nodes = scratch.save(nodes.select("id", "parent", "block", "size", "airports"), "nodes")

    alone = nodes.where("block is not null").groupBy("block").agg(F.count("*").alias("n")).where("n = 1").select("block")
    bridges = nodes.join(alone, "block", "left_semi").select(
        F.lit("route").alias("kind"), F.least("id", "parent").alias("id"), F.greatest("id", "parent").alias("other"), F.least("size", F.col("airports") - F.col("size")).alias("cut_off"))

    # What hangs below an airport stays with the rest if a loop leads past the airport, in the block of its own way up.
    parts = nodes.where("parent is not null").groupBy(F.col("parent").alias("id"), F.col("block").alias("part")).agg(F.sum("size").alias("below"))
    parts = parts.join(nodes.select("id", "block", "airports"), "id").where("not (part <=> block)")
    parts = parts.groupBy("id").agg(F.count("*").alias("n"), F.sum("below").alias("below"), F.max("below").alias("largest"), (F.first("airports") - 1).alias("others"))
    above = F.col("others") - F.col("below")
    airports = parts.where((F.col("n") > 1) | (above > 0)).select(
        F.lit("airport").alias("kind"), "id", F.lit("").alias("other"), (F.col("others") - F.greatest("largest", above)).alias("cut_off"))
    return bridges.union(airports)
