"""Communities of airports that fly mostly among themselves, by modularity.

Airports start alone. In each step some of them move to the neighbouring community that
raises the modularity most; only half may move at once, else neighbours would swap places
for ever. When moving no longer helps, each community becomes one node and the same is
done with these, until merging no longer helps either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroplex.session import Scratch

#: Steps without a gain before a level ends, steps of a level at most, and the least gain that counts.
PATIENCE, STEPS, GAIN = 2, 20, 1e-4


def modularity(links: DataFrame, nodes: DataFrame, groups: DataFrame) -> float:
    """Modularity of a grouping (``id``, ``community``) of weighted nodes."""
    ends = nodes.join(groups, "id").groupBy("community").agg(F.sum("ends").alias("ends"), F.sum("inside").alias("inside"))
    at = lambda side: groups.select(F.col("id").alias(side), F.col("community").alias(f"{side}_community"))
    within = links.join(at("src"), "src").join(at("dst"), "dst").where("src_community = dst_community")
    within = within.groupBy(F.col("src_community").alias("community")).agg(F.sum("flights").alias("between"))
    sums = ends.join(within, "community", "left").select("ends", (F.col("inside") + F.coalesce("between", F.lit(0))).alias("inside"))
    total = sums.agg(F.sum("ends").alias("all"), F.sum("inside").alias("inside"), F.sum(F.col("ends").cast("double") * F.col("ends")).alias("squares")).first()
    return total["inside"] / total["all"] - total["squares"] / total["all"] ** 2 if total["all"] else 0.0


def _moved(links: DataFrame, nodes: DataFrame, groups: DataFrame, step: int, total: int) -> DataFrame:
    """One step: half of the nodes may move to the best community next to them."""
    sizes = nodes.join(groups, "id").groupBy("community").agg(F.sum("ends").alias("size"))
    towards = links.join(groups.withColumnRenamed("id", "dst"), "dst").select(F.col("src").alias("id"), "community", "flights")
    towards = towards.union(groups.select("id", "community", F.lit(0).cast("long"))).groupBy("id", "community").agg(F.sum("flights").alias("flights"))
    own = groups.withColumnRenamed("community", "own").join(nodes.select("id", "ends"), "id")
    stays = F.col("community") == F.col("own")
    others = F.col("size") - F.when(stays, F.col("ends")).otherwise(0)
    rated = towards.join(sizes, "community").join(own, "id").withColumn("worth", F.col("flights") - F.col("ends") * others / total)
    best = rated.groupBy("id", "own").agg(F.max(F.struct("worth", "community")).alias("best"), F.max(F.when(stays, F.col("worth"))).alias("now"))
    may = (F.col("best.worth") > F.col("now") + 1e-9) & (F.pmod(F.xxhash64("id", F.lit(step)), F.lit(2)) == 0)
    return best.select("id", F.when(may, F.col("best.community")).otherwise(F.col("own")).alias("community"))


def communities(routes: DataFrame, scratch: Scratch) -> DataFrame:
    """``id``, ``community`` (its least code) and ``size`` for each airport with a route to another one.

    ``routes`` has ``src``, ``dst`` and ``flights``; direction doesn't matter.
    """
    both = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("p")
    links = routes.where("src <> dst").select(both, "flights").groupBy("p.src", "p.dst").agg(F.sum("flights").alias("flights"))
    links = scratch.save(links, "links")
    nodes = scratch.save(links.groupBy(F.col("src").alias("id")).agg(F.sum("flights").alias("ends")).withColumn("inside", F.lit(0).cast("long")), "nodes")
    total = nodes.agg(F.sum("ends")).first()[0] or 1
    member = scratch.save(nodes.select("id", F.col("id").alias("community")), "members")
    quality = modularity(links, nodes, member)
    while True:
        groups = best = scratch.save(nodes.select("id", F.col("id").alias("community")), "groups")
        reached, waited = quality, 0
        for step in range(STEPS):
            groups = scratch.save(_moved(links, nodes, groups, step, total), "groups")
            now = modularity(links, nodes, groups)
            waited = 0 if now > reached + GAIN else waited + 1
            if now > reached:
                best, reached = groups, now
            if waited > PATIENCE:
                break
        if reached <= quality + GAIN:
            break
        quality = reached
        inner = best.select(F.col("id").alias("community"), F.col("community").alias("merged"))
        member = scratch.save(member.join(inner, "community").select("id", F.col("merged").alias("community")), "members")
        at = lambda side, best=best: best.select(F.col("id").alias(side), F.col("community").alias(f"new_{side}"))
        merged = scratch.save(links.join(at("src"), "src").join(at("dst"), "dst").groupBy(F.col("new_src").alias("src"), F.col("new_dst").alias("dst")).agg(F.sum("flights").alias("flights")), "merged")
        loops = merged.where("src = dst").select(F.col("src").alias("id"), F.col("flights").alias("more"))
        nodes = nodes.join(best, "id").groupBy(F.col("community").alias("id")).agg(F.sum("ends").alias("ends"), F.sum("inside").alias("inside"))
        nodes = scratch.save(nodes.join(loops, "id", "left").select("id", "ends", (F.col("inside") + F.coalesce("more", F.lit(0))).alias("inside")), "nodes")
        links = merged.where("src <> dst")
    named = member.groupBy("community").agg(F.min("id").alias("name"), F.count("*").alias("size"))
    return member.join(named, "community").select("id", F.col("name").alias("community"), "size")
