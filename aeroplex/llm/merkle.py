"""A Merkle manifest of a table: one root that stands for every row, and a proof for each.

Rows are the leaves. Those of a group (a source, say) ascend by key; every ``FAN``
consecutive nodes are hashed into their parent until one is left. The groups' roots,
ordered by name, are reduced to the table's root in the same way.

A leaf's place is found without sorting the rows. The keys of a group form a bitmap in
words of 64; a directory holds how many keys come before each word, so a key's rank is
that count plus the bits set below its own. Ranks tell which slot of which parent a
node fills, level by level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aeroplex.llm.tables import stored
from aeroplex.operators.ranking import with_position
from aeroplex.session import Scratch

#: Nodes under one parent.
FAN = 16
#: Bits by which a directory's next level is coarser: a window sums up so many blocks at most.
DIRECTORY_BITS = 10


def leaf(*values: Column) -> Column:
    """The hash of a row. Each value is written with its length, so that no two rows read alike; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _with_before(counts: DataFrame) -> DataFrame:
    """Adds how many keys of the group lie in earlier blocks, to a table of ``group``, ``block`` and ``n``."""
    least, most = counts.agg(F.min("block"), F.max("block")).first()
    whole = least is None or most - least < 1 << DIRECTORY_BITS
    counts = counts.withColumn("above", F.lit(0).cast("long") if whole else F.shiftright("block", DIRECTORY_BITS))
    earlier = Window.partitionBy("group", "above").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if whole:
        return counts.drop("above")
    above = _with_before(stored(counts.groupBy("group", F.col("above").alias("block")).agg(F.sum("n").alias("n"))))
    above = above.select("group", F.col("block").alias("above"), F.col("before").alias("earlier"))
    return counts.join(above, ["group", "above"]).withColumn("before", F.col("before") + F.col("earlier")).drop("above", "earlier")


def with_ranks(rows: DataFrame) -> DataFrame:
    """Adds ``at``, how many smaller ids its ``group`` has, and ``n``, how many ids in all, to each row."""
    word, bit = F.shiftright("id", 6), F.col("id").bitwiseAND(F.lit(63)).cast("int")
    words = rows.groupBy("group", word.alias("block")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    words = stored(words.withColumn("n", F.bit_count("bits").cast("long")))
    sizes = words.groupBy("group").agg(F.sum("n").alias("size"))
    places = _with_before(words).join(sizes, "group").select("group", F.col("block").alias("word"), "bits", "before", "size")
    below = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    found = rows.withColumn("word", word).join(places, ["group", "word"])
    found = found.withColumns({"at": F.col("before") + F.bit_count(F.col("bits").bitwiseAND(below)), "n": F.col("size")})
    return found.drop("word", "bits", "before", "size")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of nodes under one parent, for each level, and the last node of each group with its level.

    nodes: ``group``, ``n`` (nodes of the group on this level), ``at`` and ``hash``.
    """
    levels: list[DataFrame] = []
    last = lambda: nodes.where("n = 1").select("group", "hash", F.lit(len(levels)).alias("level"))
    most, tops = nodes.agg(F.max("n")).first()[0] or 0, last()
    while most > 1:
        run = nodes.where("n > 1").groupBy("group", "n", F.floor(F.col("at") / FAN).alias("run"))
        runs = run.agg(F.array_sort(F.collect_list(F.struct("at", "hash"))).getField("hash").alias("slots"))
        levels.append(stored(runs))
        nodes = levels[-1].select("group", F.ceil(F.col("n") / FAN).alias("n"), F.col("run").alias("at"), F.sha2(F.array_join("slots", ""), 256).alias("hash"))
        most, tops = -(-most // FAN), tops.union(last())
    return levels, tops


def _step(slots: Column, slot: Column) -> Column:
    """A node's siblings, those before it and those after it."""
    return F.struct(F.array_join(F.slice(slots, 1, slot), "").alias("before"), F.array_join(F.slice(slots, slot + 2, FAN), "").alias("after"))


def _with_proofs(rows: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Adds each row's ``proof``, the siblings on its way up, and the columns of its group's top.

    tops: ``group``, ``level`` and ``proof`` (what follows above the top), and further columns.
    """
    kept = [c for c in tops.columns if c not in ("group", "level", "proof")]
    top = lambda level: tops.where(F.col("level") == level).select("group", F.lit(0).cast("long").alias("run"), "proof", *kept)
    parents = top(len(levels))
    for level in range(len(levels) - 1, -1, -1):
        runs = levels[level].select("group", "run", "slots").join(parents, ["group", "run"])
        if level:
            children = runs.select("group", "run", "slots", "proof", *kept, F.posexplode("slots").alias("slot", "node"))
            proof = F.concat(F.array(_step(F.col("slots"), F.col("slot"))), F.col("proof"))
            parents = top(level).union(children.select("group", F.col("run") * FAN + F.col("slot"), proof, *kept))
        else:
            parents = runs.unionByName(top(0), allowMissingColumns=True)
    if not levels:
        parents = parents.withColumn("slots", F.lit(None).cast("array<string>"))
    found = rows.withColumn("run", F.floor(F.col("at") / FAN)).join(parents, ["group", "run"])
    slot = (F.col("at") % FAN).cast("int")
    proof = F.when(F.col("slots").isNull(), F.col("proof")).otherwise(F.concat(F.array(_step(F.col("slots"), slot)), F.col("proof")))
    return found.withColumn("proof", proof).drop("run", "slots")


def folded(node: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, node, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """The hash of all siblings, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def manifest(leaves: DataFrame, key: str = "doc_id", group: str = "source", node: str = "leaf") -> DataFrame:
    """The rows of a table with their places in its Merkle tree.

    leaves: the key, the group, the leaf's hash (see :func:`leaf`) and any further columns,
    which are kept. Added columns, replaced if there are any: ``subroot`` of the group,
    ``root`` of the table, and ``proof``, an array of the siblings ``before`` and ``after``
    the row's node on each level.

    Keys are whole numbers; rows without one are left out. A null group is a group of its
    own and comes first, others ascend by their UTF-8 bytes. A key stands for one leaf of
    its group: repeated rows share it, and where rows of one key differ, the tree holds the
    least hash, so that :func:`folded` leads to the root for that one only. An empty table
    has no rows and no root.
    """
    spark = leaves.sparkSession
    given = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = leaves.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit("")).alias("group"), F.col(node).alias("hash"), F.struct(*given).alias("row")
    )
    rows = stored(with_ranks(stored(rows)))
    levels, tops = _climb(rows.groupBy("group", "n", "at").agg(F.min("hash").alias("hash")))

    tops = stored(tops)
    groups = with_position(tops, [F.col("group").asc()], Scratch(spark, "merkle-groups"))
    groups = stored(groups.select(F.lit("").alias("group"), F.lit(tops.count()).cast("long").alias("n"), (F.col("position") - 1).alias("at"), "hash", "level", F.col("group").alias("name")))
    upper, root = _climb(groups)
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    groups = _with_proofs(groups.withColumnRenamed("level", "height"), upper, root.select("group", "level", nothing.alias("proof"), F.col("hash").alias("root")))
    groups = stored(groups.select(F.col("name").alias("group"), F.col("height").alias("level"), "proof", F.col("hash").alias("subroot"), "root"))
    return _with_proofs(rows, levels, groups).select("row.*", "subroot", "root", "proof")
