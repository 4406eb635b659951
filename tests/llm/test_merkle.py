"""The Merkle manifest against a tree built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from aeroplex.llm import merkle


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def reduced(nodes):
    """The last node over a list of nodes, and each node's siblings on the way there."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for k in runs:
            for i in range(k, min(k + 16, len(nodes))):
                for one in under[i]:
                    proofs[one] += nodes[k:i] + nodes[i + 1 : k + 16]
        under = [sum(under[k : k + 16], []) for k in runs]
        nodes = [digest(*nodes[k : k + 16]) for k in runs]
    return nodes[0], proofs


def brute_force(rows):
    groups = {}
    for key, group, node in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(group, []).append((key, node))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    below = {g: reduced([node for _, node in groups[g]]) for g in order}
    root, above = reduced([below[g][0] for g in order])
    return {
        key: (group, node, below[group][0], root, digest(*below[group][1][i], *above[k]))
        for k, group in enumerate(order) for i, (key, node) in enumerate(groups[group])
    }


@pytest.mark.parametrize("bits", [2, 10])
def test_equals_plain_tree(spark, bits, monkeypatch):
    monkeypatch.setattr(merkle, "DIRECTORY_BITS", bits)
    rng = random.Random(bits)
    sizes = {None: 5, "": 1, "a": 16, "b": 17, "é": 300, "Z": 257, **{f"s{i}": 2 for i in range(15)}}
    ids = iter(rng.sample(range(-3000, 20_000), sum(sizes.values())))
    rows = [(next(ids), g, digest(str(rng.random()))) for g, n in sizes.items() for _ in range(n)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, leaf string, root string, at int").repartition(5)
    found = merkle.manifest(frame).withColumns({"digest": merkle.proof_digest(F.col("proof")), "folded": merkle.folded(F.col("leaf"), F.col("proof"))}).collect()
    assert {r.doc_id: (r.source, r.leaf, r.subroot, r.root, r.digest) for r in found} == brute_force(rows)
    assert len(found) == len(rows) and all(r.folded == r.root and r["at"] == 1 for r in found)


def test_odd_rows(spark):
    schema = "doc_id long, source string, leaf string"
    assert merkle.manifest(spark.createDataFrame([], schema)).collect() == []
    one = merkle.manifest(spark.createDataFrame([(2**62, None, "aa"), (None, "a", "bb")], schema)).collect()
    assert [(r.subroot, r.root, r.proof) for r in one] == [("aa", "aa", [])]
    # Row 1 is repeated, row 2 comes in two versions: only the lesser leads to the root.
    rows = merkle.manifest(spark.createDataFrame([(1, "a", "cc"), (1, "a", "cc"), (2, "a", "dd"), (2, "a", "ee")], schema))
    rows = rows.withColumn("holds", merkle.folded(F.col("leaf"), F.col("proof")) == F.col("root")).collect()
    assert sorted((r.doc_id, r.leaf, r.holds) for r in rows) == [(1, "cc", True), (1, "cc", True), (2, "dd", True), (2, "ee", False)]
    assert {r.root for r in rows} == {digest("cc", "dd")}


def test_leaf(spark):
    row = spark.createDataFrame([(7, None, "é", "")], "a long, b string, c string, d string").select(merkle.leaf(*map(F.col, "abcd")).alias("h")).first()
    assert row.h == digest("1:7-2:é0:")
