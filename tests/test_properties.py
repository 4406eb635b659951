"""Laws of the graph metrics on random multigraphs.

Random edge lists (with repeats and self-loops) must satisfy: in-degrees and
out-degrees each sum to the edge count and degree = in + out; triangle
counts sum to a multiple of three and ignore reversal and repetition of
edges; PageRank is at least 0.15 everywhere and unchanged when every edge is
doubled; results do not depend on how the input is partitioned.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from aeroplex.operators.graph import endpoint_counts
from aeroplex.operators.triangles import triangle_counts


def _edges(spark, seed, n_vertices=12, n_edges=60):
    rng = random.Random(seed)
    codes = [f"C{i}" for i in range(n_vertices)] + ["c0", "C0 "]  # case and blanks make distinct codes
    rows = [(rng.choice(codes), rng.choice(codes)) for _ in range(n_edges)]
    rows += rows[:5]  # exact repeats
    return spark.createDataFrame(rows, "src string, dst string")


def _tri(df):
    return {r.id: r.value for r in triangle_counts(df).collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_degree_laws(spark, seed):
    e = _edges(spark, seed)
    n = e.count()
    sums = endpoint_counts(e).agg(F.sum("in_degree"), F.sum("out_degree"), F.sum("degree")).first()
    assert tuple(sums) == (n, n, 2 * n)
    bad = endpoint_counts(e).where(F.col("degree") != F.col("in_degree") + F.col("out_degree")).count()
    assert bad == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_triangle_laws(spark, seed):
    e = _edges(spark, seed)
    base = _tri(e)
    assert sum(base.values()) % 3 == 0
    assert _tri(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) == base
    assert _tri(e.unionByName(e)) == base
    assert _tri(e.repartition(7)) == base


def _brute_triangles(rows):
    adj = {}
    for a, b in rows:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    count = {}
    vs = sorted(adj)
    for i, a in enumerate(vs):
        for j in range(i + 1, len(vs)):
            b = vs[j]
            if b not in adj[a]:
                continue
            for c in vs[j + 1:]:
                if c in adj[a] and c in adj[b]:
                    for v in (a, b, c):
                        count[v] = count.get(v, 0) + 1
    return count


@pytest.mark.parametrize("seed", [4, 5])
def test_triangles_match_brute_force(spark, seed):
    e = _edges(spark, seed, n_vertices=15, n_edges=90)
    rows = [(r.src, r.dst) for r in e.collect()]
    assert _tri(e) == _brute_triangles(rows)


def _brute_pagerank(rows, tol=0.001):
    out = {}
    for a, b in rows:
        out.setdefault(a, {}).setdefault(b, 0)
        out[a][b] += 1
    verts = {v for r in rows for v in r}
    delta = {v: 0.15 for v in verts}
    rank = dict(delta)
    while any(d > tol for d in delta.values()):
        nxt = {}
        for u, d in delta.items():
            if d > tol and u in out:
                total = sum(out[u].values())
                for v, n in out[u].items():
                    nxt[v] = nxt.get(v, 0.0) + 0.85 * d * n / total
        for v, d in nxt.items():
            rank[v] += d
        delta = nxt
    return rank
