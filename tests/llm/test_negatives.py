"""Hard negatives against a comparison of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeroplex.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string"


def brute_force(rows):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows]
    product = lambda a, b: sum(x * y for x, y in zip(a, b, strict=True))
    out = set()
    for key, vector, label in rows:
        if key % 10:
            continue
        scored = sorted((-product(vector, v), i, other) for i, v, other in rows if i != key and len(v) == len(vector))
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(i, -s) for s, i, other in scored if other != label and 30 * -minus <= 100 * -s <= 90 * -minus]
            out |= {(key, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(inside[:10], 1)}
    return out


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_equals_all_pairs(spark, scale, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 100)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    monkeypatch.setattr(negatives, "READ", 3)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((6, 20))
    rows = [(i, (scale * (base[i % 6] + rng.standard_normal(20)).round(1)).tolist(), int(rng.integers(4)), "x") for i in range(300)]
    rows += [(300 + i, rows[i % 40][1], i % 4, "x") for i in range(120)]  # repeated vectors: ties
    rows += [(500 + i, [0.5, -0.25 * (i % 3)], i % 2, "x") for i in range(25)]  # shorter ones
    odd = [None, [], [math.nan] * 20, [math.inf] * 20, [None] * 20]
    table = rows + [(1000 + 10 * i, v, 1, "x") for i, v in enumerate(odd)] + [(2000, rows[0][1], None, "x"), (None, rows[0][1], 1, "x"), rows[0]]
    found = negatives.hard_negatives(spark.createDataFrame(table, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == brute_force(rows)


def test_nothing_to_compare(spark):
    find = lambda rows: negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert find([]) == [] == find([(0, [1.0], 1, "x")]) == find([(1, [1.0], 1, "x"), (2, [1.0], 2, "x")])
