"""Similar documents against a comparison of all pairs."""

import random
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from aeroplex.llm import jaccard


def brute_force(docs, size, percent):
    sets = {}
    for key, text in docs:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = {k: x if g == y else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def sample_documents():
    rng = random.Random(5)
    passage = lambda n: [rng.choice(["Ab", "ba", "cé", "d", "É"]) + rng.choice("xyzuvw") * rng.randint(0, 3) for _ in range(n)]
    common, docs = passage(25), []
    for size in [1, 2, 3, 4, 5, 8, 9, 12, 14, 18, 25, 40, 60, 90, 150] * 3:
        base = passage(size) + (common if size > 12 and rng.random() < 0.5 else [])
        for _ in range(rng.randint(1, 9)):
            words = [*base]
            for _ in range(rng.randint(0, 1 + len(words) // 30)):
                words[rng.randrange(len(words))] = rng.choice(["new", "word", "Word"])
            words = words + passage(rng.randint(0, 2)) * rng.randint(0, 1)
            docs.append((len(docs) * 7 % 1009, " ".join(w.upper() if rng.random() < 0.1 and w.isascii() else w for w in words)))
    return [*docs, (2000, None), (2001, ""), (2002, "\t"), (2003, docs[3][1])]


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_equals_all_pairs(spark, size, percent, monkeypatch):
    monkeypatch.setattr(jaccard, "SAMPLED", 2)
    docs = sample_documents()
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n int, id string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(frame, size=size, percent=percent).collect()}
    assert found == brute_force(docs, size, percent)


def test_empty_table(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_pairs_are_compared_in_little_memory():
    # Made-up texts of random words.
    rng = np.random.default_rng(3)
    texts = [zlib.compress(" ".join(map(str, row)).encode(), 1) for row in rng.integers(0, 50, (9000, 40))]
    pairs = pd.DataFrame({"a": range(9000), "text_a": texts, "b": range(9000), "text_b": texts})
    tracemalloc.start()
    linked = pd.concat(jaccard._pair_links(4, 85)(iter([pairs])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(linked) == 9000 and peak < 10_000_000


def test_lists_tell_what_is_left_of_a_set():
    # A made-up text of 43 words has 40 shingles of four.
    batch = pa.RecordBatch.from_arrays([pa.array([7]), pa.array([" ".join(map(str, range(43)))])], names=["id", "text"])
    listed = next(jaccard._listed_rows(4, 85, 0, SimpleNamespace(value=None))(iter([batch]))).to_pydict()
    assert listed["n"] == [40] * 7 and listed["rest"] == [40, 39, 38, 37, 36, 35, 34]
