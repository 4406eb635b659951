"""Removal of repeated passages against a brute-force version."""

import hashlib
import random

import pytest

from aeroplex.llm import substrings


def brute_force(docs, size):
    """Every window of every document in order; a word goes if an earlier equal window covers it."""
    seen, out = set(), {}
    for key, text in sorted(docs):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for start in range(len(words) - size + 1):
            window = tuple(words[start : start + size])
            if window in seen:
                gone[start : start + size] = [True] * size
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        out[key] = (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
    return out


def sample_documents():
    rng = random.Random(7)
    word = lambda: rng.choice(["a", "bé", "c", "dd", "E", "f,"]) + rng.choice("xyz") * rng.randint(0, 2)
    passage = lambda n: [word() for _ in range(n)]
    common = [passage(n) for n in (19, 20, 21, 45, 60)]
    docs = []
    for i in range(150):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice([passage(rng.randint(1, 30)), rng.choice(common), ["loop"] * rng.randint(1, 50), ["to", "and", "fro"] * rng.randint(1, 15)])
        if docs and rng.random() < 0.3:  # a near copy of an earlier document
            words = (docs[rng.randrange(len(docs))][1] or "x").split()
            words[rng.randrange(len(words)) if words else 0 :][:1] = ["changed"]
        docs.append((i * 3, rng.choice([" ", "\n", "\t "]).join(words)))
    docs += [(1000, docs[5][1]), (1001, None), (1002, ""), (1003, " \n"), (1004, docs[40][1]), (-7, docs[41][1])]
    return docs


@pytest.mark.parametrize("size", [20, 8])
def test_equals_brute_force(spark, size):
    docs = sample_documents()
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n_words int, digest string").repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substrings.without_repeats(frame, size=size).collect()}
    assert found == brute_force(docs, size)


def test_small_shards_give_the_same(monkeypatch):
    rng = random.Random(3)
    text = [rng.choice([b"a", b"b", b"c"]) for _ in range(400)]
    whole = [(-1, text[50:150]), (0, text)]
    expected = substrings.earlier_words(text, whole, 8)
    monkeypatch.setattr(substrings, "SHARD_WORDS", 30)
    assert (substrings.earlier_words(text, whole, 8) == expected).all()


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.without_repeats(frame).collect() == []
