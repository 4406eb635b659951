"""Documents linked by the Jaccard similarity of their word shingles: a size-aware join.

Documents with equal sets form one class; only its first member goes on.

*Light* sets enumerate subsets. Two sets of sizes s <= t are similar enough
just when they share c(s, t) shingles, so just when some subset of that size is
common to both. A small set has few such subsets, and a shared one proves the
link.

*Heavy* sets are found by inverted lists. In any fixed order of all shingles, two
linked sets have one in common among the first few of each, with enough shingles after
it in both. Shingles that a sample shows to be widespread come last in that order, so
that a passage known to thousands of documents doesn't bring them together; the order
changes the work, never the result. Sets that have most of their listed shingles in
common with one other are compared as a family, by matrix products of bounded size;
pairs that share a shingle across two families are compared singly.

The largest light size is the one that costs the fewest rows, judged by the sizes
that occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroplex.llm.components import components
from aeroplex.llm.tables import lent, stored
from aeroplex.llm.words import U64, Words, mixed, runs_hashed, word_blocks

#: Rows that an inverted list costs for each of its entries: counting, joining, comparing.
LIST_COST = 4
#: One document in so many is looked at for widespread shingles, and at most so many shingles are told to all tasks (8 bytes each).
SAMPLED, WIDESPREAD = 16, 500_000
#: Sets and shingles of one block of a family, and columns of the matrix that compares two blocks.
BLOCK, BLOCK_SHINGLES, COLUMNS = 1024, 500_000, 1024
#: Pairs whose texts are unpacked at once.
PAIRS_AT_ONCE = 500


def shared_needed(s: int, t: int, percent: int) -> int:
    """Least intersection of sets of sizes s and t with 100 * intersection >= percent * union."""
    return -(-percent * (s + t) // (100 + percent))


def light_limit(sizes: dict[int, int], percent: int, most: int = 64) -> int:
    """Largest set size for which subsets cost fewer rows than inverted lists, over all documents."""

    def saved(s: int) -> int:
        subsets = sum(comb(s, shared_needed(s, t, percent)) for t in range(-(-percent * s // 100), 100 * s // percent + 1) if shared_needed(s, t, percent) <= min(s, t))
        return LIST_COST * (s - -(-percent * s // 100) + 1) - subsets

    totals = np.cumsum([saved(s) * sizes.get(s, 0) for s in range(1, most)])
    return int(np.argmax(totals)) + 1 if len(totals) and totals.max() > 0 else 0


def shingles(block: Words, size: int, last: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in order: text and hash. Those in ``last`` come last.

    A text of fewer words is one shingle; one without words has none.
    """
    text, _, hashes = block.windows(size)
    short = np.flatnonzero((block.counts() < size) & (block.counts() > 0))
    text = np.concatenate([text, short])
    hashes = np.concatenate([hashes, runs_hashed(block.hashes, block.bounds[short], block.bounds[short + 1])])
    late = np.zeros(len(hashes), bool)
    if last is not None and len(last):
        late = last[np.minimum(np.searchsorted(last, hashes), len(last) - 1)] == hashes
    order = np.lexsort((hashes, late, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _bounds(text: np.ndarray, n: int) -> np.ndarray:
    return np.searchsorted(text, np.arange(n + 1))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _set_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), folded=True):
                text, hashes = shingles(block, size)
                cut = _bounds(text, len(block))
                sums = [np.concatenate(([U64(0)], np.cumsum(mixed(hashes ^ U64(salt)), dtype=U64))) for salt in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(np.diff(cut)), *(_signed(s[cut[1:]] - s[cut[:-1]]) for s in sums)],
                    names=["id", "n", "x", "y"],
                )

    return rows


def _sampled_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(0), folded=True):
                yield pa.RecordBatch.from_arrays([_signed(shingles(block, size)[1])], names=["shingle"])

    return rows


def _subset_rows(size: int, percent: int, limit: int):
    """Subsets of light sets; a subset's hash is the set's sum without what is left out."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, bool]] = []
            for block in word_blocks(batch.column(1), folded=True):
                text, hashes = shingles(block, size)
                cut = _bounds(text, len(block))
                for i in np.flatnonzero((np.diff(cut) > 0) & (np.diff(cut) <= limit)):
                    items = [int(x) for x in mixed(hashes[cut[i] : cut[i + 1]])]
                    s, total, key = len(items), sum(items), batch.column(0)[block.first + int(i)].as_py()
                    for t in range(-(-percent * s // 100), min(limit, 100 * s // percent) + 1):
                        shared = shared_needed(s, t, percent)
                        if shared <= min(s, t):
                            tag = min(s, t) * 1_000_003 + max(s, t)
                            out += [(hash_of(total - sum(left), tag), key, s <= t) for left in combinations(items, s - shared)]
            keys, ids, least = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(ids, pa.int64()), pa.array(least, pa.bool_())], names=["subset", "id", "least"])

    return rows


def hash_of(total: int, tag: int) -> int:
    """A signed 64-bit hash of a subset's sum and the sizes it is meant for."""
    x = (total + tag * 0x9E3779B97F4A7C15) & (1 << 64) - 1
    x = (x ^ x >> 31) * 0xBF58476D1CE4E5B9 & (1 << 64) - 1
    return (x ^ x >> 29) - (1 << 63)


def _listed_rows(size: int, percent: int, limit: int, widespread):
    """The first shingles of every set that a heavy one can be linked with, and how many there are from each on."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), folded=True):
                text, hashes = shingles(block, size, widespread.value)
                cut = _bounds(text, len(block))
                n = np.diff(cut)
                first = np.where(100 * n >= percent * (limit + 1), n - -(-percent * n // 100) + 1, 0)
                at = np.arange(len(text)) - cut[text]
                kept = at < first[text]
                of, rest = text[kept], (n[text] - at)[kept]
                yield pa.RecordBatch.from_arrays(
                    [_signed(hashes[kept]), batch.column(0).take(pa.array(block.first + of)), pa.array(n[of].astype(np.int32)), pa.array(rest.astype(np.int32))],
                    names=["shingle", "id", "n", "rest"],
                )

    return rows


@F.arrow_udf(T.BinaryType())
def packed(texts: pa.Array) -> pa.Array:
    """Texts in half the space, for shuffles."""
    return pa.array([None if t is None else zlib.compress(t.encode(), 1) for t in texts.to_pylist()], pa.binary())


def _sets(texts, size: int) -> list[np.ndarray]:
    out = []
    for block in word_blocks(pa.array([zlib.decompress(t).decode() for t in texts], pa.large_string()), folded=True):
        text, hashes = shingles(block, size)
        out += np.split(hashes, _bounds(text, len(block))[1:-1])
    return out


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs, from matrix products over some shingles at a time."""
    n = len(sets)
    out = np.zeros((n, n), np.float32)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    column = np.where(common[column], (np.cumsum(common) - 1)[column], -1)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, int(common.sum()), COLUMNS):
        i, j = np.searchsorted(column, (at, at + COLUMNS))
        held = np.zeros((n, COLUMNS), np.float32)
        held[row[i:j], column[i:j] - at] = 1
        out += held @ held.T
    sizes = np.array([len(s) for s in sets], np.float32)
    out[np.arange(n), np.arange(n)] = sizes
    return out


def _family_links(size: int, percent: int):
    def links(family: pd.DataFrame) -> pd.DataFrame:
        """Links that hold the linked sets of one block, or of two, together."""
        ids, sets = family["id"].to_numpy(), _sets(family["text"], size)
        n = np.array([len(s) for s in sets])
        shared = overlaps(sets)
        out, waiting = [], np.ones(len(ids), bool)
        while waiting.any():
            reached = [int(np.argmax(waiting))]
            waiting[reached[0]] = False
            for i in reached:
                both = shared[i].astype(np.int64)
                new = np.flatnonzero((100 * both >= percent * (n[i] + n - both)) & waiting)
                waiting[new] = False
                reached += new.tolist()
                out += [(ids[i], ids[j]) for j in new]
        return pd.DataFrame(out, columns=["a", "b"]).astype("int64")

    return links


def _pair_links(size: int, percent: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole.iloc[at : at + PAIRS_AT_ONCE] for whole in batches for at in range(0, len(whole), PAIRS_AT_ONCE)):
            a, b = (_sets(batch[f"text_{side}"], size) for side in "ab")
            shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b, strict=True)], int)
            yield batch.loc[100 * shared >= percent * (np.array([len(x) for x in (*a, *b)], int).reshape(2, -1).sum(axis=0) - shared), ["a", "b"]]

    return links


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked, directly or through others, by similar sets of word shingles.

    Words are those between white space, with A-Z in lower case. Two documents are
    linked when the intersection of their sets holds ``percent`` of the union or
    more. A text of fewer than ``size`` words is one shingle; one without words,
    or null, has an empty set and no links. Keys must be unique whole numbers;
    rows without one are left out.

    Columns: the key, ``n_shingles`` and ``component_id``, the least key of the group.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    sets = stored(docs.mapInArrow(_set_rows(size), "id long, n long, x long, y long"))
    firsts = stored(sets.where("n > 0").groupBy("n", "x", "y").agg(F.min("id").alias("id")))
    limit = light_limit({r.n: r["count"] for r in firsts.groupBy("n").count().collect()}, percent)

    subsets = docs.where(F.length("text") > 0).mapInArrow(_subset_rows(size, percent, limit), "subset long, id long, least boolean")
    with lent(subsets.join(firsts, "id", "left_semi").select("subset", "id", "least")) as subsets:
        middle = subsets.groupBy("subset").agg(F.min(F.when(F.col("least"), F.col("id"))).alias("b"), F.count("*").alias("n")).where("n > 1 and b is not null")
        light = stored(subsets.join(middle, "subset").where("id <> b").select(F.col("id").alias("a"), "b").distinct())

    sampled = docs.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0).select("text")
    common = sampled.mapInArrow(_sampled_rows(size), "shingle long").groupBy("shingle").count().where("count > 4").orderBy(F.desc("count"), "shingle").limit(WIDESPREAD)
    widespread = spark.sparkContext.broadcast(np.sort(np.array([r.shingle for r in common.toLocalIterator()], np.int64).view(U64)))

    recurring = lambda rows: rows.join(rows.groupBy("shingle").count().where("count > 1"), "shingle", "left_semi")
    with lent(docs.mapInArrow(_listed_rows(size, percent, limit, widespread), "shingle long, id long, n int, rest int").join(firsts.select("id"), "id", "left_semi")) as listed:
        listed = stored(recurring(listed))

    nearest = listed.join(listed.groupBy("shingle").agg(F.min("id").alias("b")), "shingle").groupBy("id", "b").count()
    nearest = nearest.groupBy("id").agg(F.sum("count").alias("all"), F.max(F.struct("count", -F.col("b"))).alias("best"))
    families = components(nearest.where("2 * best.count >= all").select(F.col("id").alias("a"), (-F.col("best.col2")).alias("b")))
    families = stored(families.withColumnRenamed("component", "family").join(firsts.select("id", "n"), "id"))

    texts = docs.select("id", packed("text").alias("text"))
    blocks = families.groupBy("family").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    members = families.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = members.select("id", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    within = stored(members.join(texts, "id").groupBy("family", "low", "high").applyInPandas(_family_links(size, percent), "a long, b long"))

    placed = listed.join(families.select("id", "family"), "id", "left").withColumn("family", F.coalesce("family", "id"))
    mixed_lists = placed.groupBy("shingle").agg(F.min("family").alias("x"), F.max("family").alias("y")).where("x < y").select("shingle")
    placed = stored(placed.join(mixed_lists, "shingle", "left_semi"))
    a, b = (placed.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "rest", "family"))) for side in "ab")
    # Two linked sets share nothing before their first common shingle, so enough must be left from there on.
    pairs = a.join(b, "shingle").where(f"family_a < family_b and {100 + percent} * least(rest_a, rest_b) >= {percent} * (n_a + n_b)")
    # Links of light sets rest on a hash of what they share, so their texts are compared too.
    pairs = stored(pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).union(light).distinct())
    asked = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    held = stored(docs.join(asked, "id", "left_semi").select("id", packed("text").alias("text")))
    side = lambda name: held.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    across = stored(pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(_pair_links(size, percent), "a long, b long"))

    groups = components(within.union(across))
    firsts = firsts.join(groups, "id", "left").select("n", "x", "y", F.coalesce("component", "id").alias("component"))
    return sets.join(firsts, ["n", "x", "y"], "left").select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
