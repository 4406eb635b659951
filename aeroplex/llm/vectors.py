"""Near-duplicate vectors found through a pivot-permutation index.

A vector is described by its nearest reference points (pivots), nearest first. Two
vectors at a small angle have most of these in common. Each pivot has an inverted
list of the vectors near it; pairs that a list holds and that share enough pivots
are verified by their cosine in double precision.

The pivots are random directions, the same in every run. A pair counts in the list
of its lowest shared pivot only, so it is never counted twice; two vectors that share
``SHARED`` of ``NEAREST`` pivots have that one among the lowest few of each, and only
those are listed. Long lists are compared block by block, and a block reports sums
and a chain of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroplex.llm.components import components
from aeroplex.llm.tables import stored

PIVOTS, NEAREST, SHARED = 256, 16, 7
#: Vectors of an inverted list that are compared with as many others at once.
BLOCK = 1024


@lru_cache(maxsize=8)
def pivots(dimensions: int) -> np.ndarray:
    """Reference points on the unit sphere, one a row."""
    points = np.random.default_rng(dimensions).standard_normal((PIVOTS, dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def nearest_pivots(vectors: np.ndarray) -> np.ndarray:
    """Numbers of each vector's nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots(vectors.shape[1]).T), axis=1, kind="stable")[:, :NEAREST]


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), float)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, part in batch.groupby("dimensions"):
            yield pd.DataFrame({"id": part["id"], "near": nearest_pivots(_unit(part["vector"])).tolist()})


def _links(least: float):
    def links(part: pd.DataFrame) -> pd.DataFrame:
        """For one pair of blocks: each linked vector, how many it is linked with, and one of them."""
        x, pivot = _unit(part["vector"]), int(part["pivot"].iloc[0])
        has = np.zeros((len(part), PIVOTS), np.float32)
        has[np.arange(len(part))[:, None], np.array(part["near"].tolist())] = 1
        linked = (has @ has.T >= SHARED) & (has[:, :pivot] @ has[:, :pivot].T == 0) & (x @ x.T >= least)
        np.fill_diagonal(linked, False)
        if part["low"].iloc[0] != part["high"].iloc[0]:
            block = part["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        some = linked.any(axis=1)
        ids, copies = part["id"].to_numpy(), part["copies"].to_numpy()
        out, waiting = [], some.copy()
        while waiting.any():
            reached = [int(np.argmax(waiting))]
            waiting[reached[0]] = False
            for i in reached:
                new = np.flatnonzero(linked[i] & waiting)
                waiting[new] = False
                reached += new.tolist()
            out += [(ids[i], ids[reached[0]], int(copies[linked[i]].sum())) for i in reached]
        return pd.DataFrame(out, columns=["id", "other", "n"]).astype("int64")

    return links


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98) -> DataFrame:
    """Links vectors of equal label whose cosine is ``least`` or more.

    Vectors that are null, zero, or hold null or non-finite numbers, and those
    without a label, are linked with nothing; so are vectors of different lengths.
    Keys must be unique whole numbers; rows without one are left out.

    Columns: the key, ``n_links`` (other vectors linked directly), ``component_id``
    (the least key reachable by links) and ``kept`` (whether that is its own).
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")).where("id is not null")
    usable = rows.where("label is not null and size(vector) > 0").where(
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    )
    # Equal vectors are one from here on.
    copies = stored(usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    first = copies.select(F.col("first").alias("id"), "label", "vector", "copies", F.size("vector").alias("dimensions"))

    near = first.select("id", "vector", "dimensions").mapInPandas(_described, "id long, near array<int>")
    index = stored(first.join(near, "id"))
    listed = index.withColumn("pivot", F.explode(F.slice(F.array_sort("near"), 1, NEAREST - SHARED + 1)))
    place = ["label", "dimensions", "pivot"]
    blocks = listed.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    listed = listed.join(blocks, place).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    listed = listed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    listed = listed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    found = stored(listed.groupBy(*place, "low", "high").applyInPandas(_links(least), "id long, other long, n long"))

    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    direct = found.groupBy("id").agg(F.sum("n").alias("n"))
    classes = copies.join(direct.join(groups, "id", "left").withColumnRenamed("id", "first"), "first", "left")
    classes = classes.select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    of_usable = usable.join(classes, ["label", "vector"]).select("id", "n_links", "component_id")
    return rows.select("id").join(of_usable, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"), F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept")
    )
