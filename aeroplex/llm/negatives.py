"""Hard negatives for training embeddings, found by a vertical scan of the vectors.

For an anchor and one of its positives (its nearest rows of the same label), hard
negatives are the nearest rows of other labels whose score lies in a window below the
positive's. Scores are exact integer products of quantised vectors.

Vectors lie in blocks, by dimension. An anchor reads the dimensions in which it is
largest first. What the others can still add lies between two bounds, which follow
from the block's least and greatest numbers in each. Vectors that these bounds rule out
leave the list of candidates, so most are read in a few dimensions only.

Anchors come in blocks too, and each of them meets each block of vectors in a task of
its own, which returns a bounded number of rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aeroplex.llm.tables import stored

#: Vectors and anchors of one task, and dimensions read between two looks at the bounds.
BLOCK, ANCHORS, READ = 4096, 4096, 8
#: Components are multiplied by this and rounded down.
STEPS = 256
Bounds = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def quantised(vectors: pd.Series) -> np.ndarray:
    """The vectors as whole numbers, one a column. Where products could pass 2**53 they are Python's, else doubles; both are exact."""
    x = np.floor(np.array(vectors.tolist(), float).T * STEPS)
    most = np.abs(x).max(initial=0)
    return x if most**2 * len(x) < 2**53 else np.array([[int(v) for v in row] for row in x], object)


def scan(anchor: np.ndarray, columns: np.ndarray, least: np.ndarray, most: np.ndarray, rows: np.ndarray, possible: Bounds) -> tuple[np.ndarray, np.ndarray]:
    """Reads the candidate rows of a block until the bounds leave no doubt; returns those left and their scores.

    least, most: the block's bounds of each dimension. possible: tells from rows and the
    bounds of their scores which of them still count.
    """
    order = np.argsort(-np.abs(anchor).astype(float), kind="stable")
    ends = np.sort(np.stack([anchor[order] * least[order], anchor[order] * most[order]]), axis=0)
    rest = [np.concatenate([np.cumsum(e[::-1])[::-1], [0]]) for e in ends]
    scores = np.zeros(len(rows), columns.dtype)
    for at in range(0, len(order), READ):
        read = order[at : at + READ]
        scores = scores + anchor[read] @ columns[np.ix_(read, rows)]
        after = min(at + READ, len(order))
        kept = possible(rows, scores + rest[0][after], scores + rest[1][after])
        rows, scores = rows[kept], scores[kept]
        if not len(rows):
            break
    return rows, scores


def _nth(values: np.ndarray, n: int):
    """The nth greatest value; with fewer, none is too small."""
    return np.sort(values)[-n] if len(values) >= n else -np.inf


def _best(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:n]


def _prepared(anchors: pd.DataFrame, part: pd.DataFrame):
    columns = quantised(part["vector"])
    wide = quantised(anchors["vector"]).T
    if wide.dtype != columns.dtype or columns.dtype == object or np.abs(wide).max(initial=0) * np.abs(columns).max(initial=0) * len(columns) >= 2**53:
        wide, columns = (np.array([[int(v) for v in row] for row in x], object) for x in (wide, columns))
    return wide, columns, columns.min(axis=1), columns.max(axis=1), part["id"].to_numpy(), part["label"].to_numpy()


def _positives(n: int):
    def found(anchors: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(part):
            wide, columns, least, most, ids, labels = _prepared(anchors, part)
            for anchor, key, label in zip(wide, anchors["id"], anchors["label"], strict=True):
                rows = np.flatnonzero((labels == label) & (ids != key))
                rows, scores = scan(anchor, columns, least, most, rows, lambda _, low, high: high >= _nth(low, n))
                out += [(key, int(ids[rows[i]]), int(scores[i])) for i in _best(ids[rows], scores, n)]
        return pd.DataFrame(out, columns=["anchor", "positive", "positive_score"]).astype("int64")

    return found


def _negatives(n: int, low_percent: int, high_percent: int):
    def found(anchors: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(part):
            wide, columns, least, most, ids, labels = _prepared(anchors, part)
            for anchor, key, label, positives in zip(wide, anchors["id"], anchors["label"], anchors["positives"], strict=True):
                windows = {s: (-(-low_percent * s // 100), high_percent * s // 100) for s in {int(p["positive_score"]) for p in positives}}

                def possible(_, low, high, windows=tuple(windows.values())):
                    kept = np.zeros(len(low), bool)
                    for floor, top in windows:
                        # Of those sure to lie in the window, the nth best rules out what can't reach it.
                        sure = low[(low >= floor) & (high <= top)]
                        kept |= (high >= max(floor, _nth(sure, n))) & (low <= top)
                    return kept

                rows, scores = scan(anchor, columns, least, most, np.flatnonzero(labels != label), possible)
                for p in positives:
                    floor, top = windows[int(p["positive_score"])]
                    inside = np.flatnonzero((scores >= floor) & (scores <= top))
                    best = inside[_best(ids[rows[inside]], scores[inside], n)]
                    out += [(key, p["positive"], p["positive_score"], int(ids[rows[i]]), int(scores[i])) for i in best]
        return pd.DataFrame(out, columns=["anchor", "positive", "positive_score", "negative", "negative_score"]).astype("int64")

    return found


def hard_negatives(
    vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels with a score in the window.

    anchors: which rows are anchors. A positive's window runs from ``low_percent`` to
    ``high_percent`` of its score; below a score of 0 it is empty. Equal scores are
    ordered by key. A row without a key, label or vector, or whose vector is empty or
    holds null or non-finite numbers, takes no part. Vectors of different lengths aren't compared.
    Where a key is repeated, the row with the least label and vector stands for it.
    Scores must fit 64 bits.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. An anchor without positives, or a positive
    without rows in its window, has no rows.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    rows = rows.where("id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"), F.max("is_anchor").alias("is_anchor"))
    rows = stored(rows.select("id", "row.*", "is_anchor", F.size("row.vector").alias("dimensions")))

    counts = rows.groupBy("dimensions").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.ceil(F.sum(F.col("is_anchor").cast("long")) / ANCHORS).alias("anchor_blocks"))
    dealt = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    sized = rows.join(counts.where("anchor_blocks > 0"), "dimensions")
    place = ["dimensions", "block", "anchor_block"]
    own = [F.col(c).alias(c) for c in ("id", "label", "vector", "dimensions")]  # new columns: both sides of a cogroup come from one table
    parts = sized.select(*own, dealt("blocks").alias("block"), every("anchor_blocks").alias("anchor_block"))
    asked = sized.where("is_anchor").select("id", "label", "vector", "dimensions", dealt("anchor_blocks").alias("anchor_block"), every("blocks").alias("block"))
    meet = lambda few, found, schema: few.groupBy(*place).cogroup(parts.groupBy(*place)).applyInPandas(found, schema)

    nearest = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive")
    best = meet(asked, _positives(positives), "anchor long, positive long, positive_score long").withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= positives)
    best = stored(best.groupBy("anchor").agg(F.collect_list(F.struct("positive", "positive_score")).alias("positives")))

    schema = "anchor long, positive long, positive_score long, negative long, negative_score long"
    hardest = Window.partitionBy("anchor", "positive").orderBy(F.desc("negative_score"), "negative")
    found = meet(asked.join(best, F.col("id") == F.col("anchor")).drop("anchor"), _negatives(negatives, low_percent, high_percent), schema)
    found = found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("negative").alias("negative_id"), "positive_score", "negative_score")
