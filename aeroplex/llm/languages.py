"""The languages of a text as a mixture, from the likelihoods of its letter trigrams.

Each language gives a trigram a probability. Expectation-maximisation finds the
shares of the languages that make a text's trigrams likeliest. A language stays in
the mixture only if leaving it out costs more likelihood than half the logarithm of
the number of trigrams (the Bayesian information criterion).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Documents of each language that a model is fitted on, at most; trigrams are counted in so many buckets.
MOST_DOCUMENTS, BUCKETS = 8_000, 1 << 16
#: Parts that a language's documents are dealt into before the sample is picked.
PARTS = 64
UNKNOWN = "und"
#: Letters stay, all else in ASCII is a space.
PLAIN = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's byte trigrams, in lower case and without runs of spaces, and their counts."""
    x = PLAIN[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    x = x[np.concatenate(([True], (x[1:] != 32) | (x[:-1] != 32)))]
    bucket = ((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761)) >> np.uint32(16)
    count = np.bincount(bucket, minlength=BUCKETS)
    found = np.flatnonzero(count)
    return found, count[found]


@dataclass
class LanguageModel:
    """Names of languages and the probability of each bucket in each."""

    names: list[str]
    chances: np.ndarray

    def shares(self, text: str | None) -> dict[str, float]:
        """Shares of the languages that a text is written in; none if it has no letter."""
        if not text or not self.names or not any(c.isalpha() for c in text):
            return {}
        found, count = trigrams(text)
        chance, penalty = self.chances[:, found], np.log(count.sum()) / 2
        chosen = np.arange(len(self.names))
        share, fit = self._mixture(chance, count)
        while len(chosen) > 1:
            kept = np.arange(len(chosen)) != np.argmin(share)
            fewer, fewer_fit = self._mixture(chance[kept], count, share[kept])
            if fewer_fit < fit - penalty:
                break
            chosen, chance, share, fit = chosen[kept], chance[kept], fewer, fewer_fit
        return {self.names[i]: float(s) for i, s in zip(chosen, share, strict=True)}

    @staticmethod
    def _mixture(chance: np.ndarray, count: np.ndarray, share: np.ndarray | None = None) -> tuple[np.ndarray, float]:
        n = len(chance)
        share = np.full(n, 1 / n) if share is None or share.sum() <= 0 else share / share.sum()
        for _ in range(40 if n > 1 else 0):
            new = share * (chance @ (count / (share @ chance))) / count.sum()
            done = np.abs(new - share).max() < 1e-3
            share = new
            if done:
                break
        return share, float(count @ np.log(share @ chance))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of the largest share, and that share; ``und`` and 0 without letters."""
        return max(self.shares(text).items(), key=lambda x: (x[1], x[0]), default=(UNKNOWN, 0.0))


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", most: int = MOST_DOCUMENTS) -> LanguageModel:
    """Fits a model on documents with a known language, at most so many of each, picked by a hash of their key."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    ids = known.select(key, F.col(lang).alias("lang"), F.xxhash64(key).alias("hash"))
    # Each part keeps its first documents, so no task sorts all of a common language.
    for dealt in (["lang", F.pmod(F.xxhash64("hash"), F.lit(PARTS))], ["lang"]):
        ids = ids.withColumn("rank", F.row_number().over(Window.partitionBy(*dealt).orderBy("hash", key))).where(F.col("rank") <= most)
    sample = known.join(F.broadcast(ids.select(key).distinct()), key).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def counted(part: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(BUCKETS)
        for value in part["text"]:
            found, count = trigrams(value)
            total[found] += count
        return pd.DataFrame({"lang": [part["lang"].iloc[0]], "counts": [total]})

    rows = sorted(sample.groupBy("lang").applyInPandas(counted, "lang string, counts array<double>").collect())
    counts = np.array([r.counts for r in rows]) if rows else np.zeros((0, BUCKETS))
    return LanguageModel([r.lang for r in rows], (counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * BUCKETS))


def with_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` for each whole text; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    guess = docs.withColumn("lang_pred", predicted(F.col(text)))
    return guess.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))
