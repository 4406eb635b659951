"""Running token totals by source, language and tokenizer version.

Totals are additive: a new document adds its count, a deleted one subtracts it, a
revised one adds the difference. Changes arrive in batches. A batch's summed changes
are written first and its commit record after them, so a batch that failed half-way
counts for nothing, and one that is sent again counts once.
"""

from __future__ import annotations

import uuid
from functools import lru_cache

import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroplex.llm.bpe import SPLIT_PATTERN, parse_ranks

GROUP = ["source", "lang", "tokenizer"]
CHANGES = "source string, lang string, tokenizer string, documents long, tokens long"


@lru_cache(maxsize=4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("counted", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})


def token_count(spark: SparkSession, text: Column, ranks: bytes) -> Column:
    """Tokens of each whole text under a rank file's vocabulary; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("long")
    def counted(texts):
        encode = _encoding(shared.value).encode_ordinary
        return texts.map(lambda t: len(encode(t)) if t else 0).astype("int64")

    return counted(text)


def changes(before: DataFrame, after: DataFrame, key: str = "doc_id") -> DataFrame:
    """Signed changes between two tables of counts (key, source, lang, tokenizer, tokens).

    What both hold alike cancels out. A revised document appears with its old
    count taken away and its new one added; repeated rows count as often as they occur.
    """
    signed = [t.select(key, *GROUP, F.lit(sign).cast("long").alias("documents"), (sign * F.col("tokens")).cast("long").alias("tokens")) for t, sign in ((before, -1), (after, 1))]
    summed = signed[0].union(signed[1]).groupBy(key, *GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where("documents <> 0 or tokens <> 0")


class TokenTotals:
    """Totals kept in a folder that all executors can reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.deltas, self.commits = spark, f"{path}/deltas", f"{path}/commits"
        for folder, schema in ((self.deltas, f"attempt string, {CHANGES}"), (self.commits, "batch string, attempt string")):
            spark.createDataFrame([], schema).write.mode("append").parquet(folder)

    def _committed(self) -> DataFrame:
        return self.spark.read.schema("batch string, attempt string").parquet(self.commits)

    def commit(self, batch: str, signed: DataFrame) -> bool:
        """Applies a batch of signed changes once; False if it had been applied before.

        signed: source, lang, tokenizer, documents and tokens; null numbers count as 0.
        """
        if self._committed().where(F.col("batch") == batch).head(1):
            return False
        attempt = uuid.uuid4().hex
        summed = signed.groupBy(*GROUP).agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("documents", "tokens")))
        summed.select(F.lit(attempt).alias("attempt"), *GROUP, "documents", "tokens").write.mode("append").parquet(self.deltas)
        self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")).write.mode("append").parquet(self.commits)
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, lang and tokenizer; groups without either are left out."""
        counted = self._committed().groupBy("batch").agg(F.min("attempt").alias("attempt"))
        deltas = self.spark.read.schema(f"attempt string, {CHANGES}").parquet(self.deltas)
        summed = deltas.join(counted, "attempt", "left_semi").groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return summed.where("documents <> 0 or tokens <> 0")
