"""Prepares a corpus for training: from raw documents to token ids, in five stages.

Toxic documents go, then near copies, then passages found earlier. What is left is
mixed by source and encoded. Each stage is a function of (spark, documents, folder of
the tables) whose result is written as Parquet and read by the next.

A null text is like an empty one: no stage finds anything in it, and it has no token ids.
Ids must be unique. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroplex.llm import bpe, jaccard, mixing, substrings, toxicity
from aeroplex.llm.queries import MOST_REPEATS, TOXIC_FROM
from aeroplex.llm.tables import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity, learned from the folder's labels, is below the limit."""
    model = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.with_scores(docs, model, score="toxicity").where(F.col("toxicity") < TOXIC_FROM).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group with similar sets of five-word shingles."""
    others = jaccard.similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur earlier; one of which nothing is left goes."""
    cut = substrings.without_repeats(docs).where("n_removed > 0").select("doc_id", "kept_text")
    left = docs.join(cut, "doc_id", "left").where("kept_text is null or kept_text <> ''")
    left = left.withColumn("text", F.coalesce("kept_text", "text"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice, in mixed order."""
    return mixing.mixed(docs, repeats=MOST_REPEATS).orderBy("mix_position").select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode_texts(docs, bpe.read_ranks()).select("doc_id", "source", "lang", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
