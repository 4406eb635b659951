"""Jobs over a corpus: functions of (spark, data folder) that apply an operator to a whole table.

Tables are Parquet, named ``<table>.parquet``: ``documents`` (doc_id, text, lang,
source), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroplex.llm import bpe, jaccard, languages, mixing, substrings, toxicity, url_rules, vectors
from aeroplex.llm.tables import scratch, stored
from aeroplex.llm.token_counts import TokenTotals, changes, token_count

#: A document counts as toxic from this score on.
TOXIC_FROM = 0.3
#: How much more often than the least repeated source another may be seen in a mix.
MOST_REPEATS = 2.0
#: Which pages to take whatever their labels say: verdict, host and path.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words or more that occur earlier."""
    found = substrings.without_repeats(_documents(spark, folder), size=20)
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity; a quarter of the labels is held out to measure it."""
    docs = _documents(spark, folder).select("doc_id", "text")
    held_out = _held_out(4, 2)
    model = toxicity.learn(docs.where(~held_out), spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    scored = toxicity.with_scores(docs, model, score="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with the same label and a cosine of 0.98 or more."""
    return vectors.similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), least=0.98)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their shingles of four words."""
    return jaccard.similar_documents(_documents(spark, folder), size=4, percent=85)


def token_totals(spark: SparkSession, folder: str, ranks: bytes | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, loaded in batches that also revise, delete and repeat counts."""
    docs = _documents(spark, folder)
    counts = docs.select("doc_id", "source", "lang", F.lit("byte_bpe_multi_50k").alias("tokenizer"), token_count(spark, F.col("text"), ranks or bpe.read_ranks()).alias("tokens"))
    counts = stored(counts)
    totals = TokenTotals(spark, scratch(spark))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    # The first batch has outdated counts in part 1, and part 2 too early: the second revises the one and deletes the other.
    early = counts.where(part < 3).withColumn("tokens", F.col("tokens") + (part == 1).cast("long"))
    revised = counts.where(part < 2)
    totals.commit("early", changes(counts.limit(0), early))
    totals.commit("revised", changes(early, revised))
    for _ in range(2):  # sent again, it counts once
        totals.commit("rest", changes(revised, counts))
    return totals.totals()


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mix that is as even as it can be with no source repeated more than twice as often."""
    docs = _documents(spark, folder).select("doc_id", "source", "text")
    return mixing.mixed(docs, repeats=MOST_REPEATS).select("doc_id", "source", "mix_pass", "mix_position")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's main language; a third of the documents is held out to measure it."""
    docs = _documents(spark, folder).select("doc_id", "text", "lang")
    held_out = _held_out(3, 1)
    model = languages.learn(docs.where(~held_out))
    return languages.with_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, folder: str, ranks: bytes | None = None) -> DataFrame:
    """Each document's token ids and the text decoded from them, as digests."""
    return bpe.round_trip(_documents(spark, folder), ranks or bpe.read_ranks())


def filtered_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, by its URL alone: by the given rules, then by what is mined from the labels of the documents that URLs end with."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked"))
    document = F.regexp_extract(url_rules.path(F.col("url")), r"/(\d{1,18})(?:\.\w+|/)?$", 1)
    labelled = pages.withColumn("doc_id", document.try_cast("long")).join(labels, "doc_id")
    return url_rules.with_verdicts(pages, URL_RULES, url_rules.learn(labelled)).select("page_id", "host", "path", "rule", "verdict")
