"""Every stage of the corpus pipeline on a small made-up corpus with odd rows."""

import random

import pytest

import corpus_pipeline as pipeline
from aeroplex.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark):
    """The insult is made up. Documents 500 and up are the cases that the stages look for."""
    rng = random.Random(12)
    say = lambda n: " ".join("".join(rng.choices("abcdeorst", k=rng.randint(2, 8))) for _ in range(n))
    texts = {i: say(60) for i in range(120)}
    toxic = {200 + i: f"{say(20)} you grumblefink you {say(20)} grumblefink" for i in range(40)}
    shared, head = say(50), say(60)
    texts |= {500: texts[3], 501: texts[4] + " more", 502: f"{say(60)}\n\n{shared}\n\nthis stays\nin lines", 503: f"{head}\n{shared}\nthat\n  stays too", 504: None, 505: ""}
    rows = [(i, t, None if i % 5 == 0 else "en", "big" if i % 3 else None, None if t is None else len(t)) for i, t in (texts | toxic).items()]
    labels = [(i, int(i in toxic)) for i in [*range(120), *toxic]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(labels, "doc_id long, toxic int"), set(toxic), head


def test_stages(spark, corpus, tmp_path):
    docs, labels, toxic, head = corpus
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = lambda frame: {r.doc_id: r.text for r in frame.collect()}
    given = rows(docs)
    docs.write.parquet(f"{tmp_path}/0")
    kept = []
    for k, (_, stage) in enumerate(pipeline.STAGES):
        docs = stage(spark, spark.read.parquet(f"{tmp_path}/{k}"), str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{k + 1}")
        kept.append(spark.read.parquet(f"{tmp_path}/{k + 1}"))
    clean, single, cut, mixed = map(rows, kept[:4])
    assert clean == {i: t for i, t in given.items() if i not in toxic}
    assert single == {i: t for i, t in clean.items() if i not in (500, 501)}
    assert cut == single | {503: f"{head}\nthat\n  stays too"}
    assert mixed == cut and all(frame.columns == pipeline.COLUMNS for frame in kept[:4])
    coder = bpe.BytePairTransducer(bpe.parse_ranks(bpe.read_ranks()))
    assert {r.doc_id: coder.decode_bytes(r.token_ids).decode() for r in kept[4].collect()} == {i: t or "" for i, t in cut.items()}


def test_empty_corpus(spark, corpus, tmp_path):
    corpus[1].write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).collect() == []
