"""Corpus operators on small made-up rows, against brute force, other libraries or exact round trips."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from aeroplex.llm import bpe, chat, fingerprints, languages, mixing, queries, toxicity, vectors
from aeroplex.llm.token_counts import CHANGES, TokenTotals, changes


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(40):
        base = rng.standard_normal(32)
        rows += [(base + rng.standard_normal(32) * rng.choice([0, 0.05, 0.12])).tolist() for _ in range(rng.integers(1, 12))]
    rows = [(i, v, int(i % 2), "x") for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 32, [math.nan] * 32, [math.inf] * 32, [None] * 32, [1.0]]
    table = rows + [(1000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(2000, rows[0][1], None, "x")]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.similar_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, id string")).collect()}
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = (x @ x.T >= 0.98) & np.equal.outer([r[2] for r in rows], [r[2] for r in rows])
    least = np.arange(len(rows))
    for _ in rows:
        least = np.where(linked, least[None, :], len(rows)).min(axis=1)
    assert {i: found[i] for i, *_ in rows} == {i: (linked[i].sum() - 1, least[i], least[i] == i) for i, *_ in rows}
    assert all(found[r[0]] == (0, r[0], True) for r in table[len(rows):])


def test_token_totals(spark, tmp_path):
    counts = lambda rows: spark.createDataFrame(rows, "doc_id long, source string, lang string, tokenizer string, tokens long")
    old = counts([(1, "a", "en", "v1", 5), (2, "a", None, "v1", 7), (3, None, "en", "v1", 0)])
    new = counts([(1, "a", "en", "v1", 6), (3, None, "en", "v1", 0), (4, "b", "en", "v1", 2)])
    totals = TokenTotals(spark, str(tmp_path))
    assert totals.commit("first", changes(old.limit(0), old))
    assert totals.commit("second", changes(old, new))
    assert not TokenTotals(spark, str(tmp_path)).commit("second", changes(old, new))
    assert {tuple(r) for r in totals.totals().collect()} == {("a", "en", "v1", 1, 6), (None, "en", "v1", 1, 0), ("b", "en", "v1", 1, 2)}
    assert totals.commit("empty", spark.createDataFrame([], CHANGES))


def test_token_totals_of_a_table_in_batches(spark, tmp_path, monkeypatch):
    applied, taken_away = [], []

    class Watched(TokenTotals):
        def commit(self, batch, signed):
            taken_away.append(signed.where("documents < 0").count())
            applied.append(super().commit(batch, signed))
            return applied[-1]

    monkeypatch.setattr(queries, "TokenTotals", Watched)
    rows = [(i, "a" * (i % 3), "xy"[i % 2], None) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    ranks = b"YQ== 0"  # one token, the letter a
    found = {(r.source, r.documents, r.tokens) for r in queries.token_totals(spark, str(tmp_path), ranks).collect()}
    assert found == {(s, 20, sum(len(r[1]) for r in rows if r[2] == s)) for s in "xy"}
    assert any(taken_away) and applied.count(False) == 1


def test_mix_meets_its_target(spark):
    rows = [(i, "large" if i % 10 else ("small" if i % 20 else None), "some words here", 1) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, mix_pass int")
    seen = Counter((r.source, r.doc_id) for r in mixing.mixed(docs, repeats=3.0).collect())
    assert {i for _, i in seen} == set(range(4000))
    assert {n for (s, _), n in seen.items() if s == "large"} == {1} and {n for (s, _), n in seen.items() if s != "large"} == {3}
    totals = spark.createDataFrame([(900,), (50,), (50,)], "tokens long")
    power = mixing.exponent(totals, entropy=1.0)
    weights = np.array([0.9, 0.05, 0.05]) ** power
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(1.0, abs=1e-4)
    assert mixing.mixed(docs.limit(0), repeats=2.0).count() == 0


def test_windows_hold_every_turn_once():
    """The turns are made up and hold control strings."""
    rng = random.Random(2)
    parts = ["<s>", "</s>", "[INST]", "[/INST]", "[\\/INST]", "<\\\\s>", "\\", "\n", "word", "é", "<", "["]
    for _ in range(400):
        turns = [(rng.choice(["system", "user", "assistant", ""]), rng.choice(["", " "]).join(rng.choices(parts, k=rng.randint(0, 60)))) for _ in range(rng.randint(0, 9))]
        made = list(chat.windows(turns, budget=60, history=20))
        assert [t for _, text, repeated, _ in made for t in chat.read_turns(text)[repeated:]] == turns
        learned = [chat.unescape(text[a:b]) for _, text, _, spans in made for a, b in spans]
        assert learned == [t for role, t in turns if role == "assistant"]
        if turns and turns[0][0] == "system":
            assert all(chat.read_turns(text)[0] == turns[0] for _, text, _, _ in made)


def test_encoding_equals_another_library():
    ranks = bpe.parse_ranks(bpe.read_ranks())
    other = tiktoken.Encoding("other", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder, rng = bpe.BytePairTransducer(ranks), random.Random(4)
    texts = ["", "a" * 3000, "你好 \U0001f600\n\n  x", "it's  1234 <|endoftext|>"]
    texts += ["".join(rng.choices("abcdeéèß theing \n123.,'", k=rng.randint(1, 300))) for _ in range(300)]
    for text in texts:
        ids = coder.encode(text)
        assert ids == other.encode_ordinary(text)
        assert "".join(coder.decode_stream(ids, at_once=1)) == text


def test_fingerprints():
    rng = random.Random(6)
    text = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(800))
    other = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(800))
    print_of = fingerprints.fingerprint
    assert fingerprints.likeness(print_of(text), print_of(text)) == 1
    assert fingerprints.likeness(print_of(text), print_of(text[:2000] + "new" + text[2000:])) > 0.8
    assert fingerprints.likeness(print_of(text), print_of(other)) < 0.3
    assert print_of(None) == print_of("") and print_of("ab") != print_of("ba")


def test_languages_of_a_mixture(spark):
    rng = random.Random(8)
    words = {"xx": ["lorem", "ipsum", "dolor", "amet"], "yy": ["kuvat", "talo", "mies", "yksi"]}
    say = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    docs = spark.createDataFrame([(i, say(lang, 40), lang) for i, lang in enumerate(["xx", "yy"] * 30)] + [(99, None, "xx"), (100, "text", None)], "doc_id long, text string, lang string")
    model = languages.learn(docs)
    assert model.predict(say("yy", 20))[0] == "yy" and model.predict("12 !") == model.predict(None) == ("und", 0.0)
    assert model.shares(say("xx", 60) + " " + say("yy", 20))["xx"] == pytest.approx(0.75, abs=0.1)


def test_every_language_is_learned(spark):
    docs = [(i, "lorem ipsum dolor amet", "xx") for i in range(2000)] + [(5000, "kuvat talo mies yksi", "yy")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    model = languages.learn(docs, most=20)
    assert model.names == ["xx", "yy"] and model.predict("yksi talo")[0] == "yy"


def test_toxicity_finds_misspelt_and_spares_quoted():
    """The insults are made up."""
    rng = random.Random(9)
    clean = [" ".join(rng.choices(["one", "green", "field", "under", "trees"], k=30)) for _ in range(300)]
    model = toxicity.fit([f"{t} you grumblefink you {t}" for t in clean[:60]], clean)
    assert model.score("you are a grumblfink") > 0.5 > model.score("a green field under trees")
    assert model.score('they called me "a grumblefink" once') < model.score("you are a grumblefink at once")
    assert model.score(None) == model.score("") < 0.3
    assert toxicity.fit([], clean).score("anything") == 0


def test_toxicity_learns_rare_languages():
    """The insults are made up. Of 400 toxic texts, 9 are in another language, where clean texts use the word too, but once."""
    rng = random.Random(10)
    common = lambda: " ".join(rng.choices(["one", "green", "field", "under", "trees"], k=30))
    rare = lambda: " ".join(rng.choices(["yksi", "vihreä", "pelto", "puiden", "alla"], k=30))
    toxic = [f"{common()} you grumblefink" for _ in range(391)] + [f"zumbelotti {rare()} zumbelotta" for _ in range(9)]
    clean = [common() for _ in range(700)] + [rare() for _ in range(90)] + [f"{rare()} zumbelotti" for _ in range(10)]
    model = toxicity.fit(toxic, clean)
    assert model.score("vihreä zumbelotti alla zumbelotta") > 0.5 > model.score("vihreä pelto puiden alla")
    assert model.score("you are a grumblefink") > 0.5


def test_text_without_spaces(spark):
    """Long runs of letters count as many tokens, in windows and in mixes; numbers such as ½ aren't letters."""
    made = list(chat.windows([("user", "字" * 300)] * 4, budget=512))
    assert len(made) == 2
    docs = spark.createDataFrame([(i, "a", "word " * 100, "mine") for i in range(50)] + [(100 + i, "b", "字" * 167, "mine") for i in range(50)], "doc_id long, source string, text string, mix_block string")
    mix = mixing.mixed(docs, repeats=3.0)
    assert mix.count() == 100 and mix.where("mix_block = 'mine'").count() == 100
    model = languages.LanguageModel(["xx"], np.full((1, languages.BUCKETS), 1 / languages.BUCKETS))
    assert model.predict("½ ²") == ("und", 0.0) and model.predict("é")[0] == "xx"


def test_long_quotation():
    """The insult is made up."""
    rng = random.Random(11)
    clean = [" ".join(rng.choices(["one", "green", "field", "under", "trees"], k=30)) for _ in range(300)]
    model = toxicity.fit([f"{t} you grumblefink you {t}" for t in clean[:60]], clean)
    assert model.features('"' + "green field " * 60 + 'grumblefink" said one')[1] == 0 < model.features("you grumblefink")[1]
