"""URL filters on made-up addresses."""

import random

from pyspark.sql import functions as F

from aeroplex.llm import url_rules
from aeroplex.llm.queries import URL_RULES


def judged(spark, urls, mined=()):
    pages = spark.createDataFrame([(u, "mine") for u in urls], "url string, host string")
    return {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.with_verdicts(pages, URL_RULES, mined).collect()}


def test_given_rules(spark):
    expected = {
        "http://A.Example.ORG/es/1?x=/de/": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/17#top": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/a": ("x.com", "/de/a", "com/de/", "block"),
        "http://x.com/fr/a": ("x.com", "/fr/a", "com/fr/", "allow"),
        "http://x.org": ("x.org", "", None, "allow"),
        "http://É.Org?a://b": ("É.org", "", None, "allow"),
        "ftp://a\nb.org/c\nd": ("a\nb.org", "/c\nd", "org/", "allow"),
        "http://": ("", "", None, "allow"), "no scheme/com/de/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    assert judged(spark, expected) == expected


def test_mined_rules(spark):
    rng = random.Random(1)
    urls = [f"http://{rng.choice(['win', 'news'])}-{rng.choice(['casino', 'city'])}.example.net/{rng.choice(['en', 'de'])}/{i}.html" for i in range(600)]
    rows = [(u, ("win-casino" in u) != (rng.random() < 0.05)) for u in urls] + [(None, True), (urls[0], None), ("nothing", True)]
    mined = url_rules.learn(spark.createDataFrame(rows, "url string, blocked boolean"), min_support=0.05)
    assert any(rule.tokens == {"host=win-casino.example.net"} for rule in mined)
    assert all(rule.confidence >= 0.6 for rule in mined)
    found = judged(spark, urls, mined)
    assert {u: v[-1] == "block" for u, v in found.items()} == {u: "win-casino" in u for u in urls}


def test_combination_of_tokens(spark):
    """Neither token alone is a rule: only both together block, on hosts not seen before too."""
    rng = random.Random(2)
    urls = [f"http://{rng.choice(['win', 'news'])}.s{i}.example.net/{rng.choice(['ads', 'text'])}/x/y{i}" for i in range(800)]
    labelled = spark.createDataFrame([(u, "//win." in u and "/ads/" in u) for u in urls], "url string, blocked boolean")
    found = judged(spark, ["http://win.new.example.net/ads/x/1", "http://win.new.example.net/text/x/1", "http://news.new.example.net/ads/x/1"], url_rules.learn(labelled, min_support=0.05))
    assert [v[-1] for v in found.values()] == ["block", "allow", "allow"]


def test_nothing_to_learn(spark):
    assert url_rules.learn(spark.createDataFrame([], "url string, blocked boolean")) == []
    assert spark.createDataFrame([("http://a.b/c", "x")], "url string, path string").select(url_rules.tokens(F.col("url"))).first()[0] == ["top=b", "site=a.b", "host=a.b", "word=a"]
