"""Filters pages by their URLs: by given rules first, then by association rules mined from labels.

A URL is described by tokens of fixed kinds: its top-level domain, site and host, the
words of the host's name, its first two folders, its file ending and whether it has a
query. FP-growth finds the combinations of tokens that occur often enough among labelled
pages; those whose pages are mostly to be blocked become rules. An inverted index from
a rule's rarest token to the rule tells which rules a page has to be compared with.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"
#: Stands for the label among the tokens; no token has this form.
BLOCKED = "label=block"
#: Words of a host that become tokens, the last ones. With them a URL has 13 tokens at most, so 8,192
#: combinations, of which 8,192 / min_support can be frequent. This bounds the mined rules.
NAME_WORDS = 6


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def tokens(url: Column) -> Column:
    """The tokens that describe a URL; one without a host has none."""
    labels, folders = F.split(host(url), r"\."), F.split(path(url), "/")
    kind = lambda name, value: F.when(value != "", F.concat(F.lit(f"{name}="), value))
    words = F.slice(F.reverse(F.split(host(url), r"[.-]")), 2, NAME_WORDS)
    single = F.array(
        kind("top", F.try_element_at(labels, F.lit(-1))),
        kind("site", F.substring_index(host(url), ".", -2)),
        kind("host", host(url)),
        kind("folder", F.when(F.size(folders) > 2, F.try_element_at(folders, F.lit(2)))),
        kind("folders", F.when(F.size(folders) > 3, F.array_join(F.slice(folders, 2, 2), "/"))),
        kind("ending", F.regexp_extract(path(url), r"\.([A-Za-z0-9]{1,8})$", 1)),
        F.when(F.contains(url, F.lit("?")), F.lit("query")),
    )
    named = F.transform(words, lambda word: kind("word", word))
    return F.when(host(url) == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.array_compact(F.concat(single, named))))


@dataclass(frozen=True)
class MinedRule:
    """Pages with all these tokens are blocked."""

    tokens: frozenset[str]
    confidence: float


def learn(pages: DataFrame, url: str = "url", blocked: str = "blocked", min_support: float = 0.002, min_confidence: float = 0.6) -> list[MinedRule]:
    """Token combinations found among labelled pages that are mostly to be blocked.

    blocked: true or false; pages without it, or without a host, teach nothing.
    min_support: share of the labelled pages that have the tokens and are blocked.
    min_confidence: share of blocked ones among those that have the tokens. A rule goes
    if a part of its tokens alone blocks with the same confidence or more.
    """
    labelled = pages.where(F.col(blocked).isNotNull()).select(tokens(F.col(url)).alias("tokens"), F.col(blocked).alias("blocked")).where(F.size("tokens") > 0)
    items = F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(labelled.select(items.alias("items")))
    found = model.associationRules.where(F.array_contains("consequent", BLOCKED)).select("antecedent", "confidence").toLocalIterator()
    kept: dict[frozenset[str], float] = {}
    for rule in sorted((MinedRule(frozenset(r.antecedent), r.confidence) for r in found), key=lambda r: (len(r.tokens), sorted(r.tokens))):
        if all(kept.get(part, -1) < rule.confidence for part in _parts(rule.tokens)):
            kept[rule.tokens] = rule.confidence
    return [MinedRule(*rule) for rule in kept.items()]


def _parts(items: frozenset[str]) -> Iterable[frozenset[str]]:
    """All smaller combinations, by the bits of a number."""
    ordered = sorted(items)
    return (frozenset(t for i, t in enumerate(ordered) if bits >> i & 1) for bits in range(1, (1 << len(ordered)) - 1))


def _index(mined: Iterable[MinedRule]) -> dict[str, list[frozenset[str]]]:
    """Rules by the one of their tokens that the fewest rules have."""
    mined = list(mined)
    uses: dict[str, int] = defaultdict(int)
    for rule in mined:
        for token in rule.tokens:
            uses[token] += 1
    index = defaultdict(list)
    for rule in mined:
        index[min(rule.tokens, key=lambda t: (uses[t], t))].append(rule.tokens)
    return dict(index)


def with_verdicts(pages: DataFrame, rules: Iterable[tuple[str, str, str]], mined: Iterable[MinedRule], url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, the given ``rule`` that decides (or null) and the ``verdict``, replacing columns of these names.

    rules: verdict, host and path of each. One fits its host and all subdomains if the
    URL's path starts with the rule's; the longest wins, among equals the first. Where none
    fits, a page is blocked if it has all tokens of a mined rule, else allowed. A URL that
    is null or has no ``://`` has an empty host and path and is allowed.
    """
    given: dict[str, list[tuple[str, str]]] = defaultdict(list)
    for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        given[name].append((start, verdict))
    shared = pages.sparkSession.sparkContext.broadcast((dict(given), _index(mined)))

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judged(hosts: pa.Array, paths: pa.Array, described: pa.Array) -> pa.Array:
        given, index = shared.value
        out = []
        for name, start, has in zip(hosts.to_pylist(), paths.to_pylist(), described.to_pylist(), strict=True):
            labels, best = name.split("."), None
            for i in range(len(labels)):
                suffix = ".".join(labels[i:])
                for begins, verdict in given.get(suffix, ()):
                    if start.startswith(begins) and (best is None or len(suffix + begins) > len(best[0])):
                        best = (suffix + begins, verdict)
            if best is None:
                has = set(has)
                best = (None, BLOCK if any(rule <= has for token in has for rule in index.get(token, ())) else ALLOW)
            out.append({"rule": best[0], "verdict": best[1]})
        return pa.array(out, pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

    address = F.col(url)
    judgement = judged(host(address), path(address), tokens(address))
    kept = [F.col(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    found = pages.select(*kept, host(address).alias("host"), path(address).alias("path"), judgement.alias("rule"))
    return found.withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")})
