"""Toxicity scores from a learned lexicon, its misspellings and their context.

The lexicon holds stems that toxic documents of a bounded labelled sample use, or use
repeatedly, and clean ones don't. A stem must be frequent, or explain documents that
stronger stems don't, so a language with few toxic documents has stems too.
The lexicon's trie is intersected with Levenshtein automata: a state is
the set of trie nodes reached, each with the edits spent so far, and is worked out
when a text first needs it. A word is a hit if it begins with a stem, or if it is
a stem with one edit (two from nine letters on).

A hit between quotation marks, or close to a word that reports speech, is quoted
and counts apart from abuse. A logistic model weighs the abuse in the whole text,
the densest window of words, and the quotations.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each class that a model is fitted on, at most.
MOST_TOXIC, MOST_CLEAN = 2_000, 4_000
#: Words on each side of a hit that tell how it is meant.
CONTEXT = 10
MOST_WORDS = 500_000
#: The logarithm of a stem's odds against clean texts is this high, and so many toxic texts without a stronger stem have it, or this share of all.
LEAST_ODDS, LEAST_TEXTS, LEAST_SHARE = 3.0, 3, 0.025

WORD = re.compile(r"[^\W_]+(?:[*@$!'][^\W_]+)*")
QUOTED = re.compile(r'"[^"\n]+"|“[^”\n]+”|«[^»\n]+»|„[^“”\n]+[“”]')
REPORTING = frozenset("said says called wrote quote quoted reported word term insult dijo llamó palabra dit appelé mot sagte nannte wort".split())


class FuzzyLexicon:
    """Stems in a trie, matched with edits by a lazily built automaton."""

    def __init__(self, stems: dict[str, float], exact_only: Iterable[str] = ()):
        self.stems = dict(sorted(stems.items()))
        exact_only = set(exact_only)
        self.nodes: list[dict[str, int]] = [{}]
        self.stem: list[str | None] = [None]
        self.edits: list[int] = [0]  # most that any stem below a node allows
        for stem in self.stems:
            allowed = 0 if stem in exact_only or len(stem) < 5 else 1 + (len(stem) > 8)
            node = 0
            for letter in stem:
                self.edits[node] = max(self.edits[node], allowed)
                if letter not in self.nodes[node]:
                    self.nodes[node][letter] = len(self.nodes)
                    self.nodes.append({})
                    self.stem.append(None)
                    self.edits.append(0)
                node = self.nodes[node][letter]
            self.edits[node], self.stem[node] = max(self.edits[node], allowed), stem
        self.allowed = {s: 0 if s in exact_only or len(s) < 5 else 1 + (len(s) > 8) for s in self.stems}
        self.start = self._closed({0: 0})
        self.steps: dict[tuple, dict[str, tuple]] = {}
        self.known: dict[str, tuple[str, int] | None] = {}

    def _closed(self, state: dict[int, int]) -> tuple:
        """Adds what is reached by leaving out letters of a stem."""
        waiting = list(state.items())
        for node, spent in waiting:
            if spent < self.edits[node]:
                for after in self.nodes[node].values():
                    if state.get(after, 9) > spent + 1 and spent + 1 <= self.edits[after]:
                        state[after] = spent + 1
                        waiting.append((after, spent + 1))
        return tuple(sorted(state.items()))

    def _step(self, state: tuple, letter: str) -> tuple:
        out: dict[int, int] = {}
        for node, spent in state:
            reached = [(node, spent + 1)] + [(after, spent + (letter != x)) for x, after in self.nodes[node].items()]
            for after, cost in reached:
                if cost <= self.edits[after] and out.get(after, 9) > cost:
                    out[after] = cost
        return self._closed(out)

    def match(self, word: str) -> tuple[str, int] | None:
        """The stem that a word is or begins with, and the edits between them."""
        state = self.start
        for letter in word:
            steps = self.steps.setdefault(state, {})
            if letter not in steps:
                steps[letter] = self._step(state, letter)
            state = steps[letter]
            if not state:
                return None
            for node, spent in state:
                if not spent and self.stem[node]:
                    return self.stem[node], 0
        ended = [(spent, self.stem[node]) for node, spent in state if self.stem[node] and spent <= self.allowed[self.stem[node]]]
        return min(ended)[::-1] if ended else None

    def hits(self, words: list[str]) -> list[tuple[int, str, int]]:
        """Positions of hits with their stems and edits."""
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self.match(word)
        known = self.known
        return [(i, *known[w]) for i, w in enumerate(words) if known[w]]


@dataclass
class ToxicityModel:
    """A lexicon and the weights of what it finds. Without stems every score is 0."""

    stems: dict[str, float] = field(default_factory=dict)
    exact_only: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()

    def __post_init__(self):
        self.lexicon = FuzzyLexicon(self.stems, self.exact_only)

    def __reduce__(self):
        return ToxicityModel, (self.stems, self.exact_only, self.weights)

    def features(self, text: str | None) -> list[float]:
        text = (text or "").lower()
        words = WORD.findall(text)
        hits = self.lexicon.hits(words)
        if not hits:
            return [1.0, 0.0, 0.0, 0.0, 0.0]
        quotes = [m.span() for m in QUOTED.finditer(text)]
        starts = [m.start() for m in WORD.finditer(text)] if quotes else []
        abuse, quoted = [], 0.0
        for i, stem, edits in hits:
            weight = self.stems[stem] / (1 + edits)
            near = REPORTING.intersection(words[max(0, i - CONTEXT) : i])
            if near or any(a <= starts[i] < b for a, b in quotes):
                quoted += weight
            else:
                abuse.append((i, weight))
        dense, first, held = 0.0, 0, 0.0
        for i, weight in abuse:
            held += weight
            while abuse[first][0] < i - 2 * CONTEXT:
                held -= abuse[first][1]
                first += 1
            dense = max(dense, held)
        total = sum(w for _, w in abuse)
        return [1.0, np.log1p(total), np.log1p(dense), np.log1p(100 * total / len(words)), np.log1p(quoted)]

    def score(self, text: str | None) -> float:
        """Between 0 and 1; higher for texts like those labelled toxic."""
        if not self.weights:
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.weights, self.features(text)), -30, 30))))


def _uses(text: str, among: set[str] | None = None) -> Counter:
    """How many words of a text begin with each stem of 4 to 14 letters. A set to choose among holds the beginnings of its stems."""
    uses: Counter = Counter()
    for word, n in Counter(WORD.findall(text.lower())).items():
        for end in range(4, min(len(word), 14) + 1):
            stem = word[:end]
            if among is not None and stem not in among:
                break
            uses[stem] += n
    return uses


def _with_stem(texts: list[str], among: set[str] | None = None) -> tuple[Counter, Counter]:
    """In how many texts words begin with each stem: once or more, and twice or more."""
    once, again = Counter(), Counter()
    for text in texts:
        uses = _uses(text, among)
        once.update(uses.keys())
        again.update(s for s, n in uses.items() if n > 1)
    return once, again


def _telling(toxic: list[str], clean: list[str]) -> dict[str, tuple[int, float]]:
    """Stems that tell toxic texts from clean ones, with the toxic texts and log odds of single or of repeated use, whichever tells more."""
    in_toxic = _with_stem(toxic)
    tried = {s for s, n in in_toxic[0].items() if n >= LEAST_TEXTS}
    in_clean = _with_stem(clean, tried)
    chance, found = len(toxic) / (len(toxic) + len(clean)), {}
    for with_toxic, with_clean in zip(in_toxic, in_clean, strict=True):
        for stem in tried:
            n, other = with_toxic[stem], with_clean[stem]
            odds = float(np.log((n + 0.5) / (len(toxic) + 1)) - np.log((other + 0.5) / (len(clean) + 1)))
            if n < LEAST_TEXTS or odds < LEAST_ODDS:
                continue
            # Chernoff's bound: of all stems tried, less than one gets this far by chance.
            surprise = n * np.log(n / (n + other) / chance) + (other * np.log(other / (n + other) / (1 - chance)) if other else 0)
            if surprise > np.log(len(tried)) and n * odds > np.prod(found.get(stem, (0, 0))):
                found[stem] = n, odds
    return found


def fit(toxic: list[str], clean: list[str]) -> ToxicityModel:
    """A model from labelled texts. Copies of a text count once."""
    toxic, clean = sorted(set(toxic)), sorted(set(clean))
    if not toxic or not clean:
        return ToxicityModel()
    telling = _telling(toxic, clean)
    begun = {s[:end] for s in telling for end in range(4, len(s) + 1)}
    holders: dict[str, set[int]] = {s: set() for s in telling}
    for i, text in enumerate(toxic):
        for stem in _uses(text, begun).keys() & telling.keys():
            holders[stem].add(i)
    stems: dict[str, float] = {}
    explained: set[int] = set()
    # Of stems that begin alike, the one that tells most; the longest of equals.
    for stem in sorted(telling, key=lambda s: (-np.prod(telling[s]), -len(s), s)):
        # Near copies of a toxic text share its harmless words too; a stronger stem explains them.
        needed = telling[stem][0] >= LEAST_SHARE * len(toxic) or len(holders[stem] - explained) >= LEAST_TEXTS
        if needed and not any(stem.startswith(s) or s.startswith(stem) for s in stems):
            stems[stem] = telling[stem][1]
            explained |= holders[stem]
    # Edits are allowed where near spellings aren't ordinary words.
    near: Counter = Counter()
    lexicon = FuzzyLexicon(stems)
    for text in clean:
        near.update({stem for _, stem, edits in lexicon.hits(WORD.findall(text.lower())) if edits})
    model = ToxicityModel(stems, tuple(s for s in stems if near[s] > len(clean) // 1000), (0.0,) * 5)
    x = np.array([model.features(t) for t in [*toxic, *clean]])
    y = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    weights, ridge = np.zeros(5), np.diag([1e-3, 0.1, 0.1, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights = weights + np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ weights)
    model.weights = tuple(weights.tolist())
    return model


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", most: tuple[int, int] = (MOST_TOXIC, MOST_CLEAN)) -> ToxicityModel:
    """Fits a model on labelled documents, at most so many toxic and clean ones, picked by a hash of their key."""
    ids = [labels.where(F.col(toxic) == y).select(key).orderBy(F.xxhash64(key), key).limit(n) for y, n in zip((1, 0), most, strict=True)]
    rows = [docs.select(key, F.col(text).alias("text")).join(F.broadcast(i), key).where("text is not null").select("text").collect() for i in ids]
    return fit(*([r.text for r in part] for part in rows))


def with_scores(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Adds the score of each whole text; null and empty texts get what a text without hits gets."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts):
        return texts.map(lambda t: shared.value.score(t))

    return docs.withColumn(score, scored(F.col(text)))
