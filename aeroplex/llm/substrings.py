"""Removal of passages that already occur earlier in a corpus, by suffix automata.

A word goes if some window of ``size`` consecutive words that covers it starts
earlier elsewhere: in a document of smaller id, or further up in the same one.

Suffix automata of the whole corpus would fit no machine, and not every document
needs every shard. So the reference text is cut into the passages that recur,
and each document gets those it shares:

1. Every window of ``size`` words holds an *anchor*, a run of ``ANCHOR`` words
   picked by its hash alone. Equal windows have equal anchors, so text around an
   anchor that occurs once is new.
2. For the windows around the other anchors, their first place is looked up by
   hash. The passages there are the document's reference.
3. Suffix automata of these passages, in shards of bounded size, read the
   document; its matching statistics give the spans of ``size`` words or more
   that the passages hold. This compares the words themselves.

Exact copies of a document are found first and take no part in this.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroplex.llm.tables import lent, stored
from aeroplex.llm.words import runs_hashed, word_blocks

WINDOW = 20
ANCHOR = 6
SPACES = " \t\n\v\f\r"
WORD_AND_SPACE = re.compile(f"[^{SPACES}]+[{SPACES}]*")
#: Words of reference text in one automaton.
SHARD_WORDS = 50_000


class SuffixAutomaton:
    """All runs of words within some passages, each with the place where it first ends.

    A separator that equals no word stands after each passage.
    """

    def __init__(self, passages: Iterable[list[bytes]]):
        self.next: list[dict] = [{}]
        self.link, self.length, self.first = [-1], [0], [-1]
        last = at = 0
        for number, words in enumerate(passages):
            for word in (*words, number):
                last = self._extend(last, word, at)
                at += 1

    def _state(self, following: dict, link: int, length: int, first: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes | int, at: int) -> int:
        following, link, length = self.next, self.link, self.length
        new, p = self._state({}, 0, length[last] + 1, at), last
        while p >= 0 and word not in following[p]:
            following[p][word] = new
            p = link[p]
        if p >= 0:
            q = following[p][word]
            if length[q] > length[p] + 1:
                whole, q = q, self._state({**following[q]}, link[q], length[p] + 1, self.first[q])
                link[whole] = q
                while p >= 0 and following[p].get(word) == whole:
                    following[p][word] = q
                    p = link[p]
            link[new] = q
        return new

    def matches(self, words: list[bytes], size: int) -> Iterator[tuple[int, int]]:
        """For each run of so many words that occurs here: its start, and the start of its first place."""
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state = following[state][word]
                matched += 1
            while state and length[link[state]] >= size:
                state = link[state]
                matched = length[state]
            if matched >= size:
                yield end - size, self.first[state] + 1 - size


def earlier_words(words: list[bytes], passages: list[tuple[int, list[bytes]]], size: int = WINDOW) -> np.ndarray:
    """Marks the words of a document that are covered by a window found in earlier text.

    passages: the place of each in the document, -1 if it is from an earlier document.
    """
    gone = np.zeros(len(words) + 1, int)
    shards, room = [[]], SHARD_WORDS
    for place, text in sorted(passages, key=lambda x: x[0]):
        for k in range(0, max(1, len(text) - size + 1), SHARD_WORDS):
            part = text[k : k + SHARD_WORDS + size - 1]
            if room < len(part) and shards[-1]:
                shards.append([])
                room = SHARD_WORDS
            shards[-1].append((place + k if place >= 0 else -1, part))
            room -= len(part)
    for shard in shards:
        # The document's own passages come last and in order, so that a first place is the earliest start.
        places = np.concatenate([[*(np.arange(len(p)) + at if at >= 0 else np.full(len(p), -1)), -1] for at, p in shard]) if shard else []
        for start, first in SuffixAutomaton(p for _, p in shard).matches(words, size):
            if places[first] < start:
                gone[start] += 1
                gone[start + size] -= 1
    return np.cumsum(gone[:-1]) > 0


def _anchor_rows(key: str, size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1)):
                span = size - ANCHOR + 1
                n = len(block.hashes) - ANCHOR + 1
                if n < span:
                    continue
                # One pass over all texts of the block: runs and windows across a border never count.
                text = np.repeat(np.arange(len(block)), block.counts())
                at = np.arange(n)
                runs = runs_hashed(block.hashes, at, at + ANCHOR)
                least = sliding_window_view(runs, span).min(axis=1)
                least = np.where(text[: len(least)] == text[size - 1 :], least, np.uint64(0))
                edge = np.zeros(span - 1, np.uint64)
                chosen = np.flatnonzero(sliding_window_view(np.concatenate([edge, least, edge]), span).max(axis=1) == runs)
                owner = text[chosen]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(block.first + owner)), pa.array((chosen - block.bounds[owner]).astype(np.int32)), pa.array(runs[chosen].view(np.int64))],
                    names=[key, "at", "anchor"],
                )

    return rows


def _window_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = batch.column(2)
            for block in word_blocks(batch.column(1)):
                text, start, hashes = block.windows(size)
                room = np.maximum(block.counts() - size + 1, 0)
                base = np.cumsum(room) - room
                near = np.zeros(len(text) + 1, int)
                for i in range(len(block)):
                    at = anchors[block.first + i].values.to_numpy()
                    np.add.at(near, base[i] + np.maximum(at + ANCHOR - size, 0), 1)
                    np.add.at(near, base[i] + np.minimum(at + 1, room[i]), -1)
                kept = np.flatnonzero(np.cumsum(near[:-1]) > 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(block.first + text[kept])), pa.array(start[kept].astype(np.int32)), pa.array(hashes[kept].view(np.int64))],
                    names=["id", "start", "hash"],
                )

    return rows


def _passages(size: int):
    """Cuts the asked windows out of a text; those that touch or overlap become one passage."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, last = [], None
            for owner, source, text, starts in zip(batch["owner"], batch["id"], batch["text"], batch["starts"], strict=True):
                if source != last:  # those who share passages of a text mostly follow each other
                    words, last = text.encode().split(), source
                starts = np.sort(starts)
                for run in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1):
                    out.append((owner, int(run[0]) if owner == source else -1, b" ".join(words[run[0] : run[-1] + size]).decode()))
            yield pd.DataFrame(out, columns=["id", "place", "passage"])

    return rows


def _without(size: int):
    """Cuts a text's repeated words out, each with the white space after it. The rest keeps its lines."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text, passages in zip(batch["id"], batch["text"], batch["passages"], strict=True):
                words = text.encode().split()
                gone = earlier_words(words, [(p["place"], p["passage"].encode().split()) for p in passages], size)
                kept = [w for w, g in zip(words, gone, strict=True) if not g]
                spaced = [w for w, g in zip(WORD_AND_SPACE.findall(text), gone, strict=True) if not g]
                out.append((key, int(gone.sum()), "".join(spaced).rstrip(SPACES) if gone.any() else None, hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pd.DataFrame(out, columns=["id", "n_removed", "kept_text", "kept_sha256"])

    return rows


def _word_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [(text.as_py() or "").encode().split() for text in batch.column(1)]
        digests = [hashlib.sha256(b" ".join(w)).hexdigest() for w in words]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, words), pa.int64()), pa.array(digests, pa.string())], names=["id", "n_words", "digest"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """One row per document: what is left of it when text found earlier is removed.

    Columns: the key, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept
    words joined by one space) and ``kept_text``, the text without the removed words
    and the white space after each, or null where nothing was removed. Keys must be unique whole numbers; rows without one are
    left out. A null text has no words.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    same = stored(docs.mapInArrow(_word_digests, "id long, n_words long, digest string"))
    firsts = same.where(F.col("n_words") >= size).groupBy("digest").agg(F.min("id").alias("first"))

    with lent(docs.mapInArrow(_anchor_rows("id", size), "id long, at int, anchor long")) as anchors:
        recurring = anchors.groupBy("anchor").count().where("count > 1")
        # Written before it is grouped, so that Spark can split the join at anchors of very many texts.
        places = stored(anchors.join(recurring, "anchor", "left_semi").select("id", "at"))
    places = places.groupBy("id").agg(F.collect_list("at").alias("anchors"))
    shared = stored(docs.join(places.join(firsts, F.col("id") == F.col("first"), "left_semi"), "id"))

    with lent(shared.select("id", "text", "anchors").mapInArrow(_window_rows(size), "id long, start int, hash long")) as windows:
        first = windows.groupBy("hash").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        asked = stored(windows.join(first, "hash").where(F.struct("id", "start") > F.col("first")).select(F.col("id").alias("owner"), "first.id", "first.start"))
    asked = asked.groupBy("owner", "id").agg(F.collect_set("start").alias("starts"))
    passages = stored(asked.join(shared.select("id", "text"), "id").select("owner", "id", "text", "starts").mapInPandas(_passages(size), "id long, place int, passage string"))
    passages = passages.groupBy("id").agg(F.collect_list(F.struct("place", "passage")).alias("passages"))
    cut = shared.select("id", "text").join(passages, "id").mapInPandas(_without(size), "id long, n_removed long, kept_text string, kept_sha256 string")
    cut = stored(cut)
    copied = F.col("id") > F.col("first")
    return (
        same.join(firsts, "digest", "left").join(cut, "id", "left")
        .select(
            F.col("id").alias(key), "n_words",
            F.when(copied, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(copied, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"),
            F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
        )
    )
