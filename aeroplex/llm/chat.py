"""Formats conversations as training windows of a bounded number of tokens.

Prefix sums of the turns' tokens decide where a window ends, always between two turns.
Each window starts with the conversation's system turn and repeats a limited part of
the turns before it. Assistant turns are what a model learns from, each in one window
only: where a turn is repeated, it is masked.

A turn reads ``[INST]role[/INST]text</s>``. Control strings inside a text or role get a
backslash after their first character (one more, if they have some), and lose it when read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens of a window, and of the history that it may repeat, and those of a turn's marks.
BUDGET, HISTORY, MARKS = 512, 128, 4
LEARNED = "assistant"
PLAIN = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
WINDOWS = "window int, formatted string, n_repeated int, learned array<struct<start:int,end:int>>"


def estimated_tokens(text: str) -> int:
    """Tokens of a text: its words, or a quarter of its bytes where that is more, as in scripts without spaces."""
    return max(len(text.split()), -(-len(text.encode()) // 4))


def escape(text: str) -> str:
    """A text without control strings."""
    return PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """What was escaped."""
    return ESCAPED.sub(r"\1\2\3", text)


def _window(number: int, repeated: list[tuple[str, str]], new: list[tuple[str, str]]) -> tuple:
    out, learned, length = [], [], 0
    for i, (role, text) in enumerate([*repeated, *new]):
        head, body = f"[INST]{escape(role)}[/INST]", escape(text)
        if role == LEARNED and i >= len(repeated):
            learned.append((length + len(head), length + len(head) + len(body)))
        out.append(f"{head}{body}</s>")
        length += len(out[-1])
    return number, "".join(out), len(repeated), learned


def windows(turns: Iterable[tuple[str, str]], budget: int = BUDGET, history: int = HISTORY) -> Iterator[tuple]:
    """Windows of one conversation, in order: number, text, repeated turns at its start, spans to learn.

    Turns are read one by one and only those of the current window are held. A turn
    that is longer than the budget has a window of its own and is never cut.
    """
    system: list[tuple[str, str]] = []
    held: list[tuple[str, str]] = []
    sums, repeated, number = [0], 0, 0  # sums: tokens before each held turn, and of all
    fixed = 0
    for i, turn in enumerate(turns):
        cost = estimated_tokens(turn[1]) + MARKS
        if len(held) > repeated and fixed + sums[-1] + cost > budget:
            yield _window(number, system * (number > 0) + held[:repeated], held[repeated:])
            number += 1
            room = min(history, budget - fixed - cost)
            first = next((k for k in range(len(held) + 1) if sums[-1] - sums[k] <= room), len(held))
            if number == 1 and system:
                first = max(first, 1)  # the system turn comes back anyway
            held, sums = held[first:], [s - sums[first] for s in sums[first:]]
            repeated = len(held)
        if i == 0 and turn[0] == "system":
            system = [turn]
        held.append(turn)
        sums.append(sums[-1] + cost)
        if number and not fixed and system:
            fixed = estimated_tokens(system[0][1]) + MARKS
    if held:
        yield _window(number, system * (number > 0) + held[:repeated], held[repeated:])


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a window."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _by_conversation(batches: Iterator[pd.DataFrame], *columns: str) -> Iterator[tuple]:
    """Conversations of a sorted partition, each with an iterator of its rows."""
    rows = (row for batch in batches for row in zip(batch["conversation"], *(batch[c] for c in columns), strict=True))
    for conversation, own in groupby(rows, key=lambda row: row[0]):
        yield conversation, (row[1:] for row in own)


def formatted_windows(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """All conversations as windows: the key, ``window``, ``formatted``, ``n_repeated`` and ``learned``.

    Turns go by number, equal ones by role and text, repeated rows stay. Null roles and
    texts are empty, a null turn number comes first, and rows without a key are left out.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, size = [], 0
        for conversation, turns in _by_conversation(batches, "role", "text"):
            for window in windows(turns, budget, history):
                out.append((conversation, *window))
                size += len(window[1])
                if size > 4_000_000:
                    yield pd.DataFrame(out, columns=names)
                    out, size = [], 0
        yield pd.DataFrame(out, columns=names)

    names = ["conversation", "window", "formatted", "n_repeated", "learned"]
    filled = [F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    turns = conversations.select(F.col(key).cast("long").alias("conversation"), F.col(turn).alias("turn"), *filled).where("conversation is not null")
    ordered = turns.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    return ordered.mapInPandas(rows, f"conversation long, {WINDOWS}").withColumnRenamed("conversation", key)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for_all = []
    for conversation, parts in _by_conversation(batches, "formatted", "n_repeated", "learned"):
        turns, loss, n, chars, total = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for formatted, repeated, learned in parts:
            total += len(formatted)
            for role, text in read_turns(formatted)[repeated:]:
                turns.update(f"{role}\n{text}\n".encode())
                n += 1
            for start, end in ((s["start"], s["end"]) for s in learned):
                part = unescape(formatted[start:end])
                loss.update(part.encode())
                chars += len(part)
        for_all.append((conversation, n, turns.hexdigest(), chars, loss.hexdigest(), total))
        if len(for_all) >= 10_000:
            yield pd.DataFrame(for_all, columns=DIGESTS)
            for_all = []
    yield pd.DataFrame(for_all, columns=DIGESTS)


DIGESTS = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def read_back(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Digests of what each conversation's windows hold, to compare with what went in.

    Columns: the key, ``n_turns`` and ``turns_sha256`` (role, line feed, text, line feed
    for each turn), ``loss_chars`` and ``loss_sha256`` (all text to learn from), and
    ``formatted_chars``.
    """
    parts = formatted.withColumnRenamed(key, "conversation").repartition("conversation").sortWithinPartitions("conversation", "window")
    schema = "conversation long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return parts.mapInPandas(_digests, schema).withColumnRenamed("conversation", key)
