"""Fingerprints by context-triggered piecewise hashing.

A hash of the last seven bytes decides where a text is cut, so an edit changes only
the pieces around it. Each piece gives one character of the signature. Signatures
are made for two block sizes, one twice the other, and texts are compared at a size
they share, by the edits (inserted and deleted characters) between signatures.

A fingerprint reads ``exponent:signature:signature``; the block size is two to the
power of the exponent.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from aeroplex.llm.words import EXACT, U64, mixed, runs_hashed

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
CONTEXT, PIECES = 7, 64
#: Two signatures must share a run of so many characters, or they are unrelated.
COMMON_RUN = 4
REPEATED = re.compile(r"(.)\1{3,}")


def _signature(values: np.ndarray, rolling: np.ndarray, exponent: int) -> str:
    ends = np.flatnonzero(rolling & U64((1 << exponent) - 1) == 0) + 1
    ends = np.unique(np.concatenate([ends, [len(values)]]))
    pieces = runs_hashed(values, np.concatenate(([0], ends[:-1])), ends)
    return REPEATED.sub(r"\1\1\1", "".join(ALPHABET[i] for i in (pieces & U64(63)).tolist()))


def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text; null counts as empty."""
    values = EXACT[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    if not len(values):
        return "0::"
    rolling = np.zeros(len(values), U64)
    for back in range(CONTEXT):
        rolling[back:] = rolling[back:] + values[: max(0, len(values) - back)] * U64(0x9E3779B97F4A7C15 * (2 * back + 1) & (1 << 64) - 1)
    rolling = mixed(rolling)
    exponent = max(1, round(np.log2(max(1, len(values) / PIECES))))
    while len(first := _signature(values, rolling, exponent)) > 4 * PIECES:
        exponent += 1
    while len(first) < PIECES // 2 and exponent > 1:
        exponent -= 1
        first = _signature(values, rolling, exponent)
    return f"{exponent}:{first}:{_signature(values, rolling, exponent + 1)}"


def _common(a: str, b: str) -> int:
    """Length of the longest common subsequence, one row of bits per character."""
    places: dict[str, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        if met := row & places.get(x, 0):
            row = (row + met | row - met) & full
    return len(a) - row.bit_count()


def likeness(a: str, b: str) -> float:
    """Likeness of two fingerprints from 0 to 1; 0 if their block sizes don't fit together."""
    if a == b:
        return 1.0
    x, y = a.split(":"), b.split(":")
    sides = {int(x[0]): x[1], int(x[0]) + 1: x[2]}, {int(y[0]): y[1], int(y[0]) + 1: y[2]}
    best = 0.0
    for size in sides[0].keys() & sides[1].keys():
        s, t = sides[0][size], sides[1][size]
        run = min(COMMON_RUN, len(s), len(t))
        if run and {s[i : i + run] for i in range(len(s) - run + 1)} & {t[i : i + run] for i in range(len(t) - run + 1)}:
            best = max(best, 2 * _common(s, t) / (len(s) + len(t)))
    return best


def fingerprints(text: Column) -> Column:
    """The fingerprint of each text."""
    return F.pandas_udf(lambda texts: texts.map(fingerprint), "string")(F.coalesce(text, F.lit("")))


def likenesses(a: Column, b: Column) -> Column:
    """The likeness of two columns of fingerprints."""

    @F.pandas_udf("double")
    def compared(xs, ys):
        return xs.combine(ys, likeness)

    return compared(a, b)
