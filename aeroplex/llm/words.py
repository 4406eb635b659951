"""Words of Arrow text columns and their 64-bit hashes, for whole blocks of texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; other characters, letters or not, belong to words. A
null text has no words. Hashes are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; several arrays of eight times this size stay in memory.
BLOCK_BYTES = 1 << 18
#: Texts of a column that are copied at once.
COPIED = 512
U64 = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values, so that sums and orders of them look random."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
EXACT = mixed(np.arange(1, 257, dtype=U64))
#: The same value for A-Z and a-z.
FOLDED = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.roll(EXACT, -32), EXACT)


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, as far as needed."""

    def __init__(self, base: int):
        self.base, self.inverse, self.n = base, pow(base, -1, 1 << 64), 0

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > self.n:
            self.n = max(n, 2 * self.n, 1024)
            self.up, self.down = (np.cumprod(np.concatenate(([U64(1)], np.full(self.n - 1, b, U64)))) for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


_OF_BYTES, _OF_WORDS = _Powers(0x9E3779B97F4A7C15), _Powers(0xD1342543DE82EF95)


def runs_hashed(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers = _OF_WORDS) -> np.ndarray:
    """A hash for each run values[start:end]; equal runs have equal hashes."""
    up, down = powers.upto(len(values) + 1)
    sums = np.concatenate(([U64(0)], np.cumsum(values * up[:-1], dtype=U64)))
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))


@dataclass
class Words:
    """The words of some consecutive texts."""

    first: int  #: row of the first text
    data: np.ndarray  #: the texts' bytes
    starts: np.ndarray  #: of each word in data
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  #: words of text i are those from bounds[i] to bounds[i + 1]

    def __len__(self) -> int:
        """Number of texts."""
        return len(self.bounds) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All windows of so many words within a text: text, first word within the text, hash."""
        room = np.maximum(self.counts() - size + 1, 0)
        text = np.repeat(np.arange(len(self)), room)
        start = np.arange(len(text)) - np.repeat(np.cumsum(room) - room, room)
        at = self.bounds[:-1][text] + start
        return text, start, runs_hashed(self.hashes, at, at + size)


def word_blocks(texts: pa.Array, folded: bool = False, block: int = BLOCK_BYTES) -> Iterator[Words]:
    """Words of a text column, block by block; a longer text is a block of its own.

    folded: hashes ignore the case of A-Z.
    """
    for at in range(0, len(texts), COPIED):
        yield from _blocks(texts.slice(at, COPIED).fill_null("").cast(pa.large_string()), at, folded, block)


def _blocks(texts: pa.Array, first: int, folded: bool, block: int) -> Iterator[Words]:
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block, "right")) - 1)
        part, cuts = data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        letter = ~SPACE[part]
        begins = letter.copy()
        begins[1:] &= ~letter[:-1]
        stops = letter.copy()
        stops[:-1] &= ~letter[1:]
        inner = cuts[(cuts > 0) & (cuts < len(part))]  # a text's border ends a word too
        begins[inner] = letter[inner]
        stops[inner - 1] = letter[inner - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        hashes = runs_hashed((FOLDED if folded else EXACT)[part], starts, ends, _OF_BYTES)
        yield Words(first + row, part, starts, ends, hashes, np.searchsorted(starts, cuts))
        row = last
