"""Byte-level BPE as a lazily determinised transducer, and a streaming decoder.

The merges of a vocabulary define, for every prefix of a piece, exactly one
last token: the longest one there whose neighbour on the left is *compatible*
with it, that is, merging the two tokens' bytes gives the same two tokens again.
Reading a piece byte by byte therefore needs no merge loop. A state holds the
places where a token that isn't complete yet may have begun, as nodes of the
vocabulary's trie, each with the token before it. Reading a byte leads to another
state and its last token; tokens are settled once all these places agree on them,
at the latest after the longest token's length. Transitions are worked out when
first needed and then reused, for all pieces.

Texts are split by the vocabulary's pattern first; each match is encoded on its
own. A null text encodes to no tokens. Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Split pattern of the byte-level vocabularies in tiktoken's rank format.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: The same pattern for texts of ASCII characters, which the standard library splits in a third of the time.
ASCII_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"
#: Transitions kept before the transducer starts anew, and pieces in each half of their
#: cache: about 100 and 2 x 35 MB in every Python worker.
MOST_TRANSITIONS, MOST_PIECES = 400_000, 150_000
#: Longer pieces (a run of 100,000 letters, say) aren't kept in the cache.
LONGEST_CACHED = 64
#: Bytes of a long piece that are read before its settled tokens are emitted.
READ_AT_ONCE = 4096
#: Ids whose bytes a streaming decode hands over at once.
DECODED_AT_ONCE = 4096
NEVER = 1 << 60


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to ids from a rank file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class _Pieces(dict):
    """Pieces to their tokens. A full cache gives up those not asked for since it was last full."""

    def __init__(self, encode_piece):
        self.encode_piece, self.older = encode_piece, {}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.older.get(piece)
        if ids is None:
            ids = tuple(self.encode_piece(piece.encode()))
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= MOST_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class BytePairTransducer:
    """Encodes pieces and decodes ids for one vocabulary of byte-level merges."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.token = {i: t for t, i in ranks.items()}
        self.length = {i: len(t) for t, i in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.split_ascii = re.compile(ASCII_PATTERN).findall if pattern == SPLIT_PATTERN else self.split
        nodes = {b"": 0}
        for t in ranks:
            for n in range(1, len(t) + 1):
                nodes.setdefault(t[:n], len(nodes))
        #: The trie. A node is a multiple of 256, so that a node plus a byte names the way to the next node;
        #: a node's place in the lists below is a 256th of it: the token it stands for (or -1), its depth, and whether it has branches.
        self.child = {(nodes[t[:-1]] << 8) + t[-1]: n << 8 for t, n in nodes.items() if t}
        self.whole = array("i", (ranks.get(t, -1) for t in nodes))
        self.depth = array("i", map(len, nodes))
        self.inner = bytearray(len(nodes))
        for edge in self.child:
            self.inner[edge >> 8] = 1
        self.edges: tuple[dict[int, tuple[tuple[bytes, int], ...]], ...] = ({}, {})
        self.pieces = _Pieces(self.encode_piece)
        self._restart()

    def _restart(self) -> None:
        #: For each state, the nodes of the places where a token may have begun, each followed by the token before it.
        #: The number of a state is a multiple of 256 too.
        self.states: list[tuple[int, ...]] = [(0, -1)]
        self.numbers = {(0, -1): 0}
        self.next: dict[int, int] = {}
        self.fits: dict[int, bool] = {}

    def _parts(self, token: bytes) -> list[bytes]:
        """The two parts whose merge makes a token."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int, side: int) -> tuple[tuple[bytes, int], ...]:
        """The parts that lie at one end of a token as its merges build it, from the byte
        to the whole, each with the rank of the merge that takes it up.
        """
        found = self.edges[side].get(token)
        if found is None:
            data = self.token[token]
            if len(data) == 1:
                found = ((data, NEVER),)
            else:
                part = self._parts(data)[side]
                found = (*self._edge(self.ranks[part], side)[:-1], (part, token), (data, NEVER))
            self.edges[side][token] = found
        return found

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge ever joins bytes across the border between two tokens.

        A pair across the border is merged if its rank comes before that of
        either part's next merge (at equal ranks the leftmost pair comes first).
        """
        a, b, rank = iter(self._edge(left, 1)), iter(self._edge(right, 0)), self.ranks.get
        (x, grow_x), (y, grow_y) = next(a), next(b)
        while True:
            across = rank(x + y, NEVER)
            if across < grow_x and across <= grow_y:
                return False
            if grow_x <= grow_y:
                if grow_x == NEVER:
                    return True
                x, grow_x = next(a)
            else:
                y, grow_y = next(b)

    def _step(self, state: int, byte: int) -> int:
        """Works out the state that a byte leads to. Its last entry is the last token up to there."""
        found, live, child, fits = -1, (), self.child.get, self.fits
        places = iter(self.states[state >> 8])
        for node, before in zip(places, places, strict=True):  # the earliest place first, so the longest token is tried first
            node = child(node + byte)
            if node is None:
                continue
            if self.inner[node >> 8]:
                live += (node, before)
            if found < 0 and (token := self.whole[node >> 8]) >= 0:
                pair = before << 20 | token
                fit = before < 0 or fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self._compatible(before, token)
                if fit:
                    found = token
        live += (0, found)
        after = self.numbers.get(live)
        if after is None:
            after = self.numbers[live] = len(self.states) << 8
            self.states.append(live)
        self.next[state + byte] = after
        return after

    def _back(self, passed: list[int], at: int) -> list[int]:
        """The tokens up to a position, by the states passed on the way."""
        out = []
        while at:
            out.append(self.states[passed[at - 1] >> 8][-1])
            at -= self.length[out[-1]]
        out.reverse()
        return out

    def _settled(self, passed: list[int]) -> list[int]:
        """The tokens that every way on begins with."""
        nodes = self.states[passed[-1] >> 8][::2]
        return os.path.commonprefix([self._back(passed, len(passed) - self.depth[node >> 8]) for node in nodes])

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if len(self.next) > MOST_TRANSITIONS:
            self._restart()
        following, state, passed, out = self.next.get, 0, [], []
        for at in range(0, len(piece), READ_AT_ONCE):
            if at:
                settled = self._settled(passed)
                out += settled
                del passed[: sum(self.length[i] for i in settled)]
            for byte in piece[at : at + READ_AT_ONCE]:
                after = following(state + byte)
                state = self._step(state, byte) if after is None else after
                passed.append(state)
        return out + self._back(passed, len(passed))

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        split = self.split_ascii if text.isascii() else self.split
        return list(chain.from_iterable(map(self.pieces.__getitem__, split(text))))

    def decode_bytes(self, ids: Iterable[int]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.token.__getitem__, ids))

    def decode_stream(self, ids: Iterable[int], at_once: int = DECODED_AT_ONCE) -> Iterator[str]:
        """Text as ids arrive, a few at once; bytes of an unfinished character wait for the next ids.

        Bytes that are no UTF-8 give U+FFFD.
        """
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        ids = iter(ids)
        while part := list(islice(ids, at_once)):
            yield utf8.decode(self.decode_bytes(part))
        yield utf8.decode(b"", final=True)


@lru_cache(maxsize=2)
def _shared(ranks: bytes, pattern: str) -> BytePairTransducer:
    """One transducer for each vocabulary in a Python worker, kept from task to task."""
    return BytePairTransducer(parse_ranks(ranks), pattern)


def read_ranks(path: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file's bytes; without a path, the named file in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Adds a column of token ids; a column of that name is replaced. Null texts give empty arrays."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encoded(texts: pa.Array) -> pa.Array:
        coder, flat, ends = _shared(shared.value, pattern), array("i"), np.zeros(len(texts) + 1, np.int32)
        for i, value in enumerate(texts, 1):
            flat.extend(coder.encode(value.as_py() or ""))
            ends[i] = len(flat)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(flat, np.int32) if flat else [], pa.int32()))

    return docs.withColumn(ids, encoded(F.col(text)))


def round_trip(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encodes each text, decodes the ids and returns digests of both.

    Columns: the key, ``n_tokens``, ``ids_sha256`` (decimal ids joined by
    commas) and ``decoded_sha256`` (the decoded text's UTF-8 bytes). Ids and
    texts stay in the task that made them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _shared(shared.value, pattern)
        decimal = {i: str(i) for i in coder.token}.__getitem__
        for batch in batches:
            rows = []
            for value in batch.column(1):
                ids = coder.encode(value.as_py() or "")
                decoded = hashlib.sha256()
                for part in coder.decode_stream(ids):
                    decoded.update(part.encode())
                rows.append((len(ids), hashlib.sha256(",".join(map(decimal, ids)).encode()).hexdigest(), decoded.hexdigest()))
            n, of_ids, of_text = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(digests, f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
