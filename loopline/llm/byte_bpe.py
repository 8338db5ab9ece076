"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one valid last token: the one whose
predecessor may stand beside it.  Storing that token per prefix gives the same
ids as merging pairs by rank, and it lets a piece grow, or change in one place,
while only the bytes from there on are looked at again.

Defined results for odd input: a null or empty text has no ids and decodes to no
bytes; texts of any length are encoded whole; other columns pass through.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern that belongs to the byte_bpe rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A worker forgets its known pieces beyond this many, and looks at so many characters at once.
KEPT_PIECES = 300_000
CHARS_AT_ONCE = 2_000_000
NEVER = 1 << 60
SHORT = (2, 1)


class Vocabulary:
    """Tokens by id, and for each token the two tokens it was merged from."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.encodable: dict[bytes, int] = {}
        for token, rank in ranks.items():
            parts = self._merged(token, rank)
            if len(parts) <= 2:
                self.encodable[token] = rank
                if len(parts) == 2:
                    self.parts[rank] = (ranks[parts[0]], ranks[parts[1]])
        self.longest = max(map(len, self.encodable))
        ending: dict[bytes, set[int]] = defaultdict(set)
        for token in self.encodable:
            if len(token) > 2:
                ending[token[-3:]].add(len(token))
        # Lengths that a token ending in these three bytes can have, longest first.
        self.lengths = {end: (*sorted(sizes, reverse=True), 2, 1) for end, sizes in ending.items()}
        self.adjoining: dict[tuple[int, int], bool] = {}

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read lines of a base64 token and its rank."""
        with open(path, "rb") as f:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)})

    def _merged(self, token: bytes, below: int) -> list[bytes]:
        """The token's bytes after all merges of a rank lower than its own."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def may_adjoin(self, a: int, b: int) -> bool:
        """Whether merging by rank can leave token ``a`` right before token ``b``.

        Undo the latest merge on either side of the border, step by step.  While
        two tokens face each other there, they must not merge before one of them
        is used up by its own side.  Of equal merges, the left one comes first.
        """
        used_up = NEVER
        while True:
            if self.ranks.get(self.tokens[a] + self.tokens[b], NEVER) < used_up:
                return False
            born_a, born_b = a if a in self.parts else -1, b if b in self.parts else -1
            if born_a == born_b == -1:
                return True
            if born_a > born_b:
                used_up, a = a, self.parts[a][1]
            else:
                used_up, b = b + 1, self.parts[b][0]


class PieceEncoder:
    """A piece of bytes with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.data = b""
        self.last = [-1]

    def append(self, more: bytes) -> PieceEncoder:
        """Add bytes; the stored prefixes stay as they are."""
        done = len(self.data)
        self.data += more
        self._go_on(done + 1, len(self.data))
        return self

    def cut(self, size: int) -> PieceEncoder:
        """Keep the first ``size`` bytes."""
        self.data = self.data[:size]
        del self.last[size + 1:]
        return self

    def replace(self, start: int, stop: int, new: bytes) -> PieceEncoder:
        """Exchange bytes start:stop and encode on until the old prefixes fit again."""
        old, tail, longest = self.last[stop + 1:], self.data[stop:], self.vocabulary.longest
        self.cut(start).append(new)
        edge = len(self.data)
        self.data += tail
        for done in range(0, len(tail), longest):
            upto = min(done + longest, len(tail))
            self._go_on(edge + done + 1, edge + upto)
            if self.last[edge + done + 1:] == old[done:upto]:  # no token reaches further back
                self.last += old[upto:]
                break
        return self

    def _go_on(self, first: int, final: int) -> None:
        vocabulary, data, last = self.vocabulary, self.data, self.last
        token_of, lengths, known = vocabulary.encodable.get, vocabulary.lengths, vocabulary.adjoining
        for end in range(first, final + 1):
            for size in lengths.get(data[end - 3:end], SHORT) if end > 2 else SHORT:
                if size > end:
                    continue
                token = token_of(data[end - size:end])
                if token is None:
                    continue
                if size == end:
                    break
                pair = (last[end - size], token)
                fits = known.get(pair)
                if fits is None:
                    if len(known) > KEPT_PIECES:
                        known.clear()
                    fits = known[pair] = vocabulary.may_adjoin(*pair)
                if fits:
                    break
            last.append(token)

    def ids(self) -> list[int]:
        found, end, last, tokens = [], len(self.data), self.last, self.vocabulary.tokens
        while end:
            token = last[end]
            found.append(token)
            end -= len(tokens[token])
        found.reverse()
        return found


class PieceIds(dict):
    """The ids of pieces seen so far, by piece, as packed 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode new pieces in order, so that each takes over the prefix it shares with the one before."""
        if len(self) > KEPT_PIECES:
            self.clear()
        encoder, ranks = PieceEncoder(self.vocabulary), self.vocabulary.ranks
        for data in sorted(p.encode("utf-8") for p in set(pieces).difference(self)):
            whole = ranks.get(data)
            if whole is not None:
                self[data.decode("utf-8")] = array("i", (whole,)).tobytes()
                continue
            before, shared = encoder.data, 0
            for a, b in zip(before, data):
                if a != b:
                    break
                shared += 1
            self[data.decode("utf-8")] = array("i", encoder.cut(shared).append(data[shared:]).ids()).tobytes()

    def encoded(self, texts: Iterable[str | None], pattern: str = SPLIT_PATTERN) -> list[np.ndarray]:
        """Ids of each text, a few texts at a time so that their pieces fit in memory."""
        split, found, waiting, size = regex.compile(pattern).findall, [], [], 0

        def settle() -> None:
            self.learn(chain.from_iterable(waiting))
            found.extend(np.frombuffer(b"".join(map(self.__getitem__, w)), np.int32) for w in waiting)
            waiting.clear()

        for text in texts:
            waiting.append(split(text or ""))
            size += len(text or "")
            if size > CHARS_AT_ONCE:
                settle()
                size = 0
        settle()
        return found


def token_ids(text: Column, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> Column:
    """The ids of a text, each match of the split pattern encoded by itself."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = PieceIds(vocabulary)
        for texts in batches:
            yield _lists(known.encoded((t.as_py() for t in texts), pattern))

    return encode(text)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int32)))


def decoded_bytes(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that ids stand for."""
    tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        token = tokens.__getitem__
        return pa.array([b"".join(map(token, r.values.to_numpy(zero_copy_only=False).tolist())) if r.is_valid else b""
                         for r in rows], pa.binary())

    return decode(ids)
