"""Byte-level byte-pair encoding of whole texts, and its inverse.

A text is cut by a pattern into pieces, and the bytes of each piece are merged by rank. A
segment tree over the byte positions of a piece keeps the lowest rank of all neighbouring
pairs, leftmost first, at its root. Each merge takes the root's pair and updates three
leaves, so a piece of ``n`` bytes costs ``n log n`` steps, also if it is one endless word.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cuts a text into contractions, words, numbers, runs of marks and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a Python worker remembers, and the longest that it does.
REMEMBERED_PIECES = 500_000
REMEMBERED_LENGTH = 64
#: Stands above every rank for a pair that is no token.
NO_PAIR = 1 << 100


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: on each line a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of ``piece`` after merging its pairs of tokens, lowest rank first, then leftmost."""
    n = len(piece)
    size, none = 1 << (n - 1).bit_length(), NO_PAIR
    # A token starts at byte i, the next one at after[i], the one before it at before[i].
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def pair(i: int) -> int:
        """Rank of the pair that starts at byte ``i``, made distinct by its position."""
        if i < 0 or after[i] >= n:
            return none
        rank = ranks.get(piece[i : after[after[i]]])
        return none if rank is None else rank * size + i

    tree = [none] * size + [pair(i) for i in range(n)] + [none] * (size - n)
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while n > 1 and tree[1] != none:
        left = tree[1] % size
        right = after[left]
        after[left] = after[right]
        if after[right] < n:
            before[after[right]] = left
        for i in (right, left, before[left]):
            if i < 0:
                continue
            node = i + size
            tree[node] = none if i == right else pair(i)
            while node > 1:
                node //= 2
                lowest = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == lowest:
                    break
                tree[node] = lowest
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class ByteTokens(dict):
    """Encodes and decodes with one vocabulary; remembers the pieces that it met."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.cut = regex.compile(PATTERN).findall

    def __reduce__(self):
        return ByteTokens, (self.ranks,)

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode("utf-8", "replace")
        whole = self.ranks.get(raw)
        ids = np.array(merge_pairs(raw, self.ranks) if whole is None else [whole], "<u4").tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.cut(text or "")))

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode_texts(documents: DataFrame, tokens: ByteTokens, column: str = "token_ids", text: str = "text") -> DataFrame:
    """``documents`` with the token ids of each whole ``text``, as little-endian unsigned
    32-bit integers in the binary ``column``.

    Strings of special tokens are ordinary text. Null and empty texts have no ids. All rows
    and columns stay; a column already named ``column`` is replaced. Letters that Unicode took
    in after version 16 are cut as letters, which encoders with older tables cut as marks.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokens)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.encode(t) for t in texts], dtype=object)

    return documents.withColumn(column, encoded(text))


def decode_texts(documents: DataFrame, tokens: ByteTokens, column: str = "decoded", ids: str = "token_ids") -> DataFrame:
    """``documents`` with the bytes that the ids of :func:`encode_texts` stand for, in the
    binary ``column``. Null ids give no bytes; an id outside the vocabulary fails the job."""
    shared = documents.sparkSession.sparkContext.broadcast(tokens)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([shared.value.decode(r) for r in rows], dtype=object)

    return documents.withColumn(column, decoded(ids))
