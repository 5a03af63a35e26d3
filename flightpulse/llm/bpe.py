"""Byte-level BPE encoding and decoding of whole texts.

A text is split into special tokens and words; each distinct word is encoded
once per task.  A word's parts lie in one list of boundaries with, beside
it, the rank of merging each part with its right neighbour.  A merge finds
the smallest rank by scanning, deletes one boundary, and refreshes the ranks of the two
parts around it.  Words are short, so scanning a short contiguous list beats
a linked structure; words above :data:`LONG_WORD` bytes merge through a heap
of the same ranks, which keeps a megabyte without spaces affordable.

Defined cases: a null text is an empty one and gives no ids.  Ids decode to
the exact text; bytes that form no valid UTF-8 become U+FFFD.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_WORD = 200
# Distinct words kept per task; beyond it the store starts afresh.
KEPT_WORDS = 500_000
NEVER = 1 << 40


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, merge ranks and results by pair of ids, and special tokens by their text."""

    tokens: dict[int, bytes]
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the others for 256 and up in order.
    """
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def parse(content: str) -> Vocabulary:
    """A vocabulary from the text of a ``tokenizers`` JSON file of a byte-level BPE model."""
    spec = json.loads(content)
    letters = byte_letters()
    ids = spec["model"]["vocab"]
    merges = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges[ids[left], ids[right]] = (rank, ids[left + right])
    tokens = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    by_byte = {b: ids[c] for c, b in letters.items()}
    return Vocabulary(
        tokens | {i: t.encode() for t, i in special.items()}, [by_byte[b] for b in range(256)], merges, special
    )


def merge_short(ids: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge neighbouring parts, smallest rank first and leftmost among equals, by scanning the ranks."""
    nothing = (NEVER, -1)
    ranks = [merges.get(pair, nothing) for pair in zip(ids, ids[1:], strict=False)]
    while ranks:
        best = min(ranks)
        if best[0] == NEVER:
            break
        at = ranks.index(best)
        ids[at] = best[1]
        del ids[at + 1], ranks[at]
        if at:
            ranks[at - 1] = merges.get((ids[at - 1], ids[at]), nothing)
        if at < len(ranks):
            ranks[at] = merges.get((ids[at], ids[at + 1]), nothing)
    return ids


def merge_long(ids: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """The same merges for a long word: ranks wait in a heap, parts are linked by position."""
    n = len(ids)
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(merges[pair][0], i, *pair) for i, pair in enumerate(zip(ids, ids[1:], strict=False)) if pair in merges]
    heapq.heapify(heap)
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = right[i]
        if ids[i] != a or j >= n or ids[j] != b:
            continue
        ids[i], ids[j] = merges[a, b][1], -1
        right[i] = right[j]
        if right[j] < n:
            left[right[j]] = i
        for k in (left[i], i):
            if k >= 0 and right[k] < n and (pair := (ids[k], ids[right[k]])) in merges:
                heapq.heappush(heap, (merges[pair][0], k, *pair))
    return [i for i in ids if i >= 0]


class Encoder:
    """Encodes texts, remembering the ids of words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(WORDS)
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.known: dict[str, list[int]] = {}

    def word(self, word: str) -> list[int]:
        ids = [self.vocabulary.byte_ids[b] for b in word.encode("utf-8", "replace")]
        ids = (merge_short if len(ids) <= LONG_WORD else merge_long)(ids, self.vocabulary.merges)
        if len(self.known) >= KEPT_WORDS:
            self.known.clear()
        if len(word) <= LONG_WORD:
            self.known[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        out: list[int] = []
        known = self.known
        for k, piece in enumerate(self.special.split(text or "") if self.special else [text or ""]):
            if k % 2:
                out.append(self.vocabulary.special[piece])
                continue
            for word in self.words.findall(piece):
                out += known.get(word) or self.word(word)
        return np.array(out, dtype=np.int32)


@lru_cache(maxsize=2)
def encoder(content: str) -> Encoder:
    """One encoder per vocabulary and Python worker, so later tasks find the words of earlier ones."""
    return Encoder(parse(content))


def encode(text: Column, content: str) -> Column:
    """Token ids of a text column under the vocabulary whose JSON text is ``content``."""

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(content)
        for texts in batches:
            yield pd.Series([own.encode(t) for t in texts], dtype=object)

    return encoded(text)


def decode(ids: Column, content: str) -> Column:
    """The text of an array column of token ids; ids outside the vocabulary are skipped."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = parse(content).tokens
        size = max(tokens) + 1
        table = [tokens.get(i, b"") for i in range(size)]
        for rows in batches:
            yield pd.Series([b"".join([table[i] for i in row if 0 <= i < size]).decode("utf-8", "replace") for row in rows])

    return decoded(ids)


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file on the driver's disk; tasks receive it with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def with_tokens(docs: DataFrame, content: str, name: str = "ids") -> DataFrame:
    """``docs`` with ``name`` (array of int), the tokens of the whole text."""
    return docs.withColumn(name, encode(F.col("text"), content))
