"""Document fingerprints from locally consistent parsing.

A text is cut into phrases by its own content: deterministic coin tossing
gives neighbouring symbols small differing labels, and a phrase starts where a
label is larger than both its neighbours.  Phrases are named by a hash of their symbols, and
the names are parsed again, level by level, until one name is left.  Cuts
depend only on a few symbols around them, so equal substrings get the same
phrase names inside, wherever they stand in a text.

A fingerprint keeps the smallest :data:`KEPT` names of the levels from the
second up, as hex digits; the likeness of two fingerprints estimates the share
of phrase names that two texts have in common.

All texts of a batch are parsed together as one array.  Defined cases: a null
text is an empty one, which has the empty fingerprint; two empty fingerprints
have likeness 1, an empty and another one 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.llm.order import NO_ID, descending

KEPT = 64
DIGITS = 8
# Odd multipliers, one for each place in a phrase.
PLACES = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def scramble(x: np.ndarray) -> np.ndarray:
    """A 64-bit mix in which every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def tossed(symbols: np.ndarray, first: np.ndarray, rounds: int) -> np.ndarray:
    """Small labels that differ between neighbours, from symbols that do.

    A round replaces a label by the place and value of the lowest bit in which
    it differs from the one before, which shortens it to about its logarithm.
    """
    labels = symbols
    one = labels.dtype.type(1)
    for _ in range(rounds):
        before = np.empty_like(labels)
        before[1:] = labels[:-1]
        before[first] = ~labels[first]
        differing = labels ^ before
        place = np.bitwise_count((differing & (~differing + one)) - one).astype(labels.dtype)
        labels = (place << one) | ((labels >> place) & one)
        if labels.dtype != np.uint8:
            labels = labels.astype(np.uint8)
            one = np.uint8(1)
    return labels


def parse(symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and owners of the next level's phrases, from the symbols of several texts in a row."""
    n = len(symbols)
    new = np.ones(n, dtype=bool)
    new[1:] = (symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    length = np.diff(at, append=n).astype(np.uint64)
    names, owner = symbols[at], owner[at]
    first = np.ones(len(at), dtype=bool)
    first[1:] = owner[1:] != owner[:-1]

    labels = tossed(names, first, 3)
    starts = first.copy()
    # The last symbol of a text starts no phrase, whatever text comes after it.
    starts[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~first[2:]
    begin = np.flatnonzero(starts)
    place = np.arange(len(at)) - np.repeat(begin, np.diff(begin, append=len(at)))
    # A run of equal symbols is one symbol with its length.
    runs = names.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + length
    return scramble(np.add.reduceat(runs * PLACES[place & (len(PLACES) - 1)], begin)), owner[begin]


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text."""
    joined = "".join(texts).encode("utf-32-le", "surrogatepass")
    symbols = np.frombuffer(joined, dtype=np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    names: list[np.ndarray] = []
    owners: list[np.ndarray] = []
    level = 0
    while len(symbols):
        symbols, owner = parse(symbols, owner)
        level += 1
        counts = np.bincount(owner, minlength=len(texts))
        # Texts with a single name are done; their last name counts at any level.
        done = counts[owner] == 1
        keep = done if level < 2 else slice(None)
        names.append(symbols[keep])
        owners.append(owner[keep])
        symbols, owner = symbols[~done], owner[~done]
    if not names:
        return [""] * len(texts)
    value, of = np.concatenate(names) >> np.uint64(32), np.concatenate(owners)
    found = np.unique((of.astype(np.uint64) << np.uint64(32)) | value)
    begin = np.searchsorted(found, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    smallest = (found & np.uint64(0xFFFFFFFF)).astype(">u4")
    return [smallest[a : min(b, a + KEPT)].tobytes().hex() for a, b in zip(begin, begin[1:], strict=False)]


def likeness(a: str, b: str) -> float:
    """Estimated share of common phrase names among those of either text."""
    if a == b:
        return 1.0
    one, two = ({f[i : i + DIGITS] for i in range(0, len(f), DIGITS)} for f in (a, b))
    smallest = sorted(one | two)[:KEPT]
    return sum(x in one and x in two for x in smallest) / len(smallest)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column."""

    @F.pandas_udf("string")
    def printed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(fingerprints([t or "" for t in texts]), dtype=object)

    return printed(text)


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_edits(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike they and the next text's are.

    The next document is the one with the next lower id; see :func:`edited`.
    """
    found = descending(docs, parts).mapInPandas(
        _compared,
        "place long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
    return found.select(F.nullif("place", F.lit(NO_ID)).alias("doc_id"), *found.columns[1:])


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last: list[tuple] = []
    for rows in batches:
        own = fingerprints(list(rows["text"]))
        line = last + list(zip(rows["place"], rows["part"], rows["guest"], rows["text"], own, strict=True))
        pairs = [(a, b) for a, b in zip(line, line[1:], strict=False) if not a[2] and a[1] == b[1]]
        changed = [edited(a[3], b[3]) for a, b in pairs]
        last = line[-1:]
        yield pd.DataFrame(
            [
                (a[0], len(a[3]), sha256(text.encode()).hexdigest(), a[4], print_, likeness(a[4], print_), likeness(a[4], b[4]))
                for (a, b), text, print_ in zip(pairs, changed, fingerprints(changed), strict=True)
            ],
            columns=["place", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )
