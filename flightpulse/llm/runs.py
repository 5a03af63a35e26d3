"""Repeated substrings of a small text collection, from a run-length compressed suffix index.

The Burrows-Wheeler transform of a repetitive collection consists of few runs
of equal letters.  The index keeps, for the ends of each run only, the text
position and the length of its match with the suffix sorted next to it.  All
other match lengths follow from these samples: inside a run, the match of a
position is that of the position before it, less one letter.  Streaming over
the texts from sample to sample therefore gives the longest match of every
position with any other.
"""

from __future__ import annotations

import numpy as np

# A sort key holds a position of the joined texts twice as a rank and once as an index.
BITS = 21
MOST_BYTES = (1 << BITS) - 2
MOST_GROUPS = 1 << 12
BREAK = 256


def suffixes(letters: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Suffixes in order, and the ranks of all substrings of certain lengths, by doubling the length sorted."""
    n = len(letters)
    at = np.arange(n, dtype=np.uint64)
    low = np.uint64((1 << BITS) - 1)
    shift = np.uint64(BITS)
    key = (letters.astype(np.uint64) << shift) | np.append(letters[1:], 0).astype(np.uint64)
    length, levels = 2, []
    while True:
        # Keys of up to 42 bits leave room for the position, so a plain sort replaces an indirect one.
        order = np.sort((key << shift) | at)
        sorted_at, key = (order & low).astype(np.int64), order >> shift
        rank = np.empty(n + 1, dtype=np.int64)
        rank[sorted_at] = np.cumsum(np.append(True, key[1:] != key[:-1]))
        rank[n] = 0
        levels.append((length, rank))
        if rank.max() == n:
            return sorted_at, levels
        second = np.zeros(n, dtype=np.int64)
        second[: max(n - length, 0)] = rank[length:n]
        key = (rank[:n].astype(np.uint64) << shift) | second.astype(np.uint64)
        length *= 2


def common(letters: np.ndarray, levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of the suffixes at ``a`` and ``b``."""
    total = np.zeros(len(a), dtype=np.int64)
    n = len(levels[0][1]) - 1
    for length, rank in [*reversed(levels), (1, np.append(letters, 0))]:
        x, y = np.minimum(a + total, n), np.minimum(b + total, n)
        total += np.where((rank[x] == rank[y]) & (x < n) & (y < n), length, 0)
    return total


def longest_matches(symbols: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each position the length of the longest substring that starts there and also elsewhere in its group."""
    n = len(symbols)
    # Each group has an alphabet of its own, so its texts match no others.
    letters = (group.astype(np.int64) << 9) | symbols
    order, levels = suffixes(letters)
    before = np.where(order > 0, letters[order - 1], -1)
    border = np.flatnonzero(before[1:] != before[:-1]) + 1
    at = np.arange(n)
    best = np.zeros(n, dtype=np.int64)
    # First letters of runs match the suffix above them, last letters the one below.
    for own, other in ((border, border - 1), (border - 1, border)):
        sample = np.full(n, -1, dtype=np.int64)
        edge = order[0] if other is not border else order[-1]
        sample[edge] = 0
        sample[order[own]] = common(letters, levels, order[own], order[other])
        sample[0] = max(sample[0], 0)
        last = np.maximum.accumulate(np.where(sample >= 0, at, 0))
        best = np.maximum(best, sample[last] - (at - last))
    return best


def repeated(texts: list[bytes], groups: np.ndarray, length: int) -> np.ndarray:
    """``text, start, end`` of the bytes covered by substrings of ``length`` bytes that also start elsewhere in their group."""
    sizes = np.array([len(t) + 1 for t in texts])
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.int64)
    ends = np.cumsum(sizes)
    symbols[ends - 1] = BREAK
    owner = np.repeat(np.arange(len(texts)), sizes)
    starts = np.flatnonzero(longest_matches(symbols, groups[owner]) >= length)
    starts = starts[starts + length < ends[owner[starts]]]
    change = np.zeros(len(symbols) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    covered = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0))
    begin, end = edges[::2], edges[1::2]
    base = (ends - sizes)[owner[begin]]
    return np.stack([owner[begin], begin - base, end - base], axis=1)
