"""Removing long passages that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else is removed.  Candidates are found through anchors: each window of
``length`` bytes picks the :data:`ANCHOR` bytes with the smallest hash in it, so equal
windows pick equal anchors.  An anchor that occurs once cannot lie in a
repeated window.  The stretches whose windows picked a repeated anchor are
compared exactly:

* equal stretches are repeated as a whole;
* different stretches around the same anchor go to one task, which builds a
  run-length compressed suffix index over them and streams their match lengths;
* an anchor with very many different stretches (a common line, say) would
  overload such a task; its windows are counted by their hashes instead.

Defined cases: a null text is an empty one; texts shorter than ``length`` lose
nothing; repeated rows are documents of their own and remove each other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.llm import runs
from flightpulse.sources.tables import materialize

ANCHOR = 100
# Bytes hashed together, and bytes of one text at most; longer texts are read in overlapping pieces.
BLOCK = 1 << 21
# Bytes of stretches in one suffix index, and different stretches of one anchor that still go there.
INDEXED = 1 << 18
STRETCHES = 1000
BASE = 0x9E3779B97F4A7C15
FOUND = ("kept", "n_bytes", "n_removed", "n_spans")


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of :data:`BASE` and of its inverse among 64-bit numbers."""
    factors = np.full((2, n), [[BASE], [pow(BASE, -1, 2**64)]], dtype=np.uint64)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any substrings of a byte array, from running sums."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(2 * BLOCK + 4 * ANCHOR + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(data * powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def all(self, length: int) -> np.ndarray:
        count = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:count]) * self.inverse[:count])


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``anchor, stretch, at, start, end``: hashes and places of anchors and of their stretches in joined texts.

    ``ends`` are the ends of the texts.  A stretch spans all windows that picked the anchor.
    """
    hashes = Hashes(data)
    grams = hashes.all(ANCHOR)
    # The upper half orders the anchors, the lower half is their place: among equal ones the first wins.
    least = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    wide, span = length - ANCHOR + 1, 1
    while 2 * span <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < wide:
        least = np.minimum(least[: len(least) - (wide - span)], least[wide - span :])
    inside = np.ones(len(least), dtype=bool)
    for end in ends[:-1]:
        inside[max(0, end - length + 1) : end] = False
    start = np.flatnonzero(inside)
    at = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    last = np.append(first[1:], len(at)) - 1
    at, begin, stop = at[first], start[first], start[last] + length
    return grams[at], hashes.of(begin, stop), at, begin, stop


def pieces(texts: list[bytes], length: int) -> Iterator[tuple[int, int, int, int, bytes]]:
    """``text number, offset, from, to, bytes``: parts that overlap so far that anchors between ``from`` and ``to`` are final."""
    for i, text in enumerate(texts):
        if len(text) >= length:
            for own in range(0, len(text), BLOCK):
                offset = max(0, own - length)
                yield i, offset, own, min(own + BLOCK, len(text)), text[offset : own + BLOCK + length]


def _occurrences(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """One row per anchor of every text: its hash, the hash of its stretch, and their places in the text."""
    for rows in batches:
        parts = list(pieces([(t or "").encode() for t in rows["text"]], length))
        while parts:
            take, size = 1, len(parts[0][4])
            while take < len(parts) and size + len(parts[take][4]) <= BLOCK:
                size += len(parts[take][4])
                take += 1
            now, parts = parts[:take], parts[take:]
            ends = np.cumsum([len(p[4]) for p in now])
            anchor, stretch, at, start, end = anchors(np.frombuffer(b"".join(p[4] for p in now), dtype=np.uint8).astype(np.uint64), ends, length)
            of = np.searchsorted(ends, at, "right")
            # From places in the joined pieces to places in the text.
            shift = np.array([p[1] for p in now]) - (ends - [len(p[4]) for p in now])
            at, start, end = at + shift[of], start + shift[of], end + shift[of]
            own = (at >= np.array([p[2] for p in now])[of]) & (at < np.array([p[3] for p in now])[of])
            row = rows["row"].to_numpy()[np.array([p[0] for p in now])[of]]
            found = {"anchor": anchor.view(np.int64), "stretch": stretch.view(np.int64), "row": row, "at": at, "start": start, "end": end}
            yield pd.DataFrame(found)[own]


def _cut(batches: Iterator[pd.DataFrame], length: int, windows: bool) -> Iterator[pd.DataFrame]:
    """The bytes of the wanted stretches of each text, or the hashes of their windows."""
    for rows in batches:
        out = []
        for row, text, wanted in zip(rows["row"], rows["text"], rows["wanted"], strict=True):
            data = text.encode()
            for w in wanted:
                stretch = data[w["start"] : w["end"]]
                if windows:
                    hashes = Hashes(np.frombuffer(stretch, dtype=np.uint8).astype(np.uint64)).all(length)
                    out += [(w["anchor"], h, row, w["start"] + i, w["copies"]) for i, h in enumerate(hashes.view(np.int64).tolist())]
                else:
                    out.append((w["anchor"], row, w["at"], w["start"], w["copies"], stretch))
        names = ["anchor", "window", "row", "start", "copies"] if windows else ["anchor", "row", "at", "start", "copies", "bytes"]
        yield pd.DataFrame(out, columns=names)


def may_match(stretches: list[tuple[int, bytes]], length: int) -> list[bool]:
    """Whether each stretch (anchor's place in it, bytes) shares half of a window's rest, on either side, with another one."""
    half = (length - ANCHOR) // 2
    keys = [
        [data[at - half : at + ANCHOR] if at >= half else None, data[at : at + ANCHOR + half] if at + ANCHOR + half <= len(data) else None]
        for at, data in stretches
    ]
    counts = [Counter(k[side] for k in keys) for side in (0, 1)]
    return [any(k[side] is not None and counts[side][k[side]] > 1 for side in (0, 1)) for k in keys]


def _indexed(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Repeated parts of stretches that come sorted by anchor; many anchors share one suffix index."""
    block: list[tuple] = []
    groups: list[int] = []
    anchor, group, size = None, [], 0

    def settle() -> None:
        nonlocal size
        keep = may_match([(at - start, data) for _, at, start, _, data in group], length)
        number = groups[-1] + 1 if groups else 0
        for stretch, wanted in zip(group, keep, strict=True):
            if wanted:
                block.append(stretch)
                groups.append(number)
                size += len(stretch[4]) + 1
        group.clear()

    def found() -> pd.DataFrame:
        nonlocal size
        parts = runs.repeated([s[4] for s in block], np.array(groups), length) if block else np.empty((0, 3), dtype=np.int64)
        start = np.array([s[2] for s in block], dtype=np.int64)[parts[:, 0]]
        out = pd.DataFrame({"row": [block[i][0] for i in parts[:, 0]], "start": start + parts[:, 1], "end": start + parts[:, 2]})
        block.clear()
        groups.clear()
        size = 0
        return out

    for rows in batches:
        for now, *stretch in zip(*(rows[c] for c in ("anchor", "row", "at", "start", "copies", "bytes")), strict=True):
            if now != anchor:
                settle()
                anchor = now
                if size >= INDEXED or (groups and groups[-1] >= runs.MOST_GROUPS - 2):
                    yield found()
            group.append(tuple(stretch))
    settle()
    yield found()


def _removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text without the given parts, which may overlap."""
    for rows in batches:
        out = []
        for row, text, parts in zip(rows["row"], rows["text"], rows["parts"], strict=True):
            data, kept, end, spans = (text or "").encode(), [], 0, 0
            for part in sorted((p["start"], p["end"]) for p in (parts if parts is not None else [])):
                if part[0] > end or not spans:
                    kept.append(data[end : part[0]])
                    spans += 1
                end = max(end, part[1])
            kept.append(data[end:])
            rest = b"".join(kept)
            out.append((row, rest, len(data), len(data) - len(rest), spans))
        yield pd.DataFrame(out, columns=["row", "kept", "n_bytes", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` without ``text`` but with ``kept`` (its remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Columns of these names in ``docs`` are replaced.
    """
    known = [c for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    # The other columns travel as one, so that none of them clashes with a name used here.
    others = F.struct(*[c for c in docs.columns if c not in ("text", *FOUND)]).alias("others")
    keyed = docs.select(F.xxhash64(*known).alias("row"), "text", others)
    # All steps that need texts read them in this one distribution.
    texts = keyed.select("row", F.coalesce("text", F.lit("")).alias("text")).repartition("row")

    places = "anchor long, stretch long, row long, at long, start long, end long"
    found = keyed.select("row", "text").mapInPandas(partial(_occurrences, length=length), places)
    sums = [F.min("stretch").alias("low"), F.max("stretch").alias("high"), F.count(F.lit(1)).alias("n")]
    # Stored, so that the join below can split the rows of a frequent anchor.
    repeated = materialize(found.groupBy("anchor").agg(*sums).where("n > 1"))
    places = materialize(found.join(repeated.select("anchor", (F.col("low") == F.col("high")).alias("whole")), "anchor"))
    first = F.min(F.struct("row", "at", "start", "end"))
    mixed = materialize(places.where("not whole").groupBy("anchor", "stretch").agg(first.alias("place"), F.count(F.lit(1)).alias("copies")))
    sizes = mixed.groupBy("anchor").agg((F.count(F.lit(1)) > STRETCHES).alias("many"))
    unsettled = mixed.join(sizes, "anchor").select("anchor", "place.*", "copies", "many")

    def cut(part: DataFrame, windows: bool, schema: str) -> DataFrame:
        wanted = part.groupBy("row").agg(F.collect_list(F.struct("anchor", "at", "start", "end", "copies")).alias("wanted"))
        return texts.join(wanted, "row").mapInPandas(partial(_cut, length=length, windows=windows), schema)

    stretches = cut(unsettled.where("not many"), False, "anchor long, row long, at long, start long, copies long, bytes binary")
    by_index = stretches.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        partial(_indexed, length=length), "row long, start long, end long"
    )
    windows = materialize(cut(unsettled.where("many"), True, "anchor long, window long, row long, start long, copies long"))
    again = windows.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1")
    by_window = windows.join(again, ["anchor", "window"]).select("row", "start", (F.col("start") + length).alias("end"))
    copied = places.where("not whole").join(mixed.where("copies > 1").select("anchor", "stretch"), ["anchor", "stretch"])
    parts = places.where("whole").select("row", "start", "end").unionByName(copied.select("row", "start", "end"))
    parts = parts.unionByName(by_index).unionByName(by_window).distinct()

    listed = parts.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("parts"))
    rest = texts.join(listed, "row", "left").mapInPandas(_removed, "row long, kept binary, n_bytes long, n_removed long, n_spans long")
    # Rows that are equal in all columns have one entry here and as many in `rest` as they are.
    return keyed.drop("text").dropDuplicates(["row"]).join(rest, "row").select("others.*", *FOUND)
