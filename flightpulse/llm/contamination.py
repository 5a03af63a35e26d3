"""Finding passages of benchmark items in a training corpus by winnowing.

An item is looked for by its windows of :data:`WINDOW` consecutive words; an
item with fewer words is one window.  Of each window's hashes of :data:`GRAM`
words only the smallest is kept as its fingerprint.  Equal windows keep equal
fingerprints wherever they stand, so no shared window is missed.  Corpus
windows whose fingerprint no item has are dropped where they are read, through a
bitmap of fixed size; what is left joins the items' fingerprints and
is extended to the whole window, compared by a 128-bit digest, and windows that
overlap grow together to the full passage.

The bitmap only saves work: with very many items it lets more windows
through, and the join still decides.  Each document sends a distinct window once, so
a passage that many documents share costs one row in each of them.

Defined cases: null and blank texts have no words, hold no item and are no item.
Repeated documents get equal results; repeated item ids count as one
item; an item without an id marks words but is not listed.  An empty benchmark
leaves every document clean.  Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.sources.tables import materialize

WINDOW = 10
GRAM = 5
# Digits, letters and anything outside ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# The fingerprint bitmap has 2 ** BITS bits (8 MB).
BITS = 26
FOUND = "n_words long, windows array<struct<mark: long, digest: binary, words: int, starts: array<int>>>"


def words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased."""
    return WORD.findall((text or "").encode().lower())


def fingerprints(hashes: np.ndarray, window: int) -> np.ndarray:
    """The smallest hash of :data:`GRAM` words in each ``window`` words, from the hashes of single words."""
    width = min(GRAM, window)
    grams = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
    for i in range(width):
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(grams)]
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.lib.stride_tricks.sliding_window_view(grams, window - width + 1).min(axis=1)


def marked(text: str | None, lengths: list[int] | None = None, bitmap: np.ndarray | None = None) -> tuple[int, list[dict]]:
    """The number of words and the distinct windows of a text, each with its fingerprint and all its places.

    Without ``lengths`` the text is an item; otherwise windows of these lengths
    are taken whose fingerprint is in ``bitmap``.
    """
    parts = words(text)
    if not parts:
        return 0, []
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts), dtype=np.uint64, count=len(parts))
    found = []
    for length in [min(WINDOW, len(parts))] if lengths is None else lengths:
        if length > len(parts):
            continue
        marks = fingerprints(hashes, length)
        starts = np.arange(len(marks))
        if bitmap is not None:
            place = marks >> np.uint64(64 - BITS)
            starts = np.flatnonzero(bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
        places: dict[bytes, list[int]] = {}
        for start in starts.tolist():
            places.setdefault(b" ".join(parts[start : start + length]), []).append(start)
        signed = marks.view(np.int64)
        found += [{"mark": int(signed[at[0]]), "digest": blake2b(window, digest_size=16).digest(), "words": length, "starts": at} for window, at in places.items()]
    return len(parts), found


def windows(text: Column, lengths: list[int] | None = None, bitmap: np.ndarray | None = None) -> Column:
    """:func:`marked` for a text column."""

    @F.pandas_udf(FOUND)
    def taken(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([marked(t, lengths, bitmap) for t in texts], columns=["n_words", "windows"])

    return taken(text)


def fingerprint_bitmap(items: DataFrame) -> np.ndarray:
    """A bit for the leading :data:`BITS` bits of each fingerprint (``mark``) of the items."""
    place = F.shiftrightunsigned("mark", 64 - BITS) + 1
    parts = items.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(2**BITS // 8, dtype=np.uint8)
    for part in parts.toLocalIterator():
        bits = np.frombuffer(part["bits"], dtype=np.uint8)
        start = (part["bucket"] - 1) * len(bits)
        out[start : start + len(bits)] = bits
    return out


def runs(hits: list[dict]) -> list[dict]:
    """Maximal runs of hit words from all windows (``words, starts``) found in a document."""
    out: list[dict] = []
    for start, end in sorted((int(s), int(s) + int(h["words"])) for h in hits for s in h["starts"]):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, spans, items`` of every row of ``docs`` (``doc_id, text``).

    ``spans`` are the runs of words (``start`` to before ``end``) that lie in a
    window of some item of ``benchmark`` (``item_id, text``); ``items`` are the
    distinct ids of the items with such windows.
    """
    items = materialize(
        benchmark.select("item_id", F.explode(windows(F.col("text")).getField("windows")).alias("w")).select("item_id", "w.mark", "w.digest", "w.words")
    )
    lengths = sorted(r["words"] for r in items.select("words").distinct().collect())
    read = materialize(
        docs.select(F.monotonically_increasing_id().alias("place"), "doc_id", windows(F.col("text"), lengths, fingerprint_bitmap(items)).alias("found"))
        .select("place", "doc_id", "found.*")
    )
    known = items.groupBy("mark", "digest").agg(F.collect_set("item_id").alias("items"))
    hits = read.select("place", F.explode("windows").alias("w")).select("place", "w.*").join(known, ["mark", "digest"])
    by_document = hits.groupBy("place").agg(
        F.collect_list(F.struct("words", "starts")).alias("hits"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    )

    @F.pandas_udf("array<struct<start: int, end: int>>")
    def passages(found: pd.Series) -> pd.Series:
        return found.map(runs)

    spans = by_document.select("place", passages("hits").alias("spans"), "items")
    none = F.array()
    return read.join(spans, "place", "left").select(
        "doc_id", "n_words", F.coalesce("spans", none.cast("array<struct<start:int,end:int>>")).alias("spans"), F.coalesce("items", none.cast(known.schema["items"].dataType)).alias("items")
    )
