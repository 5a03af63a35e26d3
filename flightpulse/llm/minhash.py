"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle hashes contributes two signature values, its
minimum and its maximum, so a signature costs half the usual hash evaluations.
The values are cut into bands; documents that agree on a whole band are
compared on their full shingle sets.  With the default 32 bands of 5 values a
pair of similarity 0.8 shares no band about three times in a million.

Documents with equal shingle sets are one class and are represented by one of
them, so copies are never compared with each other.  Among the classes that
agree on a band, one is compared with all others, which connects most of them.
Where classes that agree on a band are still unconnected, a prefix filter finds
every pair of them that can be similar: two sets with that much in common share
one of their rarest shingles.  So pages on one template, each a little too
different to be linked, are not all compared with each other, and similar
ones among them are found.

Defined cases: null and blank texts have no shingles and are linked with
nothing, not even with each other; a text with fewer words than a shingle is one shingle;
repeated rows are copies.  A null ``doc_id`` never names a component unless all of its ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.llm.components import components
from flightpulse.sources.tables import materialize

BANDS, VALUES = 32, 5
FACTORS = np.random.default_rng(11).integers(1, 2**63, BANDS * VALUES // 2, dtype=np.uint64) | np.uint64(1)


def row_key() -> Column:
    """Identifies a document; rows with equal id and text are copies of each other anyway."""
    return F.xxhash64("doc_id", "text")


def shingles(text: str | None, words: int) -> np.ndarray:
    """Distinct 64-bit hashes of the shingles of a text, in ascending order.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts), dtype=np.uint64, count=len(parts))
    width = min(words, len(parts))
    joined = np.zeros(len(parts) - width + 1, dtype=np.uint64)
    for i in range(width):
        joined = (joined ^ (joined >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(joined)]
    return np.unique(joined ^ (joined >> np.uint64(32)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The minimum and maximum of the hashes under each permutation."""
    out = np.empty(2 * len(FACTORS), dtype=np.uint64)
    for i, factor in enumerate(FACTORS):
        # Odd factors permute the 64-bit numbers; the shift brings the low bits, which they mix least, into play.
        mixed = hashes * factor
        mixed ^= mixed >> np.uint64(32)
        mixed *= factor
        out[i], out[i + len(FACTORS)] = mixed.min(), mixed.max()
    return out


def _signed(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for rows in batches:
        sizes, digests, bands = [], [], []
        for text in rows["text"]:
            hashes = shingles(text, words)
            sizes.append(len(hashes))
            digests.append(xxhash.xxh3_128_hexdigest(hashes.tobytes()) if len(hashes) else None)
            # Minima and maxima of different permutations share a band.
            cut = signature(hashes).reshape(VALUES, BANDS).T.copy() if len(hashes) else ()
            bands.append([xxhash.xxh64_intdigest(band.tobytes(), i) - 2**63 for i, band in enumerate(cut)])
        yield pd.DataFrame({"row": rows["row"], "n_shingles": sizes, "digest": digests, "bands": bands})


def _compared(batches: Iterator[pd.DataFrame], words: int, percent: int) -> Iterator[pd.DataFrame]:
    last, other = None, np.empty(0, dtype=np.uint64)
    for rows in batches:
        close = []
        for text, with_text in zip(rows["text"], rows["with_text"], strict=True):
            own = shingles(text, words)
            if with_text != last:
                last, other = with_text, shingles(with_text, words)
            both = len(np.intersect1d(own, other, assume_unique=True))
            close.append(100 * both >= percent * (len(own) + len(other) - both))
        yield rows.loc[close, ["a", "b"]]


def similar(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``a, b``) whose full shingle sets are similar enough; ``texts`` has ``row, text``."""
    left, right = texts.alias("left"), texts.alias("right")
    first = pairs.join(left, F.col("a") == F.col("left.row")).select("a", "b", "text")
    both = first.join(right, F.col("b") == F.col("right.row")).select("a", "b", first["text"], F.col("right.text").alias("with_text"))
    return both.sortWithinPartitions("b").mapInPandas(partial(_compared, words=words, percent=percent), "a long, b long")


def _listed(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = [shingles(text, words).view(np.int64) for text in rows["text"]]
        yield rows[["node", "root"]].assign(size=[len(hashes) for hashes in found], shingles=found)


def candidates(nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """All pairs (``a, b``) of ``nodes`` (``node, root``) with different roots that can be similar, some of them repeatedly.

    Shingles are ranked from the rarest to the most frequent.  Of two similar
    sets, the first common shingle must leave room for all the others they
    need to have in common, so only pairs that meet early enough in both are returned.
    """
    known = texts.join(nodes, F.col("row") == F.col("node")).select("node", "root", "text").dropDuplicates(["node"])
    listed = materialize(known.mapInPandas(partial(_listed, words=words), "node long, root long, size long, shingles array<long>"))
    each = listed.select("node", "root", "size", F.explode("shingles").alias("shingle"))
    common = materialize(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    # Shingles of a single node come first in it and meet nothing, so places are counted from the end.
    of_node = Window.partitionBy("node")
    place = F.count(F.lit(1)).over(of_node) - F.row_number().over(of_node.orderBy("n", "shingle")) + 1
    ranked = each.join(common, "shingle").withColumn("rest", place).where(100 * F.col("rest") >= percent * F.col("size"))
    early = materialize(ranked.select("shingle", "node", "root", "size", "rest"))
    short = early.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("size")).alias("short")
    needed = percent * (F.col("short.size") + F.col("long.size"))
    meet = (
        (F.col("short.shingle") == F.col("long.shingle"))
        & (F.col("short.root") != F.col("long.root"))
        & (F.struct("short.size", "short.node") < F.struct("long.size", "long.node"))
        & ((100 + percent) * F.least("short.rest", "long.rest") >= needed)
    )
    return short.join(early.alias("long"), meet).select(F.col("short.node").alias("a"), F.col("long.node").alias("b"))


def links(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``a, b``) that connect all similar nodes agreeing on a band; ``members`` has ``node, band``."""
    ordered = (F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    # A hash picks another centre in each band, so a node meets several members of its group.
    centre = F.min(F.struct(F.xxhash64("node", "band"), "node"))
    shared = materialize(members.groupBy("band").agg(centre["node"].alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    met = members.join(shared, "band").where("node <> centre")
    tried = materialize(met.select(F.col("node").alias("a"), F.col("centre").alias("b")).select(*ordered).distinct())
    found = materialize(similar(tried, texts, words, percent))

    roots = components(found)
    placed = members.join(shared.where("n > 2").select("band"), "band").join(roots, "node", "left")
    placed = placed.select("band", "node", F.coalesce("root", "node").alias("root"))
    split = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    apart = placed.join(split.select("band"), "band").select("node", "root").distinct()
    left_over = candidates(apart, texts, words, percent).select(*ordered).distinct()
    more = left_over.join(tried, ["a", "b"], "left_anti")
    return found.unionByName(similar(more, texts, words, percent))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``row, doc_id, n_shingles, root, component_id, kept`` of every row of ``docs``.

    Documents are linked if their shingle sets have at least ``percent`` of
    their union in common.  A component is named by its smallest ``doc_id``,
    and the document of that id is kept.  ``row`` is :func:`row_key`, and ``root`` is common to a component.
    """
    rows = docs.select("doc_id", "text", row_key().alias("row"))
    signed = materialize(
        rows.select("row", "text").mapInPandas(
            partial(_signed, words=words), "row long, n_shingles long, digest string, bands array<long>"
        )
    )
    ids = rows.select("row", "doc_id")
    # One row stands for all rows with the same shingle set.
    classes = signed.where("digest is not null").groupBy("digest").agg(F.min("row").alias("node"))
    standing = materialize(signed.join(classes, (signed.row == classes.node) & (signed.digest == classes.digest), "left_semi").dropDuplicates(["row"]))
    members = standing.select(F.col("row").alias("node"), F.explode("bands").alias("band"))
    roots = components(links(members, rows.select("row", "text"), words, percent))

    named = signed.select("row", "n_shingles", "digest").dropDuplicates(["row"]).join(classes, "digest", "left")
    rooted = named.join(roots, "node", "left").select("row", "n_shingles", F.coalesce("root", "node", "row").alias("root"))
    whole = materialize(ids.join(rooted, "row"))
    names = whole.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return whole.join(names, "root").select(
        "row", "doc_id", "n_shingles", "root", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def deduplicated(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component: that of the smallest ``doc_id``."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    staying = near_duplicates(docs, words, percent).groupBy("root").agg(first.alias("row")).select("row")
    return docs.select(F.struct("*").alias("doc"), row_key().alias("row")).join(staying, "row").dropDuplicates(["row"]).select("doc.*")
