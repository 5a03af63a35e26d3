"""Clustering of vectors around centroids, with the threshold algorithm as the search for the nearest one.

Vectors become whole numbers, so distances and means are exact and every run
gives the same clusters.  For each dimension the centroids are listed in
ascending order.  A vector's search starts at its own value in every list and
walks outward, one list place a step; a centroid met for the first time is
compared in full.  A centroid that was not met yet is in every dimension at
least as far away as the place reached there.  So once the sum of these squared
gaps strictly exceeds the best distance, no other centroid can win or tie.

Every round reads the stored vectors, sums them by cluster within each task, and
brings one row per centroid to the driver, whatever the number of vectors.

Defined cases: vectors that are null, of another width, hold null or
non-finite components, or a component beyond :data:`LARGEST` (whose distances
would not fit 64 bits) are left out.  With fewer vectors than centroids, each
vector starts one.  Repeated rows are vectors of their own.  A sum of distances beyond 64
bits is null.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.sources.tables import materialize

# Whole numbers per unit of a component, and the largest component.
SCALE = 1024
LARGEST = 2.0**17
FAR = np.iinfo(np.int64).max


def whole(vector: Column) -> Column:
    """Components as whole numbers of ``1 / SCALE``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def usable(vector: Column, width: int) -> Column:
    """True for vectors of ``width`` finite components within :data:`LARGEST`."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) == width) & fine, F.lit(False))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid (the smaller one of equals) and the squared distance to it."""
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    # A place that no walk passes stands at each end of the lists.
    edge = np.full((1, centroids.shape[1]), -1)
    numbers = np.concatenate([edge, order, edge])
    best, cluster = np.full(len(vectors), FAR), np.zeros(len(vectors), dtype=np.int64)
    open_rows, dims = np.arange(len(vectors)), np.arange(centroids.shape[1])
    above = 1 + sum((row < vectors).astype(np.int64) for row in lists)
    below = above - 1
    met = np.zeros((len(vectors), len(centroids)), dtype=bool)
    for _ in range(len(centroids)):
        now = vectors[open_rows]
        down = np.where(below > 0, now - lists[np.maximum(below - 1, 0), dims], FAR)
        up = np.where(above <= len(lists), lists[np.minimum(above - 1, len(lists) - 1), dims] - now, FAR)
        lower = down <= up
        at = numbers[np.where(lower, below, above), dims]
        gaps = np.where(lower, down, up)
        below, above = below - lower, above + ~lower
        for number, centroid in enumerate(centroids):
            new = np.flatnonzero((at == number).any(axis=1) & ~met[:, number])
            met[new, number] = True
            rows = open_rows[new]
            distance = ((vectors[rows] - centroid) ** 2).sum(axis=1)
            wins = (distance < best[rows]) | ((distance == best[rows]) & (number < cluster[rows]))
            best[rows[wins]], cluster[rows[wins]] = distance[wins], number
        left = (gaps**2).sum(axis=1) <= best[open_rows]
        if not left.any():
            break
        open_rows, below, above, met = open_rows[left], below[left], above[left], met[left]
    return cluster, best


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per centroid: how many vectors of this task are nearest to it, and their sum."""
    counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros_like(centroids)
    for batch in batches:
        vectors = _matrix(batch, centroids.shape[1])
        cluster, _ = nearest(vectors, centroids)
        counts += np.bincount(cluster, minlength=len(centroids))
        for number in range(len(centroids)):
            sums[number] += vectors[cluster == number].sum(axis=0)
    yield pa.RecordBatch.from_pydict({"cluster": list(range(len(centroids))), "n": counts, **{f"s{i}": column for i, column in enumerate(sums.T)}})


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cluster, distance = nearest(_matrix(batch, centroids.shape[1]), centroids)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of the vectors nearest to each centroid; a centroid without vectors stays."""
    columns = [f"s{i}" for i in range(centroids.shape[1])]
    sums = vectors.select("vector").mapInArrow(partial(_summed, centroids=centroids), f"cluster long, n long, {', '.join(f'{c} long' for c in columns)}")
    out = centroids.copy()
    for row in sums.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in columns]).collect():
        if row["n"]:
            out[row["cluster"]] = [row[c] // row["n"] for c in columns]
    return out


def cluster(embeddings: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of every usable row of ``embeddings`` (``vec_id, embedding``), and the centroids.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``.  Distances are squared, in whole numbers of ``1 / SCALE``.
    """
    kept = embeddings.where(usable(F.col("embedding"), width))
    vectors = materialize(kept.select("vec_id", whole(F.col("embedding")).alias("vector")))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r["vector"] for r in first], dtype=np.int64).reshape(-1, width)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema), centroids
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    return vectors.mapInArrow(partial(_assigned, centroids=centroids), schema), centroids


def with_inertia(assigned: DataFrame) -> DataFrame:
    """``assigned`` with the distances summed over each cluster (``cluster_inertia``) and over all (``inertia``)."""
    stored = materialize(assigned)
    sums = materialize(stored.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")))
    total = sums.agg(F.try_sum("cluster_inertia")).first()[0]
    return stored.join(F.broadcast(sums), "cluster").withColumn("inertia", F.lit(total).cast("long"))
