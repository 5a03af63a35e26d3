"""Clusters equal those of a direct computation with Python's whole numbers; all vectors are made up."""

import hashlib
import math
import random

import numpy as np
import pytest

from flightpulse.llm import centroids


def direct(rows, clusters, rounds, width):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centers = [v for _, v in first[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centers)) for _, v in kept]

    for _ in range(rounds):
        near = assign()
        for k in range(len(centers)):
            own = [v for (_, v), (_, at) in zip(kept, near, strict=True) if at == k]
            if own:
                centers[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return sorted((i, k, d) for (i, _), (d, k) in zip(kept, assign(), strict=True)), centers


@pytest.mark.parametrize("width", [4, 64])
def test_equals_direct_clustering(spark, width):
    rng = random.Random(width)
    # Few distinct values, so that distances tie.
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.001, 1.0]) for _ in range(width)]) for i in range(200)]
    rows += [(300, None), (301, [0.5]), (302, [None] * width), (303, [math.nan] * width), (304, [math.inf] * width), *rows[:20]]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, cluster int")
    assigned, final = centroids.cluster(table, clusters=5, rounds=4, width=width)
    got = centroids.with_inertia(assigned).collect()
    expected, centers = direct(rows, 5, 4, width)
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == expected
    assert final.tolist() == centers
    assert {r["inertia"] for r in got} == {sum(d for *_, d in expected)}
    assert all(r["cluster_inertia"] == sum(d for _, k, d in expected if k == r["cluster"]) for r in got)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [1e9, 0.0])], "vec_id long, embedding array<float>")
    assigned, final = centroids.cluster(table, width=2)
    assert [tuple(r) for r in assigned.collect()] == [(1, 0, 0)] and len(final) == 1
    assert centroids.with_inertia(centroids.cluster(table.where("false"), width=2)[0]).count() == 0


def test_search_stops_only_when_no_centroid_can_win_or_tie():
    rng = np.random.default_rng(1)
    for spread in (3, 50, 100_000):
        vectors, centers = rng.integers(-spread, spread, (500, 3)), rng.integers(-spread, spread, (9, 3))
        every = ((vectors[:, None] - centers) ** 2).sum(axis=2)
        cluster, distance = centroids.nearest(vectors, centers)
        assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
