"""Links and groups of near-duplicate vectors equal those of comparing all pairs; all vectors are made up."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from flightpulse.llm import graphs, vectors


def test_equals_comparing_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(300, 12))
    near = [base[i % 60] + rng.normal(scale=0.06, size=12) for i in range(240)]
    every = np.concatenate([base, near, base[:10]]).astype(np.float32)
    labels = [i % 2 for i in range(len(every))]
    rows = [(i, v.tolist(), label, 0) for i, (v, label) in enumerate(zip(every, labels, strict=True))]
    got = {r["vec_id"]: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node int"), shard=100, beam=8).collect()}

    unit = every.astype(np.float64) / np.linalg.norm(every.astype(np.float64), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    root = np.arange(len(every))
    for _ in every:
        root = np.minimum(root, np.where(linked, root, len(every)).min(axis=1))
    assert Counter(linked.sum(axis=1) > 0)[True] > 100
    assert [got[i]["n_links"] for i in range(len(every))] == linked.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in range(len(every))] == root.tolist()
    assert all(got[i]["kept"] == (root[i] == i) for i in range(len(every)))


def test_a_query_is_not_its_own_neighbour():
    """With one true link among many far vectors, a search that finds only the queries themselves fails the audit."""
    units = np.eye(64, dtype=np.float32)
    graph = graphs.build(units)
    blind = graphs.Graph(units, [np.full_like(level, graphs.NOBODY) for level in graph.levels], 0)
    assert vectors.passing_beam(blind, units[:9], np.arange(9), 0.98, 4, 0.99) >= 64


def test_members_of_a_large_group_are_found_without_wide_beams(monkeypatch):
    rng = np.random.default_rng(3)
    units = np.concatenate([rng.normal(size=(600, 12)), rng.normal(size=12) + rng.normal(scale=0.01, size=(400, 12))])
    units = (units / np.linalg.norm(units, axis=1, keepdims=True)).astype(np.float32)
    graph, beams = graphs.build(units), []
    searched = graphs.Graph.search
    monkeypatch.setattr(graphs.Graph, "search", lambda self, queries, beam: beams.append(beam) or searched(self, queries, beam))
    query, node = vectors.search(graph, units, 0.98, 8)
    links = {*zip(query.tolist(), node.tolist(), strict=True)}
    assert len(links) == len(query)
    assert links >= {(a, b) for a in range(600, 1000) for b in range(600, 1000)}
    assert beams == [8, 16]


def test_large_shards_get_their_own_tasks_and_small_ones_share(spark):
    sizes = [500] * 12 + [3] * 200
    rows = spark.createDataFrame([(label, 2, 0) for label, n in enumerate(sizes) for _ in range(n)], "label long, length int, shard long")
    dealt = vectors.by_shard(rows, sum(sizes), 1000)
    placed = {(r["label"], r["task"]) for r in dealt.select("label", F.spark_partition_id().alias("task")).distinct().collect()}
    assert len(placed) == len(sizes)
    assert len({task for label, task in placed if label < 12}) == 12
    in_task = Counter(task for _, task in placed)
    assert len(in_task) <= 8 * sum(sizes) / 1000 + 1
    assert max(in_task.values()) < 100
    plan = dealt.groupBy(*vectors.GROUP, "shard").applyInPandas(lambda x: x, rows.schema)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
