"""Near-duplicate embeddings through navigable small-world graphs.

Vectors are compared within their label.  A label's distinct vectors are dealt
to shards of bounded size, each shard gets one graph, and every vector of the label
queries every shard.  A query whose whole beam is close enough searches again
with a wider one, or is compared with the whole shard once that costs less.  Each search is audited first: for some of its queries all
vectors of the shard are compared, and as long as too many neighbours are missed, the
beam is doubled.  Found pairs are confirmed by their cosine in double precision.

Equal vectors count as one node with copies.  Tasks return, per vector, the number of
links and only as many links as connect its group.

Defined cases: vectors that are null, zero, or hold null or non-finite
components, and those without a label, link with nothing.  Vectors of
different length are never compared.  A null ``vec_id`` names no component.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.llm import graphs
from flightpulse.llm.components import components, spanning
from flightpulse.sources.tables import materialize

SHARD = 16_384
# Queries answered first, and links that the queries answered together may have after that.
BLOCK = 1024
PAIRS = 1 << 24
# Share of nearest nodes that an audit must find; they are harder to find than close ones and cost nothing if missed.
NEAREST = 0.9
GROUP = ["label", "length"]
GRAPH = "label long, length int, shard long, shards long, node long, copies long, embedding array<float>, links array<array<int>>"


def _unit(column: pd.Series) -> np.ndarray:
    values = np.stack(column.to_numpy()).astype(np.float64)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _indexed(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows of a shard in node order, each with its neighbours on every level it belongs to."""
    rows = rows.sort_values("node", ignore_index=True)
    graph = graphs.build(_unit(rows["embedding"]).astype(np.float32))
    return rows.assign(links=[[level[i] for level in graph.levels] for i in range(len(rows))])


def _graph(rows: pd.DataFrame) -> graphs.Graph:
    """The graph from rows made by :func:`_indexed`, in any order."""
    levels = [np.stack([links[k] for links in rows["links"]]) for k in range(len(rows["links"].iloc[0]))]
    return graphs.Graph(_unit(rows["embedding"]).astype(np.float32), levels, 0)


def search(graph: graphs.Graph, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Queries and nodes whose similarity is ``least`` or more; where a whole beam is, its query searches with a wider one.

    A beam looks at all neighbours of its nodes.  Once these would be as many as the graph has
    nodes, the queries still open, which lie in large groups of close vectors, are compared with every node instead.
    """
    n, degree = graph.levels[0].shape
    open_, width, pairs = np.arange(len(queries)), min(beam, n), []
    while len(open_):
        nodes, near = graph.search(queries[open_], width)
        full = (near[:, -1] >= least) & (width < n)
        q, k = np.nonzero((nodes != graphs.NOBODY) & (near >= least) & ~full[:, None])
        pairs.append((open_[q], nodes[q, k]))
        open_, width = open_[full], min(2 * width, n)
        if width * degree >= n:
            break
    for some in np.split(open_, range(256, len(open_), 256)):
        q, k = np.nonzero(queries[some] @ graph.vectors.T >= least)
        pairs.append((some[q], k))
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def passing_beam(graph: graphs.Graph, queries: np.ndarray, own: np.ndarray, least: float, beam: int, recall: float) -> int:
    """The first of ``beam`` and its doubles with which the queries find their nearest node and their close ones.

    ``own`` is each query's place in the graph, or -1; a query does not count as its own neighbour.
    ``recall`` is the share of close nodes to find.  Where there are few, the nearest ones
    (:data:`NEAREST`) still show whether the search gets around.
    """
    n = len(graph.vectors)
    true = queries @ graph.vectors.T
    inside = np.flatnonzero(own >= 0)
    true[inside, own[inside]] = -np.inf
    nearest = true.argmax(axis=1)
    close = true >= least
    while beam < n:
        nodes, _ = graph.search(queries, beam)
        found_nearest = (nodes == nearest[:, None]).any(axis=1)
        found = np.zeros_like(close)
        found[search(graph, queries, least, beam)] = True
        if found_nearest.mean() >= NEAREST and (found & close).sum() >= recall * close.sum():
            break
        beam *= 2
    return beam


def _queried(shard: pd.DataFrame, asking: pd.DataFrame, least: float, beam: int, audited: int, recall: float) -> pd.DataFrame:
    """Per asking node with links in this shard: their number, copies counted, and a link that connects its group.

    Queries are answered in blocks, and only the links that connect groups outlast a block.  Nodes come in
    the order of their hashes, so the links of one block tell how many queries the next can take.
    """
    out = pd.DataFrame({"node": [], "n_links": [], "root": []}, dtype="int64")
    if shard.empty or asking.empty:
        return out
    shard, asking = (rows.sort_values("node", ignore_index=True) for rows in (shard, asking))
    exact, unit = _unit(asking["embedding"]), _unit(shard["embedding"])
    asks, has, copies = asking["node"].to_numpy(), shard["node"].to_numpy(), shard["copies"].to_numpy()
    at = np.minimum(np.searchsorted(has, asks), len(has) - 1)
    own = np.where(has[at] == asks, at, -1)
    graph, queries = _graph(shard), exact.astype(np.float32)
    sample = np.random.default_rng(len(shard)).permutation(len(queries))[:audited]
    beam = passing_beam(graph, queries[sample], own[sample], least - 1e-5, beam, recall)
    counts = np.zeros(len(asks), dtype=np.int64)
    a, b = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    start, size = 0, BLOCK
    while start < len(asks):
        query, node = search(graph, queries[start : start + size], least - 1e-5, beam)
        query, start = query + start, start + size
        size = min(max(PAIRS * size // max(len(query), 1), 1), len(asks))
        keep = own[query] != node
        query, node = query[keep], node[keep]
        sure = [np.einsum("nd,nd->n", exact[query[i : i + 65536]], unit[node[i : i + 65536]]) >= least for i in range(0, len(query), 65536)]
        sure = np.concatenate([np.empty(0, dtype=bool), *sure])
        query, node = query[sure], node[sure]
        counts += np.bincount(query, weights=copies[node], minlength=len(asks)).astype(np.int64)
        a, b = spanning(np.concatenate([a, asks[query]]), np.concatenate([b, has[node]]))
    linked = np.flatnonzero(counts)
    return pd.concat(
        [out, pd.DataFrame({"node": asks[linked], "n_links": counts[linked], "root": asks[linked]}), pd.DataFrame({"node": a, "n_links": 0, "root": b})]
    )


def by_shard(rows: DataFrame, count: int, shard: int) -> DataFrame:
    """The ``count`` rows dealt to tasks by shard: shards of at least an eighth of full size get their own task, smaller ones share.

    Graphs take long to build from few bytes, so tasks that are even in bytes or hashes may hold several large shards.
    """
    return rows.repartitionByRange(max(1, -(-8 * count // shard)), *GROUP, "shard")


def near_duplicates(
    embeddings: DataFrame, least: float = 0.98, beam: int = 64, audited: int = 256, recall: float = 0.99, shard: int = SHARD
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``embeddings`` (``vec_id, embedding, label``)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    keyed = embeddings.select(
        "vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<float>").alias("embedding"),
        F.when(usable, F.xxhash64("label", "embedding")).alias("node"),
    )
    distinct = (
        keyed.where("node is not null")
        .groupBy("node", "label", "embedding")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("length", F.size("embedding"))
    )
    counts = distinct.groupBy(*GROUP).agg(F.ceil(F.count(F.lit(1)) / shard).alias("shards"))
    dealt = materialize(distinct.join(counts, GROUP).withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards"))))
    ordered = dealt.select("label", "length", "shard", "shards", "node", "copies", "embedding")
    indexed = materialize(by_shard(ordered, dealt.count(), shard).groupBy(*GROUP, "shard").applyInPandas(_indexed, GRAPH))

    # Each pair of a shard and a block of queries meets in one task; the blocks are the shards themselves.
    others = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    key = [*GROUP, "shard", "block"]
    searched = indexed.withColumn("block", others).groupBy(*key)
    asking = ordered.withColumnRenamed("shard", "block").withColumn("shard", others).select(*key, "node", "embedding").groupBy(*key)
    ask = partial(_queried, least=least, beam=beam, audited=audited, recall=recall)
    found = materialize(searched.cogroup(asking).applyInPandas(lambda a, b: ask(a, b), "node long, n_links long, root long"))

    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = ordered.select("node", "copies").join(links, "node", "left").join(roots, "node", "left")
    named = keyed.select("vec_id", "node").join(nodes, "node", "left").select(
        "vec_id",
        F.coalesce(F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("root", "node").alias("root"),
    )
    names = named.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return named.join(names, "root", "left").select(
        "vec_id", "n_links", F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )
