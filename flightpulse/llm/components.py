"""Connected components of a graph given as links, by repeated contraction.

In every round each node joins its smallest neighbour if that is smaller, chains
of joins are followed to their ends, and the links are rewritten between those.  At least half of the nodes
that still have links vanish in a round, so the rounds grow with the logarithm
of the longest chain.  Each round's tables are written to the shared folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.sources.tables import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``, of any ordered type) that is not its component's smallest.

    Nulls link nothing.  Repeated links, both directions of a link and links of
    a node to itself do no harm.
    """
    open_links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    roots = None
    while not open_links.isEmpty():
        joins = _resolved(materialize(open_links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))))
        moved = joins.select(F.col("node").alias("old"), F.col("root").alias("new"))
        if roots is None:
            roots = joins
        else:
            known = roots.join(moved, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root"))
            roots = materialize(known.unionByName(joins))
        first = open_links.join(moved, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
        both = first.join(moved, F.col("b") == F.col("old"), "left").select("a", F.coalesce("new", "b").alias("b")).where("a <> b")
        open_links = materialize(both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root")).where("false")
    return roots


def _resolved(joins: DataFrame) -> DataFrame:
    """``joins`` (``node, root``) with every chain of joins followed to its end."""
    while True:
        onward = joins.select(F.col("node").alias("old"), F.col("root").alias("new"))
        further = materialize(
            joins.join(onward, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root"), F.col("new").isNotNull().alias("moved"))
        )
        joins = further.select("node", "root")
        if further.where("moved").isEmpty():
            return joins


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect the same nodes as the links ``a - b`` of one task: from each node to its smallest one."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(at.ravel(), 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]
