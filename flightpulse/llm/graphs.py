"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once.

Every vector is a node of level 0, and about one in ``degree`` nodes of a level
also belongs to the next.  A search goes down the levels from an entry node and then
keeps, per query, the ``beam`` nearest nodes seen, always looking next at the
neighbours of the nearest ones it has not looked at yet.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NOBODY = -1
# Nodes whose neighbours are looked at in one step.
STEP = 4


def nearest(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and similarities of each query's beam, nearest first; unused places hold :data:`NOBODY`.

    ``links`` has one row of neighbours per node and ``entry`` the nodes from which each query starts.
    """
    n = len(queries)
    every = np.arange(n)[:, None]
    seen = np.zeros((n, len(vectors)), dtype=bool)
    nodes = np.full((n, beam), NOBODY)
    near = np.full((n, beam), -np.inf, dtype=np.float32)
    done = np.ones((n, beam), dtype=bool)
    wide = entry.shape[1]
    nodes[:, :wide], near[:, :wide], done[:, :wide] = entry, np.einsum("qd,qkd->qk", queries, vectors[entry]), False
    seen[every, entry] = True
    active = np.arange(n)
    while len(active):
        open_ = np.where(done[active], -np.inf, near[active])
        width = min(STEP, beam)
        best = np.argpartition(-open_, width - 1, axis=1)[:, :width]
        waiting = np.take_along_axis(open_, best, 1) > -np.inf
        left = waiting.any(axis=1)
        active, best, waiting = active[left], best[left], waiting[left]
        if not len(active):
            break
        rows = active[:, None]
        done[rows, best] = True
        found = links[np.where(waiting, nodes[rows, best], 0)].reshape(len(active), -1)
        fresh = (found != NOBODY) & np.repeat(waiting, links.shape[1], axis=1)
        found = np.where(fresh, found, 0)
        fresh &= ~seen[rows, found]
        # The same node may be a neighbour of two nodes looked at together.
        order = np.argsort(np.where(fresh, found, NOBODY), axis=1, kind="stable")
        found, fresh = np.take_along_axis(found, order, 1), np.take_along_axis(fresh, order, 1)
        fresh[:, 1:] &= ~(fresh[:, :-1] & (found[:, 1:] == found[:, :-1]))
        at, of = np.nonzero(fresh)
        seen[active[at], found[at, of]] = True
        sims = np.full(found.shape, -np.inf, dtype=np.float32)
        sims[at, of] = np.einsum("kd,kd->k", queries[active[at]], vectors[found[at, of]])
        all_near = np.concatenate([near[active], sims], axis=1)
        keep = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        near[active] = np.take_along_axis(all_near, keep, 1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], found], axis=1), keep, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], axis=1), keep, 1)
    order = np.argsort(-near, axis=1)
    nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
    return np.where(near > -np.inf, nodes, NOBODY), near


def spread(vectors: np.ndarray, own: np.ndarray, found: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` neighbours per node, nearest first, each nearer to the node than to a neighbour chosen before.

    Free places go to the nearest of the others, so that no node is left with few links.
    """
    order = np.argsort(-near, axis=1, kind="stable")
    found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
    usable = (found != NOBODY) & (found != own[:, None]) & (near > -np.inf)
    among = vectors[np.where(usable, found, 0)]
    between = np.einsum("nid,njd->nij", among, among)
    chosen = np.zeros(found.shape, dtype=bool)
    for i in range(found.shape[1]):
        hidden = (chosen[:, :i] & (between[:, i, :i] > near[:, i, None])).any(axis=1)
        chosen[:, i] = usable[:, i] & ~hidden & (chosen[:, :i].sum(axis=1) < degree)
    # Chosen ones first, then the other usable ones, nearest first.
    first = np.argsort(np.where(chosen, 0, np.where(usable, 1, 2)), axis=1, kind="stable")[:, :degree]
    out = np.where(np.take_along_axis(usable, first, 1), np.take_along_axis(found, first, 1), NOBODY)
    return np.pad(out, ((0, 0), (0, degree - out.shape[1])), constant_values=NOBODY)


@dataclass
class Graph:
    vectors: np.ndarray
    levels: list[np.ndarray]
    entry: int

    def search(self, queries: np.ndarray, beam: int, block: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes of each query and their similarities, nearest first."""
        beam = min(beam, len(self.vectors))
        parts = [self._search(queries[i : i + block], beam) for i in range(0, len(queries), block)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _search(self, queries: np.ndarray, beam: int, to: int = 0) -> tuple[np.ndarray, np.ndarray]:
        at = np.full((len(queries), 1), self.entry)
        for level in range(len(self.levels) - 1, to, -1):
            at = nearest(self.vectors, self.levels[level], queries, at, 1)[0]
        return nearest(self.vectors, self.levels[to], queries, at, beam)


def build(vectors: np.ndarray, degree: int = 16, beam: int = 64, block: int = 256) -> Graph:
    """A graph over unit vectors; the same vectors in the same order give the same graph."""
    n = len(vectors)
    height = np.minimum(np.random.default_rng(n).exponential(1 / np.log(degree), n).astype(int), 8)
    height[0] = height.max(initial=0)
    levels = [np.full((n, 2 * degree if k == 0 else degree), NOBODY) for k in range(height[0] + 1)]
    graph = Graph(vectors, levels, 0)
    for start in range(0, n, block):
        new = np.arange(start, min(n, start + block))
        for level, links in enumerate(levels):
            own = new[height[new] >= level]
            if not len(own):
                break
            # Nodes inserted together find each other by comparing all of them.
            found = np.broadcast_to(own, (len(own), len(own)))
            near = vectors[own] @ vectors[own].T
            if start:
                before, similar = graph._search(vectors[own], min(beam, start), level)
                found, near = np.concatenate([found, before], axis=1), np.concatenate([near, similar], axis=1)
            near = np.where(found == own[:, None], -np.inf, near)
            few = np.argsort(-near, axis=1, kind="stable")[:, :beam]
            links[own, :degree] = spread(vectors, own, np.take_along_axis(found, few, 1), np.take_along_axis(near, few, 1), degree)
            _link_back(vectors, links, own)
    return graph


def _link_back(vectors: np.ndarray, links: np.ndarray, own: np.ndarray) -> None:
    """Give the neighbours of ``own`` a link back, and let those with too many choose again."""
    to = links[own].ravel()
    source = np.repeat(own, links.shape[1])[to != NOBODY]
    to = to[to != NOBODY]
    near = np.einsum("kd,kd->k", vectors[source], vectors[to])
    order = np.lexsort((-near, to))
    to, source = to[order], source[order]
    targets, begin, count = np.unique(to, return_index=True, return_counts=True)
    place = np.arange(len(to)) - np.repeat(begin, count)
    width = links.shape[1]
    offered = np.full((len(targets), width), NOBODY)
    fits = place < width
    offered[np.repeat(np.arange(len(targets)), count)[fits], place[fits]] = source[fits]
    both = np.concatenate([links[targets], offered], axis=1)
    # A link that exists already is not offered twice.
    both[:, width:][(both[:, width:, None] == both[:, None, :width]).any(axis=2)] = NOBODY
    for i in range(0, len(targets), 1024):
        some, own_some = both[i : i + 1024], targets[i : i + 1024]
        near = np.einsum("nd,nkd->nk", vectors[own_some], vectors[np.where(some == NOBODY, 0, some)])
        links[own_some] = spread(vectors, own_some, some, np.where(some == NOBODY, -np.inf, near), width)
