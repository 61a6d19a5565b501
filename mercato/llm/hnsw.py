"""Hierarchical navigable small-world graph over one shard of unit vectors."""

from __future__ import annotations

import numpy as np

LINKS = 16          # links of a vector on upper levels; twice as many on the lowest
BUILD_BEAM = 48
BATCH = 512         # vectors that are searched or inserted together


def beam_search(x: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int,
                expand: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` most similar vectors that each query reaches from its
    entries: their numbers (-1: none) and similarities, best first."""
    q, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((q, len(x) + 1), bool)  # the last column takes missing links
    ids = np.full((q, beam), -1)
    sims = np.full((q, beam), -np.inf, np.float32)
    ids[:, :entries.shape[1]] = entries
    seen[rows, entries] = True
    sims[:, :entries.shape[1]] = np.where(entries >= 0, np.einsum("qed,qd->qe", x[entries], queries), -np.inf)
    done = ids < 0
    active = np.arange(q)
    while len(active):
        open_sims = np.where(done[active], -np.inf, sims[active])
        best = np.argsort(-open_sims, axis=1)[:, :expand]
        alive = np.isfinite(np.take_along_axis(open_sims, best[:, :1], 1)[:, 0])
        active, best = active[alive], best[alive]
        if not len(active):
            break
        at = active[:, None]
        picked = np.where(done[at, best], -1, ids[at, best])
        done[at, best] = True
        found = np.where(picked[:, :, None] >= 0, links[picked], -1).reshape(len(active), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found = np.where(seen[at, found], -1, found)
        seen[at, found] = True
        new = np.where(found >= 0, np.einsum("qed,qd->qe", x[found], queries[active]), -np.inf)
        all_sims = np.concatenate((sims[active], new), 1)
        top = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
        ids[active] = np.take_along_axis(np.concatenate((ids[active], found), 1), top, 1)
        done[active] = np.take_along_axis(np.concatenate((done[active], found < 0), 1), top, 1)
        sims[active] = np.take_along_axis(all_sims, top, 1)
    order = np.argsort(-sims, axis=1)
    return np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)


def spread_links(x: np.ndarray, ids: np.ndarray, sims: np.ndarray, m: int) -> np.ndarray:
    """Up to ``m`` of each row's candidates (best first), passing over those that
    lie closer to one already taken than to the vector itself, so that links
    also lead out of dense groups. Free places take the best passed over."""
    between = np.einsum("qad,qbd->qab", x[ids], x[ids])
    taken = np.zeros(ids.shape, bool)
    for c in range(ids.shape[1]):
        nearer = (taken & (between[:, c] > sims[:, c, None])).any(1)
        taken[:, c] = (ids[:, c] >= 0) & ~nearer & (taken.sum(1) < m)
    order = np.argsort(~taken, axis=1, kind="stable")[:, :m]
    return np.take_along_axis(ids, order, 1)


class Graph:
    """Levels of links, from the lowest (all vectors) up; each level's array
    holds the linked vectors of every vector, -1 where there is none."""

    def __init__(self, x: np.ndarray, levels: list[np.ndarray], entry: int):
        self.x, self.levels, self.entry = x, levels, entry

    @classmethod
    def build(cls, x: np.ndarray, seed: int = 0) -> Graph:
        """Insert the vectors in batches that at most double the graph. A batch
        is compared with the graph by search and with itself directly."""
        n = len(x)
        height = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int)
        order = np.argsort(-height, kind="stable")
        levels = [np.full((n, 2 * LINKS if k == 0 else LINKS), -1) for k in range(height[order[0]] + 1)]
        graph, start = cls(x, levels, int(order[0])), 1
        while start < n:
            new = order[start:start + min(start, BATCH)]
            entries = np.full((len(new), 1), graph.entry)
            for k in reversed(range(len(levels))):
                ids, sims = beam_search(x, levels[k], x[new], entries, BUILD_BEAM)
                entries = ids[:, :1]
                here = np.flatnonzero(height[new] >= k)
                if len(here):
                    graph.link(k, new[here], ids[here], sims[here])
            start += len(new)
        return graph

    def link(self, level: int, new: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> None:
        links, x = self.levels[level], self.x
        own = x[new] @ x[new].T
        np.fill_diagonal(own, -np.inf)
        near = np.argsort(-own, axis=1)[:, :BUILD_BEAM // 2]
        near_sims = np.take_along_axis(own, near, 1)
        ids = np.concatenate((ids, np.where(np.isfinite(near_sims), new[near], -1)), 1)
        sims = np.concatenate((sims, near_sims), 1)
        order = np.argsort(-sims, axis=1)[:, :BUILD_BEAM]
        links[new] = -1
        chosen = spread_links(x, np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1), links.shape[1] // 2)
        links[new, :chosen.shape[1]] = chosen
        to, of = chosen.ravel(), np.repeat(new, chosen.shape[1])
        to, of = to[to >= 0], of[to >= 0]
        order = np.argsort(to, kind="stable")
        to, of = to[order], of[order]
        rank = np.arange(len(to)) - np.searchsorted(to, to)
        while len(to):  # one more link back for each vector at a time
            once = rank == 0
            a, b = to[once], of[once]
            free = links[a] < 0
            room = free.any(1)
            links[a[room], free[room].argmax(1)] = b[room]
            if len(full := a[~room]):
                pool = np.concatenate((links[full], b[~room, None]), 1)
                pool_sims = np.einsum("qed,qd->qe", x[pool], x[full])
                best = np.argsort(-pool_sims, axis=1)
                links[full] = spread_links(x, np.take_along_axis(pool, best, 1), np.take_along_axis(pool_sims, best, 1), links.shape[1])
            to, of, rank = to[~once], of[~once], rank[~once] - 1

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        entries = np.full((len(queries), 1), self.entry)
        for links in reversed(self.levels[1:]):
            entries = beam_search(self.x, links, queries, entries, 8)[0][:, :1]
        return beam_search(self.x, self.levels[0], queries, entries, beam)
