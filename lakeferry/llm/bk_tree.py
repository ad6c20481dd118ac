"""BK-trees over 64-bit fingerprints, many at a time.

In a BK-tree every child hangs on its parent by their Hamming distance, at most one child for each
distance. By the triangle inequality, whatever lies within a radius of a query at distance d from a
node is found below the edges d - radius to d + radius alone. All trees of a task are built and searched
level by level, so that numpy compares whole levels at once.
"""

from __future__ import annotations

import numpy as np

EDGES = 65  # distances from 0 to 64


class Forest:
    """One BK-tree for each shard. Fingerprints must not repeat within a shard."""

    def __init__(self, shards: np.ndarray, prints: np.ndarray):
        self.prints = prints
        self.roots: dict[int, int] = {}
        names, first = np.unique(shards, return_index=True)
        self.roots = dict(zip(names.tolist(), first.tolist(), strict=True))
        below = first[np.searchsorted(names, shards)]  # where each fingerprint stands on its way down
        moving = np.flatnonzero(below != np.arange(len(prints)))
        keys, children = [], []
        while len(moving):
            edge = below[moving] * EDGES + np.bitwise_count(prints[moving] ^ prints[below[moving]])
            key, head, turn = np.unique(edge, return_index=True, return_inverse=True)
            keys.append(key)
            children.append(moving[head])  # the first to come to a free edge stays there
            below[moving] = moving[head][turn]
            moving = moving[below[moving] != moving]
        keys, children = (np.concatenate([*x, np.zeros(0, np.int64)]) for x in (keys, children))
        order = np.argsort(keys)
        self.keys, self.children = keys[order], children[order]

    def search(self, shards: np.ndarray, prints: np.ndarray, radius: int, at_once: int = 1024):
        """Yield (queries, fingerprints) within the radius, as places in the two lists."""
        roots = np.array([self.roots.get(shard, -1) for shard in shards.tolist()], np.int64)
        for start in range(0, len(prints), at_once):
            query = start + np.flatnonzero(roots[start: start + at_once] >= 0)
            node = roots[query]
            while len(query):
                distance = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
                near = distance <= radius
                if near.any():
                    yield query[near], node[near]
                low = np.searchsorted(self.keys, node * EDGES + np.maximum(distance - radius, 0))
                high = np.searchsorted(self.keys, node * EDGES + np.minimum(distance + radius, EDGES - 1), side="right")
                many = high - low
                query = np.repeat(query, many)
                node = self.children[np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)]


def merge(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a and b in a table of parents whose roots are their own parents."""
    while len(a):
        a, b = parents[a], parents[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents[parents] != parents).any():
            parents[:] = parents[parents]
