"""A forest of random-projection trees that indexes one task's vectors and is searched with a shared priority queue.

Each tree level splits its nodes at the median projection onto one direction (Dasgupta and Sinha, "Randomized
Partition Trees for Nearest Neighbor Search", 2015). An extra coordinate gives all vectors the same norm,
which reduces maximum inner product search to nearest neighbour search (Bachrach et al., 2014).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np


class ProjectionForest:
    """Equal-depth trees over non-zero ``vectors``, with ``leaf_size`` to ``2 * leaf_size`` vectors per leaf.

    Nodes use binary heap numbering: the root is 1, and the children of node i are 2i and 2i + 1.
    """

    def __init__(
        self, vectors: np.ndarray, trees: int, leaf_size: int, seed: int = 0
    ) -> None:
        self.vectors = vectors
        self._radius = np.hypot.reduce(vectors, axis=1, initial=0).max()
        self._depth = max(len(vectors) // leaf_size, 1).bit_length() - 1
        points = self._on_sphere(vectors)
        rng = np.random.default_rng(seed)
        self._directions = np.stack(
            [self._random_directions(points, rng) for _ in range(trees)]
        )
        built_trees = [
            self._grow(points @ directions.T) for directions in self._directions
        ]
        self._cuts = [thresholds for thresholds, _ in built_trees]
        self.leaves = np.concatenate([leaves for _, leaves in built_trees])
        self._rough = points[:, :-1].astype(np.float32)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees best-first, by the sum of squared margins of the splits crossed."""
        projections = (self._directions[..., :-1] @ _normalize(query)).tolist()
        first_leaf = 1 << self._depth
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            thresholds = self._cuts[tree]
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - thresholds[node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree * first_leaf + node - first_leaf

    def home_leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf in the first tree. The vectors need not be in the index."""
        thresholds = np.array(self._cuts[0])
        nodes = np.ones(len(vectors), np.int64)
        for projections in self._directions[0] @ self._on_sphere(vectors).T:
            nodes = 2 * nodes + (projections > thresholds[nodes])
        return nodes - (1 << self._depth)

    def candidates(self, query: np.ndarray, n_leaves: int, at_least: int) -> np.ndarray:
        """Return the sorted row indices in the nearest ``n_leaves`` leaves, probing more to reach ``at_least`` rows."""
        leaf_iter = self.walk(query)
        is_candidate = np.zeros(len(self.vectors), bool)
        is_candidate[self.leaves[list(islice(leaf_iter, n_leaves))]] = True
        while np.count_nonzero(is_candidate) < min(at_least, len(is_candidate)):
            is_candidate[self.leaves[next(leaf_iter)]] = True
        return np.flatnonzero(is_candidate)

    def contenders(self, query: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
        """Return the ``rows`` that may be in the top ``k``, allowing for float32 rounding error in their scores."""
        scores = self._rough.take(rows, axis=0) @ _normalize(query).astype(np.float32)
        max_error = (len(query) + 2) * np.finfo(np.float32).eps
        cutoff_index = max(len(rows) - k, 0)
        return rows[
            scores >= np.partition(scores, cutoff_index)[cutoff_index] - 2 * max_error
        ]

    def leaves_for_recall(self, queries: np.ndarray, k: int, recall: float) -> int:
        """Return the number of leaves to probe per query to reach an overall ``recall`` of the exact top ``k``."""
        missing = [
            set(np.argsort(self.vectors @ -query, kind="stable")[:k].tolist())
            for query in queries
        ]
        max_missing = (1 - recall) * sum(map(len, missing))
        for n_probed, next_leaves in enumerate(zip(*map(self.walk, queries)), start=1):
            for rows, leaf in zip(missing, next_leaves):
                rows.difference_update(self.leaves[leaf].tolist())
            if sum(map(len, missing)) <= max_missing:
                return n_probed
        return len(self.leaves)

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self._radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def _random_directions(
        self, points: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample one projection direction per level, orthogonalised as far as the dimensionality allows.

        Differences between random points are used so that the directions follow the variance of the data.
        """
        first, second = points[rng.integers(len(points), size=(2, self._depth))]
        basis = np.linalg.qr((first - second + rng.normal(0, 1e-6, first.shape)).T)[0].T
        return np.resize(basis, first.shape)

    def _grow(self, projections: np.ndarray) -> tuple[list[float], np.ndarray]:
        """Build one tree and return each node's split threshold and each leaf's row indices.

        A few rows are duplicated so that every node splits into equal halves.
        """
        rows = np.resize(
            np.arange(len(projections)),
            (1, -(-len(projections) >> self._depth) << self._depth),
        )
        thresholds = [0.0]
        for level_projections in projections.T:
            rows = np.take_along_axis(
                rows, np.argsort(level_projections[rows], axis=1), axis=1
            )
            middle = rows.shape[1] // 2
            thresholds += (
                level_projections[rows[:, middle - 1 : middle + 1]]
                .mean(axis=1)
                .tolist()
            )
            rows = rows.reshape(-1, middle)
        return thresholds, rows


def _normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.hypot.reduce(vector, initial=0)
