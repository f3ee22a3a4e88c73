"""A forest of random-projection trees (Dasgupta and Freund, 2008), fitted on a bounded sample of vectors.

The trees are complete binary trees with heap indexing: node ``i`` has children ``2i`` and ``2i + 1``.
The forest stores only the splitting hyperplanes, so its size is independent of the number of indexed rows.
"""

import heapq
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Per-node hyperplanes (unit ``normals`` and ``offsets``) and per-leaf sample counts (``sizes``) of each tree."""

    normals: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, leaf_rows: int, seed: int) -> "Forest":
        """Build trees with about ``leaf_rows`` rows per leaf.

        Each node splits its rows at the median projection onto the line through two random rows.
        """
        rng = np.random.default_rng(seed)
        num_leaves = 2 ** max((len(sample) // leaf_rows).bit_length() - 1, 0)
        forest = cls(
            np.zeros((trees, num_leaves, sample.shape[1])),
            np.zeros((trees, num_leaves)),
            np.zeros((trees, num_leaves), np.int64),
        )
        for tree in range(trees):
            rows_by_node = {1: sample}
            for node in range(1, num_leaves):
                rows = rows_by_node.pop(node)
                if len(rows):
                    directions = rows - rows[rng.integers(len(rows))]
                    direction = directions[
                        (rng.random(len(rows)) * directions.any(axis=1)).argmax()
                    ]
                    forest.normals[tree, node] = direction / (
                        np.linalg.norm(direction) or 1
                    )
                    forest.offsets[tree, node] = np.median(
                        rows @ forest.normals[tree, node]
                    )
                is_right = (
                    rows @ forest.normals[tree, node] > forest.offsets[tree, node]
                )
                rows_by_node |= {
                    2 * node: rows[~is_right],
                    2 * node + 1: rows[is_right],
                }
            forest.sizes[tree] = [len(rows) for rows in rows_by_node.values()]
        return forest

    @property
    def width(self) -> int:
        """The number of leaves per tree. Leaf ``j`` of tree ``t`` has the global id ``t * width + j``."""
        return self.offsets.shape[1]

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        leaves = []
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            nodes = np.ones(len(vectors), np.int32)
            for _ in range(self.width.bit_length() - 1):
                nodes = 2 * nodes + (
                    np.einsum("ij,ij->i", vectors, normals[nodes]) > offsets[nodes]
                )
            leaves.append(nodes + (tree - 1) * self.width)
        return np.column_stack(leaves)

    def leaves_by_promise(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees in best-first order, starting with the most likely to contain a neighbour.

        All trees share one priority queue. A branch's cost is the sum of squared distances from the query to
        the hyperplanes crossed to reach it, so trees that split close to the query are searched more widely.
        """
        heap = [(0.0, tree, 1) for tree in range(len(self.offsets))]
        num_leaves = self.width
        while heap:
            cost, tree, node = heapq.heappop(heap)
            while node < num_leaves:
                margin = float(
                    self.normals[tree, node] @ query - self.offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(heap, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * num_leaves + node

    def visits(self, query: np.ndarray, budget: int, min_rows: int) -> np.ndarray:
        """Return a boolean mask of the leaves to search.

        Selects the first ``budget`` leaves, then continues until one tree's selected leaves contain at
        least ``min_rows`` sampled rows.
        """
        leaf_mask = np.zeros(self.sizes.size, bool)
        rows_per_tree = [0] * len(self.sizes)
        for num_visited, leaf in enumerate(self.leaves_by_promise(query), start=1):
            leaf_mask[leaf] = True
            rows_per_tree[leaf // self.width] += self.sizes.item(leaf)
            if num_visited >= budget and max(rows_per_tree) >= min_rows:
                break
        return leaf_mask

    def budget_for(
        self, recall: float, sample: np.ndarray, probe_queries: np.ndarray, k: int
    ) -> int:
        """Estimate how many leaves ``probe_queries`` must visit to reach the target ``recall`` at ``k`` on the sample.

        Vectors identical to the query are always found, so they are excluded. Neighbours only get closer
        as rows are added, so the estimate is conservative for datasets larger than the sample.
        """
        sample_leaves = self.homes(sample)
        required_visits = []
        for query in probe_queries:
            distances = np.square(sample - query).sum(axis=1)
            candidates = np.flatnonzero(distances)
            remaining = [
                set(leaves)
                for leaves in sample_leaves[
                    candidates[np.argsort(distances[candidates])[:k]]
                ].tolist()
            ]
            target_leaves = set(itertools.chain(*remaining))
            for num_visited, leaf in enumerate(self.leaves_by_promise(query), start=1):
                if leaf in target_leaves:
                    required_visits += [
                        num_visited for leaves in remaining if leaf in leaves
                    ]
                    remaining = [leaves for leaves in remaining if leaf not in leaves]
                if not remaining:
                    break
        return max(
            int(np.quantile(required_visits or [0], recall, method="higher")),
            len(self.sizes),
        )
