"""A ball tree (Ram and Gray, 2012) for exact inner-product search over one shard's sparse integer vectors."""

import heapq
import itertools
import math
from typing import NamedTuple

import numpy as np

from tabulith.llm.arrays import sizes_to_offsets

LEAF_ROWS = 16

_KMEANS_ITERATIONS = 2
_EPSILON = np.finfo(np.float64).eps


class Vectors(NamedTuple):
    """Sparse vectors in a CSR-like layout: row ``rows[i]`` has ``sizes[i] > 0`` entries in ``terms`` and ``values``."""

    rows: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def where(self, row_mask: np.ndarray) -> "Vectors":
        entry_mask = np.repeat(row_mask, self.sizes)
        return Vectors(
            self.rows[row_mask],
            self.sizes[row_mask],
            self.terms[entry_mask],
            self.values[entry_mask],
        )

    def dot(self, entry_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each vector's values, given one weight per stored entry."""
        return np.add.reduceat(
            self.values * entry_weights, sizes_to_offsets(self.sizes)[:-1]
        )


class Ball:
    """A ball tree node over non-negative vectors, with their centroid, overall radius and per-term radii.

    For a query ``q`` with non-negative weights, every score is bounded above by both
    ``q . centroid + |q| * radius`` and ``q . centroid + q . radii``. The centroid is rounded to integers
    before distances are computed, and square roots are rounded up, so rounding can only loosen a bound.
    """

    def __init__(self, vectors: Vectors, leaf_rows: int = LEAF_ROWS) -> None:
        n_rows = len(vectors.rows)
        has_term = np.bincount(vectors.terms) > 0
        self._terms = np.flatnonzero(has_term).astype(np.int32)
        columns = (np.cumsum(has_term) - 1)[vectors.terms]

        centroid = np.rint(np.bincount(columns, vectors.values) / n_rows)
        max_values = np.zeros(len(centroid), vectors.values.dtype)
        np.maximum.at(max_values, columns, vectors.values)
        self._profile = np.column_stack([centroid, max_values - centroid]).astype(
            np.int32
        )
        sq_norms = vectors.dot(vectors.values.astype(np.float64))
        centroid_sq_norm = np.square(centroid).sum()
        sq_distances = sq_norms - 2 * vectors.dot(centroid[columns]) + centroid_sq_norm
        self._radius = _sqrt_upper_bound(
            sq_distances.max(), 2 * (sq_norms.max() + centroid_sq_norm), len(centroid)
        )

        self._halves, self._rows = [], vectors.rows
        if n_rows > leaf_rows:
            left_mask = _split_two_means(vectors, columns, np.sqrt(sq_norms).clip(1))
            self._halves = [
                Ball(vectors.where(mask), leaf_rows) for mask in (left_mask, ~left_mask)
            ]
        else:
            self._matrix = np.zeros((len(centroid), n_rows), np.int32)
            self._matrix[columns, np.repeat(np.arange(n_rows), vectors.sizes)] = (
                vectors.values
            )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[list[tuple[int, int]], int]:
        """Return the top ``k`` ``(row, score)`` pairs with a positive score, and the number of vectors scored.

        Ties go to the lower row. The search is best-first: it expands the node with the highest upper
        bound until no remaining node can reach the k-th score.
        """
        top_k = []
        min_score = 1
        n_scored = 0
        tiebreaker = itertools.count()
        frontier, nodes = [], [self]
        while True:
            for node in nodes:
                upper_bound, columns, matched_weights = node.bound(terms, weights)
                heapq.heappush(
                    frontier,
                    (-upper_bound, next(tiebreaker), node, columns, matched_weights),
                )
            if not frontier or -frontier[0][0] < min_score:
                return [
                    (-neg_row, score) for score, neg_row in sorted(top_k, reverse=True)
                ], n_scored
            _, _, node, columns, matched_weights = heapq.heappop(frontier)
            if not (nodes := node._halves):
                n_scored += len(node._rows)
                for score, row in zip(
                    (matched_weights @ node._matrix[columns]).tolist(),
                    node._rows.tolist(),
                ):
                    if score >= min_score:
                        (heapq.heappush if len(top_k) < k else heapq.heappushpop)(
                            top_k, (score, -row)
                        )
                        min_score = top_k[0][0] if len(top_k) == k else min_score

    def bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Return an upper bound on this node's scores, and the columns and weights of the query terms it contains."""
        columns = self._terms.searchsorted(terms)
        is_present = self._terms.take(columns, mode="clip") == terms
        columns = columns[is_present]
        weights = weights[is_present]
        centroid_score, radii_bound = (weights @ self._profile[columns]).tolist()
        sq_norm = weights @ weights.astype(np.float64)
        return (
            centroid_score
            + min(
                _sqrt_upper_bound(sq_norm, sq_norm, len(weights)) * self._radius,
                radii_bound,
            ),
            columns,
            weights,
        )


def _sqrt_upper_bound(value: float, magnitude: float, n_terms: int) -> int:
    """Return an integer upper bound on the square root of ``value``.

    Allows for the floating-point error of summing ``n_terms`` terms with the given total magnitude.
    """
    return (
        math.isqrt(math.ceil(max(value, 0) + (n_terms + 4) * _EPSILON * magnitude)) + 1
    )


def _split_two_means(
    vectors: Vectors, columns: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Return a mask that splits the vectors by direction, using a few iterations of 2-means.

    Each side gets at least an eighth of the vectors.
    """
    n_rows = len(vectors.rows)
    left_mask = np.arange(n_rows) == norms.argmax()
    for _ in range(_KMEANS_ITERATIONS):
        row_weights = (
            np.where(left_mask, 1 / left_mask.sum(), -1 / (n_rows - left_mask.sum()))
            / norms
        )
        axis = np.bincount(
            columns, vectors.values * np.repeat(row_weights, vectors.sizes)
        )
        projections = vectors.dot(axis[columns]) / norms
        min_size = max(n_rows // 8, 1)
        left_mask = np.zeros(n_rows, bool)
        left_mask[
            np.argsort(-projections)[
                : np.clip(
                    (projections > projections.mean()).sum(),
                    min_size,
                    n_rows - min_size,
                )
            ]
        ] = True
    return left_mask
