"""Exact top-k reranking of candidate blocks within a task.

A single matrix multiplication gives a lower bound for every distance in a block. It loses precision when
vectors have large norms and are close together, so it is only used for pruning, with a margin for rounding
error. Exact distances for the few remaining pairs are computed from element-wise differences.
"""

import numpy as np

from tabulith.llm.arrays import run_offsets

_BLOCK_SIDE = 256
_COMPONENT_BATCH_SIZE = 2**18
# Squared norms outside this range may have overflowed or underflowed, so they are not used for pruning.
_SAFE_SQUARED_NORM_RANGE = (1e-280, 1e300)

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class TopKNeighbours:
    """Track the ``k`` nearest candidate ids for each query, excluding the query's own id.

    Ties are broken by the smaller id, and duplicate ids keep their minimum distance. The result does not
    depend on the order in which candidates are added or on how often they are added.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        rows: np.ndarray,
        k: int,
    ) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._ids = ids
        self._rows = rows
        self._k = k
        self._query_squares = _squared_norm_lower_bounds(queries)
        self._row_squares = _squared_norm_lower_bounds(rows)
        self._reach = np.full(len(queries), np.inf)
        self._pairs: list[Pairs] = [
            (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        ]
        self._unsorted = 0
        self.measured = 0

    def offer(self, query_indices: np.ndarray, rows: np.ndarray) -> None:
        """Add ``rows`` as candidates for each query in ``query_indices``. Both are arrays of positional indices."""
        for query_start in range(0, len(query_indices), _BLOCK_SIDE):
            for row_start in range(0, len(rows), _BLOCK_SIDE):
                self._offer_block(
                    query_indices[query_start : query_start + _BLOCK_SIDE],
                    rows[row_start : row_start + _BLOCK_SIDE],
                )

    def listed(self) -> Pairs:
        """Return the query ids, neighbour ids and Euclidean distances of all top-k results."""
        query_indices, ids, distances = self._trim()
        return self._query_ids[query_indices], ids, distances

    def _offer_block(self, query_indices: np.ndarray, rows: np.ndarray) -> None:
        with np.errstate(over="ignore", invalid="ignore"):
            lower_bounds = (
                self._queries[query_indices] @ (-2 * self._rows[rows].T)
                + self._row_squares[rows]
            )
        lower_bounds += self._query_squares[query_indices, None]
        query_positions, row_positions = np.nonzero(
            ~(lower_bounds > self._reach[query_indices, None])
        )
        query_indices = query_indices[query_positions]
        rows = rows[row_positions]
        not_self = self._query_ids[query_indices] != self._ids[rows]
        query_indices = query_indices[not_self]
        rows = rows[not_self]

        batch_size = max(_COMPONENT_BATCH_SIZE // self._rows.shape[1], 1)
        for start in range(0, len(rows), batch_size):
            query_batch = query_indices[start : start + batch_size]
            row_batch = rows[start : start + batch_size]
            distances = np.sqrt(
                np.square(self._rows[row_batch] - self._queries[query_batch]).sum(
                    axis=1
                )
            )
            self._pairs.append((query_batch, self._ids[row_batch], distances))
        self.measured += len(rows)
        self._unsorted += len(rows)
        if self._unsorted >= self._k * len(self._queries):
            self._trim()

    def _trim(self) -> Pairs:
        """Keep the top ``k`` per query and set the pruning threshold ``_reach`` to the squared k-th distance, if any."""
        query_indices, ids, distances = map(np.concatenate, zip(*self._pairs))
        if len(query_indices):
            order = np.lexsort((distances, ids, query_indices))
            order = order[run_offsets(query_indices[order], ids[order])[:-1]]
            order = order[np.lexsort((distances[order], query_indices[order]))]
            ranks = np.arange(len(order)) - np.searchsorted(
                query_indices[order], query_indices[order]
            )
            kth = order[ranks == self._k - 1]
            order = order[ranks < self._k]
            self._reach[query_indices[kth]] = np.square(distances[kth])
            self._pairs, self._unsorted = [
                (query_indices[order], ids[order], distances[order])
            ], 0
        return self._pairs[0]


def _squared_norm_lower_bounds(vectors: np.ndarray) -> np.ndarray:
    """Return squared norms, reduced by a margin that exceeds the rounding error of any bound or distance."""
    squared_norms, (low, high) = (
        np.einsum("ij,ij->i", vectors, vectors),
        _SAFE_SQUARED_NORM_RANGE,
    )
    margin = 8 * (vectors.shape[1] + 4) * np.finfo(np.float64).eps
    return np.where(
        (low < squared_norms) & (squared_norms < high),
        squared_norms * (1 - margin),
        np.nan,
    )
