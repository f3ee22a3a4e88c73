"""A bounding-box tree over sparse non-negative vectors, used to prune cosine similarity search.

A *box* covers vectors whose weight for each listed item lies between a lower and an upper bound, whose
other weights are at most ``rest``, and whose L2 norm is at most ``longest``. A single vector is a degenerate box.
Vector tables have parallel, non-empty list columns ``items`` and ``weights``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabulith.operators.batches import flatten_lists, unchunk
from tabulith.operators.bound_trees import Pairs, descend, level_widths

BOX_SCHEMA = "items array<bigint>, lows array<double>, highs array<double>, rest double, longest double"
USERS_PER_LEAF = 16

_ITEM_BITS = 40
_MAX_BOX_ITEMS = 64
_LEADING_ITEMS = 16
_ENTRY_BATCH_SIZE = 2**16
# Rounding error in a sum of squares can reach this magnitude after taking the square root.
_BOUND_TOLERANCE = 1e-6


class QueryVectors:
    """Query vectors with items sorted by descending weight, and their minimum cosine thresholds (``floors``)."""

    def __init__(self, vectors: pa.Table | pa.RecordBatch) -> None:
        row_indices = _parent_row_indices(vectors)
        weights = flatten_lists(vectors["weights"])
        order = np.lexsort((-weights, row_indices))
        self.items = flatten_lists(vectors["items"])[order]
        self.weights = weights[order]
        self.floors = vectors["floor"].to_numpy()
        self.sizes = np.bincount(row_indices)
        self._starts = np.cumsum(self.sizes) - self.sizes
        in_tail = (
            np.arange(len(row_indices)) - self._starts[row_indices] >= _LEADING_ITEMS
        )
        self.tails = np.sqrt(np.bincount(row_indices, self.weights**2 * in_tail))

    def entries(
        self, rows: np.ndarray, limit: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's index into ``rows`` and into the flat arrays, for up to ``limit`` entries per row."""
        sizes = self.sizes[rows].clip(0, limit)
        row_idx = np.repeat(np.arange(len(rows)), sizes)
        return (
            row_idx,
            np.arange(len(row_idx))
            + (self._starts[rows] - np.cumsum(sizes) + sizes)[row_idx],
        )


class Boxes(NamedTuple):
    """Sparse bounding boxes.

    ``keys`` holds sorted, packed (box, item) keys, with the weight bounds in ``lows`` and ``highs``.
    ``rest`` and ``longest`` have one value per box.
    """

    keys: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    rest: np.ndarray
    longest: np.ndarray

    @classmethod
    def of_vectors(cls, vectors: pa.Table) -> "Boxes":
        keys, order = _sorted_keys(vectors)
        weights = flatten_lists(vectors["weights"])[order]
        return cls(
            keys,
            weights,
            weights,
            np.zeros(len(vectors)),
            np.sqrt(np.bincount(keys >> _ITEM_BITS, weights**2)),
        )

    @classmethod
    def of_table(cls, table: pa.Table) -> "Boxes":
        keys, order = _sorted_keys(table)
        lows, highs = (flatten_lists(table[name])[order] for name in ("lows", "highs"))
        return cls(
            keys, lows, highs, table["rest"].to_numpy(), table["longest"].to_numpy()
        )

    def summary(self) -> pa.Table:
        """Merge all boxes into one row of bounded size, listing only the items with the largest upper bounds."""
        root = self.merged(len(self.rest))
        listed, unlisted = np.split(np.argsort(-root.highs), [_MAX_BOX_ITEMS])
        list_columns = {
            "items": [root.keys[listed]],
            "lows": [root.lows[listed]],
            "highs": [root.highs[listed]],
        }
        return pa.table(
            list_columns
            | {
                "rest": [root.highs[unlisted].max(initial=root.rest[0])],
                "longest": root.longest,
            }
        )

    def merged(self, width: int) -> "Boxes":
        """Merge each group of ``width`` consecutive boxes into one bounding box."""
        starts = np.arange(0, len(self.rest), width)
        rest, max_norms = (
            np.maximum.reduceat(values, starts) for values in (self.rest, self.longest)
        )
        keys, inverse, box_counts = np.unique(
            self.keys_in_runs(width), return_inverse=True, return_counts=True
        )
        in_all_boxes = (
            box_counts == np.diff(starts, append=len(self.rest))[keys >> _ITEM_BITS]
        )
        lows = np.where(in_all_boxes, np.inf, 0)
        highs = rest[keys >> _ITEM_BITS]
        np.minimum.at(lows, inverse, self.lows)
        np.maximum.at(highs, inverse, self.highs)
        return Boxes(keys, lows, highs, rest, max_norms)

    def keys_in_runs(self, width: int) -> np.ndarray:
        """Return the key that each entry maps to in ``merged(width)``."""
        return (
            (self.keys >> _ITEM_BITS) // width << _ITEM_BITS
        ) + self.keys % 2**_ITEM_BITS

    def find(
        self, nodes: np.ndarray, items: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up (box, item) pairs, returning their indices in ``keys`` and a mask of the pairs that were found."""
        keys = (nodes << _ITEM_BITS) + items
        key_idx = self.keys.searchsorted(keys).clip(max=len(self.keys) - 1)
        return key_idx, self.keys[key_idx] == keys

    def bounds(
        self, queries: QueryVectors, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """For each (query, box) pair, return an upper bound on the query's dot product with any vector in the box.

        Uses the tighter of two bounds. The first sets every weight to its maximum. The second uses the norm
        left for the query's items after accounting for the lower bounds of all other items, minus a penalty
        for the distance from the query's direction to the box.
        Only a query's leading items are looked up; the remaining items are bounded by their full norm.
        """
        pair_idx, entry_idx = queries.entries(rows, _LEADING_ITEMS)
        weights, (key_idx, is_listed) = queries.weights[entry_idx], self.find(
            nodes[pair_idx], queries.items[entry_idx]
        )
        lows = self.lows[key_idx] * is_listed
        highs = np.where(is_listed, self.highs[key_idx], self.rest[nodes[pair_idx]])

        def sum_by_pair(values: np.ndarray) -> np.ndarray:
            return np.bincount(pair_idx, values, len(rows))

        other_sq_norm = np.bincount(self.keys >> _ITEM_BITS, self.lows**2)[
            nodes
        ] - sum_by_pair(lows**2)
        box_norm, query_norm = np.sqrt(
            np.clip(
                [self.longest[nodes] ** 2 - other_sq_norm, sum_by_pair(weights**2)],
                _BOUND_TOLERANCE**2,
                None,
            )
        )
        scaled = weights * (box_norm / query_norm)[pair_idx]
        norm_bound = query_norm * (
            box_norm
            - sum_by_pair((scaled - scaled.clip(lows, highs)) ** 2) / (2 * box_norm)
        )
        return (
            np.minimum(sum_by_pair(weights * highs), norm_bound)
            + queries.tails[rows] * self.longest[nodes]
            + _BOUND_TOLERANCE
        )


class BoxTree:
    """A hierarchy of bounding boxes over consecutive leaves. ``tested`` counts the bounds computed."""

    def __init__(self, leaves: Boxes) -> None:
        self._count, self.tested = len(leaves.rest), 0
        self._levels = [leaves.merged(width) for width in level_widths(self._count)]

    def within_reach(self, queries: QueryVectors) -> Iterator[Pairs]:
        """Yield the (query, leaf) pairs whose upper bound meets the query's threshold."""

        def meets_threshold(
            level: int, rows: np.ndarray, nodes: np.ndarray
        ) -> np.ndarray:
            self.tested += len(rows)
            return (
                self._levels[level].bounds(queries, rows, nodes) >= queries.floors[rows]
            )

        for rows, leaves in descend(
            self._count, np.arange(len(queries.floors)), meets_threshold
        ):
            is_candidate = meets_threshold(-1, rows, leaves)
            yield rows[is_candidate], leaves[is_candidate]


class VectorTree(BoxTree):
    """A box tree that stores the vectors in its leaves. ``compared`` counts the dot products computed."""

    def __init__(self, vectors: pa.Table) -> None:
        vector_boxes = Boxes.of_vectors(vectors)
        self._leaves = vector_boxes.merged(USERS_PER_LEAF)
        self.compared = 0
        self._weights = np.zeros((len(self._leaves.keys), USERS_PER_LEAF))
        key_idx = self._leaves.keys.searchsorted(
            vector_boxes.keys_in_runs(USERS_PER_LEAF)
        )
        self._weights[key_idx, (vector_boxes.keys >> _ITEM_BITS) % USERS_PER_LEAF] = (
            vector_boxes.highs
        )
        super().__init__(self._leaves)

    def above_floors(
        self, queries: QueryVectors
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, vector indices and dot products for all pairs that meet the query's threshold.

        Thresholds must be positive.
        """
        for candidates in self.within_reach(queries):
            split_points = 1 + np.flatnonzero(
                np.diff(np.cumsum(queries.sizes[candidates[0]]) // _ENTRY_BATCH_SIZE)
            )
            for rows, leaves in zip(
                *[np.split(indices, split_points) for indices in candidates]
            ):
                pair_idx, entry_idx = queries.entries(rows)
                key_idx, is_listed = self._leaves.find(
                    leaves[pair_idx], queries.items[entry_idx]
                )
                overlapping, starts = np.unique(pair_idx[is_listed], return_index=True)
                terms = (
                    self._weights[key_idx[is_listed]]
                    * queries.weights[entry_idx[is_listed], None]
                )
                products = np.add.reduceat(terms, starts)
                self.compared += products.size
                hits, offsets = np.nonzero(
                    products >= queries.floors[rows[overlapping], None]
                )
                yield rows[overlapping[hits]], leaves[
                    overlapping[hits]
                ] * USERS_PER_LEAF + offsets, products[hits, offsets]


def _parent_row_indices(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_parent_indices(unchunk(table["items"])).to_numpy()


def _sorted_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = (_parent_row_indices(table) << _ITEM_BITS) + flatten_lists(table["items"])
    order = np.argsort(keys)
    return keys[order], order
