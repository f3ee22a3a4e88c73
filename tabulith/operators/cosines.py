"""Cosine similarity kernels that each ``similarity`` task runs on its bounded subset of users.

Vector tables have a ``user`` column and parallel list columns ``items`` and ``weights`` (non-negative).
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabulith.operators.batches import flatten_lists, unchunk
from tabulith.operators.bound_trees import top_k_per_query
from tabulith.operators.boxes import QueryVectors, VectorTree

# Maximum amount by which a raw cosine can fall below its rounded similarity.
ROUNDING_TOLERANCE = 0.005 + 1e-8

_DENSE_ITEM_FRACTION = 0.02
_MAX_DENSE_ITEMS = 64
_MAX_UNSPLIT_USERS = 512
_PRODUCTS_PER_STRETCH = 2**17
_THRESHOLD_BATCH_SIZE = 256
_USERS_PER_CHUNK = 128


class _Entries(NamedTuple):
    """Sparse vector entries in coordinate (COO) format."""

    rows: np.ndarray
    items: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table) -> "_Entries":
        rows = pc.list_parent_indices(unchunk(vectors["items"])).to_numpy()
        return cls(
            rows, flatten_lists(vectors["items"]), flatten_lists(vectors["weights"])
        )

    def take(self, selection: np.ndarray | slice) -> "_Entries":
        return _Entries(*(array[selection] for array in self))

    def split(
        self, users: int, dense_items: np.ndarray
    ) -> tuple[np.ndarray, "_Entries"]:
        """Split into a dense weight matrix for the sorted ``dense_items`` and the remaining sparse entries."""
        is_dense = np.isin(self.items, dense_items)
        dense = np.zeros((users, len(dense_items)))
        dense_entries = self.take(is_dense)
        dense[dense_entries.rows, np.searchsorted(dense_items, dense_entries.items)] = (
            dense_entries.weights
        )
        return dense, self.take(~is_dense)


def _round_to_hundredths(cosines: np.ndarray) -> np.ndarray:
    return np.rint(np.rint(cosines * 1e9) / 1e7).astype(np.int64)


def _find_runs(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each value's run in a sorted array."""
    starts = np.searchsorted(sorted_array, values)
    return starts, np.searchsorted(sorted_array, values, side="right") - starts


def _expand_run_indices(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges that start at ``first`` and have lengths ``counts``."""
    return np.arange(counts.sum()) + np.repeat(
        first - (np.cumsum(counts) - counts), counts
    )


def _products(
    left: _Entries, right: _Entries, users: int, cost_per_user: int
) -> Iterator[tuple]:
    """Join entries on item and multiply their weights, one cache-sized block of left rows at a time.

    Yields the block's slice and, for each product, its left row within the block, its right row and its value.
    """
    right = right.take(np.argsort(right.items, kind="stable"))
    match_starts, match_counts = _find_runs(right.items, left.items)
    block_ids = (
        np.cumsum(np.bincount(left.rows, match_counts, users) + cost_per_user)
        // _PRODUCTS_PER_STRETCH
    )
    for start, stop in itertools.pairwise(
        [0, *(np.flatnonzero(np.diff(block_ids)) + 1), users]
    ):
        entry_slice = slice(*np.searchsorted(left.rows, [start, stop]))
        left_block = left.take(entry_slice)
        counts = match_counts[entry_slice]
        right_idx = _expand_run_indices(match_starts[entry_slice], counts)
        products = np.repeat(left_block.weights, counts) * right.weights[right_idx]
        yield slice(start, stop), np.repeat(
            left_block.rows - start, counts
        ), right.rows[right_idx], products


def _dot_products(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the query-by-candidate dot product matrix in row blocks. Frequent items use dense multiplication."""
    left = _Entries.of(queries)
    right = _Entries.of(candidates)
    items, item_counts = np.unique(right.items, return_counts=True)
    dense_items = items[item_counts > len(candidates) * _DENSE_ITEM_FRACTION][
        :_MAX_DENSE_ITEMS
    ]
    left_dense, left = left.split(len(queries), dense_items)
    right_dense, right = right.split(len(candidates), dense_items)
    for block, rows, columns, products in _products(
        left, right, len(queries), len(candidates) // 4
    ):
        matrix = np.dot(left_dense[block], right_dense.T)
        np.add.at(matrix.reshape(-1), rows * len(candidates) + columns, products)
        yield block, matrix


def find_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` most similar candidates as ``(user, neighbour, similarity)``.

    Self-matches are excluded, and ties are broken by ascending id.
    """
    candidates = candidates.sort_by("user")
    self_columns = (
        pc.index_in(queries["user"], value_set=candidates["user"])
        .fill_null(-1)
        .to_numpy()
    )
    segment_starts = np.arange(0, len(candidates), 1 + len(candidates) // (4 * k))
    results = []
    for block, cosines in _dot_products(queries, candidates):
        self_idx = self_columns[block]
        cosines[self_idx >= 0, self_idx[self_idx >= 0]] = 0
        # The k-th largest of a row's segment maxima is a cheap lower bound for its k-th largest entry.
        bounds = np.sort(np.maximum.reduceat(cosines, segment_starts, axis=1))[
            :, -k:
        ].min(axis=1, keepdims=True)
        rows, columns = np.divmod(
            np.flatnonzero(
                cosines
                > _round_to_hundredths(bounds).clip(1) / 100 - ROUNDING_TOLERANCE
            ),
            len(candidates),
        )
        scores = _round_to_hundredths(cosines[rows, columns])
        order = np.lexsort((-scores, rows))
        top_k = order[
            (np.arange(len(rows)) - np.searchsorted(rows, rows) < k)
            & (scores[order] > 0)
        ]
        results.append((rows[top_k] + block.start, columns[top_k], scores[top_k] / 100))
    rows, columns, scores = map(np.concatenate, zip(*results))
    users = queries["user"].take(rows)
    neighbours = candidates["user"].take(columns)
    return pa.table({"user": users, "neighbour": neighbours, "similarity": scores})


def tighten_thresholds(users: pa.Table, k: int) -> pa.Table:
    """Raise each user's threshold (``floor``) based on their k-th highest similarity within a batch of adjacent rows."""
    thresholds = users["floor"].to_numpy().copy()
    for start in range(0, len(users), _THRESHOLD_BATCH_SIZE):
        batch = users.slice(
            max(0, min(start, len(users) - _THRESHOLD_BATCH_SIZE)),
            _THRESHOLD_BATCH_SIZE,
        )
        stats = (
            find_top_k(batch, batch, k)
            .group_by("user")
            .aggregate([("similarity", "min"), ("similarity", "count")])
        )
        stats = stats.filter(pc.equal(stats["similarity_count"], k))
        rows = pc.index_in(stats["user"], value_set=users["user"]).to_numpy()
        thresholds[rows] = np.maximum(
            thresholds[rows], stats["similarity_min"].to_numpy() - ROUNDING_TOLERANCE
        )
    return users.set_column(
        users.schema.get_field_index("floor"), "floor", pa.array(thresholds)
    )


def find_top_k_above_thresholds(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[pa.Table, VectorTree]:
    """Like ``find_top_k``, but include self-matches and keep only candidates that meet the query's ``floor``.

    ``candidates`` should be ordered so that similar vectors are adjacent. The tree built over them is
    also returned so that callers can read its counters.
    """
    tree = VectorTree(candidates)
    ids = candidates["user"].to_numpy()
    matches = (
        (rows, ids[indices], _round_to_hundredths(cosines))
        for rows, indices, cosines in tree.above_floors(QueryVectors(queries))
    )
    rows, neighbours, scores, _ = top_k_per_query(matches, k)
    top_k = pa.table(
        {
            "user": queries["user"].take(rows),
            "neighbour": neighbours,
            "similarity": scores / 100,
        }
    )
    return top_k.filter(scores > 0), tree


def iter_similar_pairs(lower: pa.Table, higher: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield the similar pairs whose smaller id is in ``lower``: ``(user_a, user_b, shared_items, similarity)``.

    Pairs are yielded in bounded batches, one chunk of ``higher`` at a time. If similar users are adjacent in
    both tables, the same short sequence of ``user_b`` values repeats across users, which compresses well on disk.
    """
    users = lower["user"].to_numpy()
    entries = _Entries.of(lower)
    item_order = np.argsort(entries.items)
    sorted_items = entries.items[item_order]
    for start in range(0, len(higher), _USERS_PER_CHUNK):
        chunk = higher.slice(start, _USERS_PER_CHUNK)
        chunk_users = chunk["user"].to_numpy()
        right = _Entries.of(chunk)
        left = entries.take(
            np.sort(
                item_order[
                    _expand_run_indices(
                        *_find_runs(sorted_items, np.unique(right.items))
                    )
                ]
            )
        )
        matched_rows, left_rows = np.unique(left.rows, return_inverse=True)
        blocks = _products(
            left._replace(rows=left_rows), right, len(matched_rows), len(chunk) // 4
        )
        for block, rows, columns, products in blocks:
            pair_keys = rows * len(chunk) + columns
            shared_counts = np.bincount(pair_keys)
            matched_keys = np.flatnonzero(shared_counts > 0)
            rows, columns = np.divmod(matched_keys, len(chunk))
            user_a = users[matched_rows[block]][rows]
            user_b = chunk_users[columns]
            scores = _round_to_hundredths(
                np.bincount(pair_keys, products)[matched_keys]
            )
            pairs = {
                "user_a": user_a,
                "user_b": user_b,
                "shared_items": shared_counts[matched_keys],
                "similarity": scores / 100,
            }
            yield pa.record_batch(pairs).filter((scores > 0) & (user_a < user_b))


def pairs_within(users: pa.Table) -> Iterator[pa.RecordBatch]:
    """Run ``iter_similar_pairs`` as a self-join, splitting recursively by id so that few pairs are computed twice."""
    if len(users) <= _MAX_UNSPLIT_USERS:
        yield from iter_similar_pairs(users, users)
        return
    ids = users["user"].to_numpy()
    is_lower = ids < np.sort(ids)[len(ids) // 2]
    halves = users.filter(is_lower), users.filter(~is_lower)
    yield from itertools.chain(iter_similar_pairs(*halves), *map(pairs_within, halves))


def find_candidate_neighbours(
    queries: pa.Table, postings: pa.Table, k: int
) -> pa.Table:
    """Return users who share an item with a query and may be among its ``k`` nearest: ``(user, neighbour, cosine)``.

    ``postings`` is an inverted index: each ``item`` has parallel lists of ``users``, ``weights`` and ``slacks``.
    The cosine covers indexed items only; other items can add at most the product of the two users' slacks.
    """
    ids, first_idx, user_idx = np.unique(
        flatten_lists(postings["users"]), return_index=True, return_inverse=True
    )
    items = np.repeat(
        postings["item"].to_numpy(), pc.list_value_length(postings["users"]).to_numpy()
    )
    posting_entries = _Entries(user_idx, items, flatten_lists(postings["weights"]))
    users = queries["user"].to_numpy()
    query_slacks = queries["slack"].to_numpy()
    candidate_slacks = flatten_lists(postings["slacks"])[first_idx]
    results = []
    for block, rows, columns, products in _products(
        _Entries.of(queries), posting_entries, len(queries), 100
    ):
        pair_keys, pair_idx = np.unique(rows * len(ids) + columns, return_inverse=True)
        rows, columns = np.divmod(pair_keys, len(ids))
        cosines = np.bincount(pair_idx, products)
        is_other_user = users[block][rows] != ids[columns]
        # A histogram of each row's rounded similarities gives its k-th highest without sorting.
        histogram = np.bincount(
            rows * 101 + _round_to_hundredths(cosines),
            is_other_user,
            len(users[block]) * 101,
        ).reshape(-1, 101)
        kth_best = (np.cumsum(histogram[:, ::-1], axis=1) >= k).sum(axis=1) - 1
        upper_bounds = _round_to_hundredths(
            cosines + query_slacks[block][rows] * candidate_slacks[columns] + 1e-9
        )
        is_candidate = is_other_user & (upper_bounds >= kth_best[rows])
        results.append(
            (
                users[block][rows[is_candidate]],
                ids[columns[is_candidate]],
                cosines[is_candidate],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["user", "neighbour", "cosine"]
    )
