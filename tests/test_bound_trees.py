"""Tests that a group's upper bound is never below the query's dot product with any of its members."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulith.operators.bound_trees import top_k_per_query, descend
from tabulith.operators.boxes import Boxes, QueryVectors, VectorTree
from tabulith.operators.cones import Cones

SEEDS = st.integers(0, 2**32)


def random_sparse_rows(
    rng: np.random.Generator, num_rows: int, num_items: int
) -> np.ndarray:
    """Generate sparse vectors with L2 norm at most 1, many of them similar to each other."""
    matrix = rng.integers(1, 4, (num_rows, num_items)) * (
        rng.random((num_rows, num_items)) < rng.random(num_items) ** 0.3
    )
    matrix[:, 0] |= 1
    return (
        matrix
        / np.linalg.norm(matrix, axis=1, keepdims=True)
        * rng.choice([0.3, 1, 1], (num_rows, 1))
    )


def to_vector_table(matrix: np.ndarray, threshold: float = 0.0) -> pa.Table:
    columns = {
        "items": [np.flatnonzero(row) for row in matrix],
        "weights": [row[row > 0] for row in matrix],
    }
    return pa.table(columns | {"floor": np.full(len(matrix), threshold)})


def assert_upper_bounds_hold(
    groups, queries, dot_products: np.ndarray, group_size: int
) -> None:
    query_idx, member_idx = np.indices(dot_products.shape).reshape(2, -1)
    assert (
        groups.bounds(queries, query_idx, member_idx // group_size)
        >= dot_products.ravel()
    ).all()


@settings(deadline=None, max_examples=40)
@given(SEEDS, st.sampled_from([1, 3, 30, 150]))
def test_boxes_and_their_summaries_bound_every_member(seed, num_items):
    rng = np.random.default_rng(seed)
    query_matrix = random_sparse_rows(rng, 20, num_items)
    members = random_sparse_rows(rng, 37, num_items)
    queries = QueryVectors(to_vector_table(query_matrix, 0.61))
    dot_products = query_matrix @ members.T
    for group_size in (1, 2, 16, 64):
        assert_upper_bounds_hold(
            Boxes.of_vectors(to_vector_table(members)).merged(group_size),
            queries,
            dot_products,
            group_size,
        )
    summaries = [
        Boxes.of_vectors(to_vector_table(members[start : start + 2])).summary()
        for start in range(0, 37, 2)
    ]
    assert_upper_bounds_hold(
        Boxes.of_table(pa.concat_tables(summaries)).merged(2), queries, dot_products, 4
    )

    batches = VectorTree(to_vector_table(members)).above_floors(queries)
    assert sorted(pair for batch in batches for pair in zip(*batch[:2])) == list(
        zip(*np.nonzero(dot_products >= 0.61))
    )


@settings(deadline=None, max_examples=40)
@given(SEEDS, st.sampled_from([0, -2]))
def test_cones_and_nested_cones_bound_every_member(seed, min_value):
    rng = np.random.default_rng(seed)
    query_matrix, members = (
        rng.integers(min_value, 3, (num_rows, 3)) / 7 for num_rows in (20, 37)
    )
    queries = Cones.of_vectors(query_matrix, np.arange(20))
    leaves = Cones.of_vectors(members, np.arange(37))
    for cones, group_size in (
        (leaves.merged(1), 1),
        (leaves.merged(2), 2),
        (leaves.merged(2).merged(3), 6),
    ):
        assert_upper_bounds_hold(cones, queries, query_matrix @ members.T, group_size)


def test_traversal_without_pruning_yields_every_pair_once_in_small_batches():
    batches = list(
        descend(
            777, np.arange(300), lambda level, rows, nodes: np.ones(len(rows), bool)
        )
    )
    assert len(batches) > 4 and sorted(
        np.concatenate([777 * rows + member_idx for rows, member_idx in batches])
    ) == [*range(233_100)]
    rows, members, _, ranks = top_k_per_query(
        ((rows, member_idx, member_idx // 100) for rows, member_idx in batches), 2
    )
    assert list(zip(rows, members, ranks)) == [
        (row, 699 + rank, rank) for row in range(300) for rank in (1, 2)
    ]
