"""Tests for approximate nearest neighbour search with a projection forest, checked against brute-force search."""

import math

import numpy as np
import pytest

from tabulith.llm import queries
from tabulith.llm.projection_forest import Forest
from tabulith.llm.vector_search import ForestSettings, find_nearest_vectors
from tests.comparing import assert_rows_equal, records
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force(
    vectors: dict[int, list], query_ids: list[int], k: int = 10
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - matrix[ids == query_id], axis=1)
        nearest = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[i], distances[i])
            for rank, i in enumerate(nearest, start=1)
        ]
    return rows


def compute_recall(
    results: list, vectors: dict[int, list], query_ids: list[int]
) -> float:
    """Return recall against the exact neighbours, after asserting that the returned ranks and distances are correct."""
    for query_id in query_ids:
        neighbours = sorted(row for row in results if row.query_id == query_id)
        assert_rows_equal(
            neighbours,
            brute_force(
                {
                    vec_id: vectors[vec_id]
                    for vec_id in [query_id, *[row.vec_id for row in neighbours]]
                },
                [query_id],
            ),
        )
    exact_pairs = {
        (query_id, vec_id) for query_id, _, vec_id, _ in brute_force(vectors, query_ids)
    }
    assert len(results) == len(exact_pairs)
    return len(exact_pairs & {(row.query_id, row.vec_id) for row in results}) / len(
        exact_pairs
    )


@pytest.fixture(scope="module")
def clustered() -> dict[int, list]:
    """Return vectors clustered around 200 centroids. Every third vector is a duplicate of the first."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(200, 24))[rng.integers(0, 200, 9000)] + 0.2 * rng.normal(
        size=(9000, 24)
    )
    matrix[::3] = matrix[0]
    return dict(enumerate(matrix.tolist()))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_query_recall_is_at_least_90_percent(spark, sample_root, scale):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in records(sample_root / scale, "embeddings")
    }
    results = queries.embedding_neighbours(spark, str(sample_root / scale)).collect()
    assert (
        compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
        >= 0.9
    )


def test_sampled_forest_limits_comparisons_and_results_are_independent_of_task_size(
    spark, table, clustered
):
    vectors_df = table(list(clustered.items()), VECTOR_SCHEMA)
    comparisons = spark.sparkContext.accumulator(0)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    results = find_nearest_vectors(
        vectors_df,
        queries_df,
        settings=ForestSettings(sample_rows=4096),
        compared=comparisons,
    ).collect()
    assert compute_recall(results, clustered, list(range(0, 9000, 20))) >= 0.95
    assert comparisons.value < 450 * 9000 / 10

    small_task_settings = ForestSettings(
        sample_rows=4096, rows_per_unit=200, queries_per_task=60, trees_per_pass=5
    )
    assert_rows_equal(
        find_nearest_vectors(
            vectors_df.repartition(3), queries_df, settings=small_task_settings
        ),
        results,
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0]),
        (4, [1.0, 3.0]),
        (3, [1.0, -3.0]),
        (3, [9.0, 9.0]),
    ]
    vectors_df = table(
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)],
        f"{VECTOR_SCHEMA}, vector int, leaf int",
    )
    result_df = find_nearest_vectors(
        with_conflicting_columns(vectors_df),
        vectors_df.where("vec_id = 1 OR vec_id >= 10 OR vec_id IS NULL"),
    )
    assert_rows_equal(result_df, [(1, 1, 2, 0.0), (1, 2, 3, 3.0), (1, 3, 4, 3.0)])


def test_empty_or_single_row_input_returns_no_rows(table):
    empty_df = table([], VECTOR_SCHEMA)
    single_row_df = table([(1, [1.0])], VECTOR_SCHEMA)
    assert [
        find_nearest_vectors(*inputs).collect()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [[]] * 3


def test_priority_queue_yields_each_leaf_once_starting_with_query_leaves():
    sample = np.random.default_rng(1).normal(size=(256, 5))
    forest = Forest.fit(sample, trees=3, leaf_rows=16, seed=0)
    leaves = list(forest.leaves_by_promise(sample[0]))
    assert (
        sorted(leaves) == list(range(3 * 16))
        and leaves[:3] == forest.homes(sample[:1])[0].tolist()
    )
    assert (
        np.bincount(forest.homes(sample).ravel()).tolist()
        == forest.sizes.ravel().tolist()
        == [16] * 48
    )
