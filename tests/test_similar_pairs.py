"""Test all-pairs similarity for exact results under any user partitioning, bounded batch size and compact output."""

import numpy as np
import pyarrow as pa
import pytest

from tabulith.operators import cosines, similarity
from tabulith.plans.recommend import neighbours
from tests.comparing import assert_query_matches_its_sql, assert_rows_equal

RATING_SCHEMA = "user bigint, item string, rating double"


def test_popular_item_pairs_compress_to_under_one_byte_each(spark, table, tmp_path):
    num_users, rng = 3000, np.random.default_rng(0)
    user_items = [
        (user, item)
        for user in range(num_users)
        for item in ("hit", f"niche {rng.integers(300)}")
    ]
    ratings_df = table(
        [(*user_item, int(rng.integers(2, 11)) / 2) for user_item in user_items],
        RATING_SCHEMA,
    )
    similarity.similar_pairs(ratings_df).write.parquet(str(tmp_path / "pairs"))
    num_pairs = spark.read.parquet(str(tmp_path / "pairs")).count()
    assert num_pairs == num_users * (num_users - 1) // 2
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("pairs/*.parquet"))
        / num_pairs
        < 1
    )


def test_small_user_ranges_emit_each_pair_exactly_once(spark, folder_of, monkeypatch):
    monkeypatch.setattr(similarity, "CELLS_PER_RANGE", 60)
    rng = np.random.default_rng(1)
    users = [-(2**63), 2**63 - 1, *range(-50, 150)]
    user_movies = [(user, int(movie)) for user in users for movie in rng.zipf(1.3, 6)]
    rows = [
        (user, movie, f"Film {movie}", int(rng.integers(11)) / 2)
        for user, movie in user_movies
    ]
    assert_query_matches_its_sql(
        spark, neighbours.user_similarity, folder_of(ratings=rows)
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, "a", 1.0), (2, "b", 1.0)], []),
        (
            [(1, "a", 1.0), (2, "a", 2.0), (3, "a", 0.0), (4, "b", 1.0), (5, "b", 1.0)],
            [(1, 2, 1, 1.0), (4, 5, 1, 1.0)],
        ),
    ],
    ids=["no cells", "nothing shared", "two circles"],
)
def test_similar_pairs_handles_empty_and_disjoint_ranges(table, rows, expected):
    assert_rows_equal(similarity.similar_pairs(table(rows, RATING_SCHEMA)), expected)


def test_pairs_within_yields_exact_pairs_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(cosines, "_PRODUCTS_PER_STRETCH", 5000)
    num_users, rng = 1301, np.random.default_rng(2)
    is_rated = (rng.random((num_users, 40)) < 0.1) | (
        np.arange(40) == np.arange(num_users)[:, None] % 3
    )
    weights = rng.random(is_rated.shape) * is_rated
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    vectors = [
        {
            "user": user,
            "items": np.flatnonzero(is_rated[user]),
            "weights": weights[user, is_rated[user]],
        }
        for user in rng.permutation(num_users)
    ]
    batches = list(cosines.pairs_within(pa.Table.from_pylist(vectors)))
    assert max(map(len, batches)) <= 5000

    similarities = np.triu(weights @ weights.T, 1).round(2)
    shared_counts = is_rated.astype(int) @ is_rated.T
    pairs = np.nonzero(similarities)
    actual = pa.Table.from_batches(batches).sort_by(
        [("user_a", "ascending"), ("user_b", "ascending")]
    )
    for column, expected in zip(
        actual.columns, [*pairs, shared_counts[pairs], similarities[pairs]], strict=True
    ):
        np.testing.assert_array_equal(column, expected)
