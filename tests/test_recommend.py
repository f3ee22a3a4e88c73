"""Test nearest-neighbour queries against reference SQL, and factor models against dense NumPy implementations."""

import re

import numpy as np
import pandas as pd
import pytest

from tabulith.operators import bound_trees, factorization, joins, similarity
from tabulith.operators.recommendation import recommend
from tabulith.plans import expected_sql
from tabulith.plans.recommend import factors, neighbours, ratings
from tabulith.sources.files import write_csv
from tabulith.sources.tables import read_table
from tabulith.sources.workspace import checkpoint
from tests.comparing import (
    assert_matches_sql,
    assert_query_matches_its_sql,
    assert_rows_equal,
    records,
    run_sql,
)

RATING_SCHEMA = "user bigint, item string, rating double"


def sql(name: str) -> str:
    return expected_sql("tabulith.plans.recommend", name)


def rating_matrix(data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(sql("rating_cells"), data_dir)
    return pd.DataFrame(rows, columns=columns).pivot(
        index="user_id", columns="title", values="rating"
    )


def factor_matrix(df, key_col: str) -> pd.DataFrame:
    return pd.DataFrame.from_dict(
        dict(df.select(key_col, "factors").collect()), orient="index"
    ).sort_index()


def best_unseen(
    users: pd.DataFrame, items: pd.DataFrame, matrix: pd.DataFrame, k: int = 10
) -> list[tuple]:
    recommendations = []
    for user, vector in users.iterrows():
        scores = (
            (items * vector)
            .sum(axis=1)
            .drop(matrix.loc[user].dropna().index, errors="ignore")
        )
        top_k = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]
        recommendations += [
            (user, rank, *entry) for rank, entry in enumerate(top_k, start=1)
        ]
    return recommendations


def assert_fits(matrix: pd.DataFrame, users: pd.DataFrame, items: pd.DataFrame) -> None:
    assert (len(users), len(items)) == matrix.shape and min(
        users.min().min(), items.min().min()
    ) >= 0
    rmse, baseline_rmse = (
        np.sqrt(np.nanmean((matrix - pred) ** 2))
        for pred in (users @ items.T, matrix.mean())
    )
    assert rmse <= baseline_rmse + 0.05


@pytest.fixture(scope="module")
def crowded_dir(larger_dir, folder_of) -> str:
    """Return a directory of sample ratings plus one title rated by every user, some of whom rated nothing else."""
    rows = records(larger_dir, "ratings")
    users = [*sorted({row["user_id"] for row in rows}), *range(40)]
    return folder_of(
        ratings=rows + [(user, 0, "Blockbuster", 1 + user % 5) for user in users]
    )


@pytest.mark.parametrize(
    "query",
    [ratings.rating_table, neighbours.user_similarity, neighbours.nearest_users],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_query_matches_its_sql(spark, query, data_dir)


def test_neighbour_predictions_from_separate_rating_and_movie_files(spark, tmp_path):
    rows = [
        (1, 1, 4),
        (1, 2, 3),
        (2, 1, 4),
        (2, 3, 3),
        (3, 2, 3),
        (3, 3, 4),
        (4, 4, 5),
        (4, 99, 1),
    ]
    lines = [
        f"{user},{movie},{rating},2020-01-01 00:00:00\n" for user, movie, rating in rows
    ]
    (tmp_path / "ratings.csv").write_text(
        "".join(["user_id,movie_id,rating,rated_at\n", *lines])
    )
    (tmp_path / "movies.csv").write_text(
        'movie_id,title\n1,A\n2,B\n3,"C, ""The"""\n4,D\n'
    )
    expected = [(1, 'C, "The"', 3.36, 2), (2, "B", 3.0, 2), (3, "A", 4.0, 2)]
    assert_rows_equal(neighbours.neighbour_predictions(spark, str(tmp_path)), expected)


def test_neighbour_predictions_match_reference_sql_and_are_sorted_descending_per_user(
    spark, data_dir
):
    predictions_df = neighbours.neighbour_predictions(spark, data_dir)
    assert_matches_sql(predictions_df, sql("neighbour_predictions"), data_dir)
    sort_keys = [(row.user_id, -row.predicted) for row in predictions_df.collect()]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "max_raters", [1, 30, 200], ids=["all popular", "many popular", "one popular"]
)
def test_nearest_users_is_exact_with_pruning_and_small_blocks(
    spark, crowded_dir, monkeypatch, max_raters
):
    monkeypatch.setattr(similarity, "MAX_RATERS_OF_RARE_ITEM", max_raters)
    monkeypatch.setattr(similarity, "USERS_PER_BLOCK", 25)
    assert_query_matches_its_sql(spark, neighbours.nearest_users, crowded_dir)


def test_similarity_is_exact_for_users_above_item_limit(spark, data_dir, monkeypatch):
    monkeypatch.setattr(similarity, "MAX_ITEMS_PER_USER", 15)
    assert_query_matches_its_sql(spark, neighbours.user_similarity, data_dir)
    assert_query_matches_its_sql(spark, neighbours.nearest_users, data_dir)


def test_approximate_neighbours_have_exact_similarities_and_are_near_optimal(
    spark, crowded_dir, monkeypatch
):
    monkeypatch.setattr(similarity, "USERS_PER_SKETCH_WINDOW", 30)
    approx_rows = neighbours.nearest_users_approx(spark, crowded_dir).collect()
    exact_rows = run_sql(sql("nearest_users"), crowded_dir)[1]
    similarities = {
        (a, b): value
        for a, b, _, value in run_sql(sql("user_similarity"), crowded_dir)[1]
    }
    assert all(
        row.similarity == similarities[tuple(sorted((row.user_id, row.neighbour_id)))]
        for row in approx_rows
    )
    assert len({(row.user_id, row.neighbour_id) for row in approx_rows}) == len(
        approx_rows
    )
    assert sum(row.similarity for row in approx_rows) >= 0.9 * sum(
        row[3] for row in exact_rows
    )
    assert len({row.user_id for row in approx_rows}) >= 0.95 * len(
        {row[0] for row in exact_rows}
    )


def test_cosine_similarity_rounds_half_to_even(table):
    rows = [
        (1, "shared", 1.0),
        *[(2, item, 1.0) for item in ["shared", *map(str, range(63))]],
    ]
    assert_rows_equal(
        similarity.similar_pairs(table(rows, RATING_SCHEMA)), [(1, 2, 1, 0.12)]
    )


def test_rating_factors_fit_matrix_and_report_rating_counts(spark, data_dir):
    matrix = rating_matrix(data_dir).rename(index=str)
    factors_df = factors.rating_factors(spark, data_dir)
    assert_fits(
        matrix,
        *(
            factor_matrix(factors_df.where(f"side = '{side}'"), "entity")
            for side in ("user", "title")
        ),
    )
    assert_rows_equal(
        factors_df.select("entity", "cells"),
        [*matrix.count(axis=1).items(), *matrix.count().items()],
    )


def test_factors_are_independent_of_partitioning(spark, crowded_dir):
    ratings_df = ratings.rating_cells(read_table(spark, crowded_dir, "ratings"))
    config = factorization.Factorization(iterations=3)
    single, multi = (
        factorization.factorize(checkpoint(ratings_df.repartition(n)), config)
        for n in (1, 7)
    )
    for single_df, multi_df in zip(single, multi):
        assert_rows_equal(single_df, multi_df.collect(), tolerance=1e-7)
    assert_fits(
        rating_matrix(crowded_dir),
        factor_matrix(multi[0], "user"),
        factor_matrix(multi[1], "item"),
    )


def test_blocked_factorization_matches_broadcast_and_half_steps_do_not_shuffle_ratings(
    spark, crowded_dir, monkeypatch, capsys
):
    ratings_df = ratings.rating_cells(read_table(spark, crowded_dir, "ratings"))
    config = factorization.Factorization(iterations=2)
    original_stage = factorization.stage
    broadcast_factors = factorization.factorize(ratings_df, config)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(factorization, "CELLS_PER_BLOCK", 150)
    monkeypatch.setattr(
        factorization, "stage", lambda df: df.explain() or original_stage(df)
    )
    for blocked_df, broadcast_df in zip(
        factorization.factorize(ratings_df, config), broadcast_factors
    ):
        assert_rows_equal(blocked_df, broadcast_df.collect(), tolerance=1e-7)
    plans = capsys.readouterr().out
    rating_subplans = re.findall(
        r"FlatMapCoGroupsInArrow(.*?)InMemoryTableScan \[[^]]*rating", plans, re.DOTALL
    )
    assert len(rating_subplans) == 4 and not any(
        "Exchange" in subplan for subplan in rating_subplans
    )


def test_factors_are_not_broadcast_when_total_over_iterations_exceeds_limit(
    table, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2000)
    monkeypatch.setattr(
        factorization,
        "_by_broadcast",
        lambda *_: pytest.fail("The factors were broadcast."),
    )
    ratings_df = table(
        [(user, str(item), 3.0) for user in range(20) for item in range(20)],
        RATING_SCHEMA,
    )
    users, items = factorization.factorize(
        ratings_df, factorization.Factorization(iterations=2)
    )
    assert (
        factor_matrix(users, "user") @ factor_matrix(items, "item").T
    ).values == pytest.approx(3, abs=0.1)


def test_nnls_pivoting_matches_exhaustive_search():
    rng = np.random.default_rng(3)
    bases = rng.random((200, 8, 5))
    targets = rng.normal(size=(200, 5))
    grams = bases.transpose(0, 2, 1) @ bases
    expected = [
        factorization.solve_nnls_shared_gram(gram, target[None])[0]
        for gram, target in zip(grams, targets)
    ]
    assert factorization.solve_nnls_batch(grams, targets) == pytest.approx(
        np.array(expected), abs=1e-8
    )


def test_neighbour_search_scales_subquadratically_with_only_popular_items(
    spark, table, monkeypatch
):
    monkeypatch.setattr(similarity, "MAX_RATERS_OF_RARE_ITEM", 100)
    rng, counts = np.random.default_rng(4), []
    for num_users in (4000, 8000):
        matrix = rng.integers(1, 11, (num_users, 30)) / 2
        matrix *= rng.random((num_users, 30)).argsort(axis=1) < rng.integers(
            1, 6, (num_users, 1)
        )
        ratings_df = table(
            [
                (user, str(item), matrix[user, item])
                for user, item in np.argwhere(matrix)
            ],
            RATING_SCHEMA,
        )
        metrics = similarity.SearchMetrics(
            spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)
        )
        actual = similarity.nearest_neighbours(
            checkpoint(ratings_df), 5, metrics
        ).collect()
        counts.append(np.array([metrics.compared.value, metrics.tested.value]))
    assert all(counts[1] < 3 * counts[0]) and counts[1].sum() < num_users**2 / 10

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarity_pct = np.rint(np.rint(unit_vectors[::20] @ unit_vectors.T * 1e9) / 1e7)
    similarity_pct[np.arange(len(similarity_pct)), np.arange(0, num_users, 20)] = 0
    top_k = np.argsort(-similarity_pct, axis=1, kind="stable")[:, :5]
    expected = [
        (20 * i, other, similarity_pct[i, other] / 100, j + 1)
        for (i, j), other in np.ndenumerate(top_k)
    ]
    assert_rows_equal([row for row in actual if row.user % 20 == 0], expected)


def test_recommendations_from_csv_match_top_k_from_saved_factors(
    spark, data_dir, tmp_path, store
):
    write_csv(read_table(spark, data_dir, "ratings"), str(tmp_path / "ratings.csv"))
    result_df = factors.run_recommendations(spark, str(tmp_path), store.root)
    users = factor_matrix(store.read("user_factors"), "user")
    titles = factor_matrix(store.read("title_factors"), "item")
    assert_rows_equal(result_df, best_unseen(users, titles, rating_matrix(data_dir)))


@pytest.mark.parametrize("items_per_part", [7, 100], ids=["parts", "broadcast"])
def test_recommend_is_exact_with_ties_and_few_candidates(
    table, items_per_part, monkeypatch
):
    monkeypatch.setattr(bound_trees, "MAX_BROADCAST_BYTES", 500)
    rng = np.random.default_rng(5)
    users = pd.DataFrame(rng.integers(0, 3, (60, 3)).astype(float))
    items = pd.DataFrame(
        rng.integers(0, 4, (90, 3)).astype(float), index=[f"é{i}" for i in range(90)]
    )
    is_rated = rng.random((60, 90)) < np.linspace(0, 1, 60)[:, None]
    matrix = pd.DataFrame(np.where(is_rated, 1.0, np.nan), columns=items.index)
    result_df = recommend(
        table(
            list(zip(users.index, users.values)), "user bigint, factors array<double>"
        ),
        table(
            list(zip(items.index, items.values)), "item string, factors array<double>"
        ),
        table(
            [(user, items.index[item]) for user, item in np.argwhere(is_rated)],
            RATING_SCHEMA,
        ),
        k=4,
        items_per_part=items_per_part,
    )
    assert_rows_equal(
        result_df.select("user", "place", "item", "score"),
        best_unseen(users, items, matrix, k=4),
    )


@pytest.mark.parametrize("items_per_part", [1000, 20_000], ids=["parts", "broadcast"])
def test_recommend_prunes_most_items_even_with_equal_norms(
    spark, table, items_per_part
):
    rng = np.random.default_rng(6)
    users = pd.DataFrame(rng.random((100, 5)))
    items = pd.DataFrame(rng.random((20_000, 5)))
    users.loc[0], items = 0.0, items.div(np.linalg.norm(items, axis=1), axis=0)
    work_counter = spark.sparkContext.accumulator(0)
    result_df = recommend(
        table(
            list(zip(users.index, users.values)), "user bigint, factors array<double>"
        ),
        table(
            list(zip(items.index, items.values)), "item bigint, factors array<double>"
        ),
        table([], "user bigint, item bigint"),
        k=10,
        items_per_part=items_per_part,
        work=work_counter,
    )
    expected = best_unseen(users, items, pd.DataFrame(index=users.index))
    assert_rows_equal(result_df.select("user", "place", "item", "score"), expected)
    assert 0 < work_counter.value < len(users) * len(items) / 10


def test_new_users_are_folded_into_model_trained_on_existing_users(
    spark, data_dir, store, folder_of
):
    valid_ratings = (
        pd.DataFrame(records(data_dir, "ratings"))
        .dropna(subset="title")
        .query("0 <= rating <= 5")
    )
    is_new = valid_ratings.groupby("user_id").rated_at.min().dt.year >= 2023
    matrix = rating_matrix(data_dir)
    means = matrix[~is_new].mean().dropna()

    result_df = factors.run_new_user_recommendations(spark, data_dir, store.root)
    assert_rows_equal(store.read("title_factors").select("item", "mean"), means.items())
    titles = factor_matrix(store.read("title_factors"), "item")
    gram = (titles.T @ titles).values
    targets = (matrix[is_new][means.index].fillna(means) @ titles).values
    solutions = np.zeros_like(targets)
    for factor in list(range(5)) * 5000:
        solutions[:, factor] += (targets[:, factor] - solutions @ gram[factor]) / gram[
            factor, factor
        ]
        solutions = solutions.clip(0)
    expected = best_unseen(
        pd.DataFrame(solutions, index=matrix.index[is_new]), titles, matrix
    )
    assert expected
    assert_rows_equal(result_df, expected, tolerance=1e-7)

    new_users_dir = folder_of(
        ratings=[
            row for row in records(data_dir, "ratings") if is_new.get(row["user_id"])
        ]
    )
    assert_rows_equal(
        factors.run_newcomer_scoring(spark, new_users_dir, store.root),
        expected,
        tolerance=1e-7,
    )


def test_nnls_satisfies_kkt_conditions_with_all_zero_factor():
    rng = np.random.default_rng(2)
    basis = rng.random((12, 5)) * [1, 1, 0, 1, 1]
    gram = basis.T @ basis
    targets = rng.normal(size=(200, 12)) @ basis
    solutions = factorization.solve_nnls_shared_gram(gram, targets)
    gradient = solutions @ gram - targets
    assert (
        solutions.min() >= 0
        and gradient.min() > -1e-9
        and np.abs(solutions * gradient).max() < 1e-9
    )


def test_predictions_are_averaged_and_sorted_in_one_shuffle(table, capsys):
    ratings_df = table(
        [(1, "a", 1.0), (2, "a", 2.0), (2, "b", 3.0), (2, "c", 5.0), (3, "b", 0.0)],
        RATING_SCHEMA,
    )
    neighbours_df = table(
        [(1, 2, 0.5), (1, 3, 0.25)], "user bigint, neighbour bigint, similarity double"
    )
    sorted_df = neighbours.predict_from_neighbours(ratings_df, neighbours_df).orderBy(
        "user", "predicted"
    )
    sorted_df.explain()
    assert capsys.readouterr().out.count("- Exchange") == 1
    assert sorted_df.collect() == [(1, "b", 2.0, 2), (1, "c", 5.0, 1)]


@pytest.fixture
def half_step_plans(monkeypatch, capsys):
    """Return a function that lists the physical plans captured during a one-iteration fit.

    The broadcast limit is large enough to broadcast the factors once, but not twice.
    """
    config = factorization.Factorization(iterations=1)
    original_stage = factorization.stage
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2000)
    monkeypatch.setattr(
        factors,
        "factorize",
        lambda ratings_df: factorization.factorize(ratings_df, config),
    )
    monkeypatch.setattr(
        factorization, "stage", lambda df: df.explain() or original_stage(df)
    )
    return lambda: capsys.readouterr().out.split("== Physical Plan ==")[1:]


def test_rating_factors_are_fitted_without_broadcast(spark, folder_of, half_step_plans):
    assert (
        factors.rating_factors(
            spark, folder_of(ratings=[(i, i, str(i), 3.0) for i in range(20)])
        ).count()
        == 40
    )
    assert ["Broadcast" in plan for plan in half_step_plans()] == [False, False]


def test_new_user_model_is_fitted_without_broadcast(
    spark, folder_of, table, store, half_step_plans
):
    training_dir = folder_of(ratings=[(i, i, str(i), 3.0) for i in range(20)])
    new_ratings_df = table(
        [(99, "0", 4.0)], "user_id bigint, title string, rating double"
    )
    assert (
        factors.run_new_user_recommendations(
            spark, training_dir, store.root, new_ratings_df
        ).count()
        == 10
    )
    assert ["Broadcast" in plan for plan in half_step_plans()] == [False, False]
