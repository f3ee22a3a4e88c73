"""Tests for passenger statistics against SQL, and survival models against their definitions and held-out data."""

import numpy as np
import pandas as pd
import pytest

from tabulith.operators.logistic import LogisticTask, fit_logistic
from tabulith.plans import expected_sql
from tabulith.plans.survival import exploration, features, models, selection
from tabulith.plans.survival.features import FEATURE_COLUMNS
from tabulith.sources.files import write_csv
from tabulith.sources.tables import read_table
from tests.comparing import assert_query_matches_its_sql, assert_rows_equal, run_sql


def load_feature_table(data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(
        expected_sql("tabulith.plans.survival", "survival_features"), data_dir
    )
    return (
        pd.DataFrame(rows, columns=columns)
        .assign(intercept=1)
        .set_index("passenger_id")
    )


def assert_optimal(
    coefficients: pd.Series, passengers: pd.DataFrame, c: float, balanced: bool
) -> None:
    """Assert that the gradient of the L2-regularised log loss is near zero at the given coefficients."""
    labelled = passengers.query("survived in (0, 1)")
    x = labelled[coefficients.index]
    y = labelled.survived
    weights = len(y) / (2 * y.map(y.value_counts())) if balanced else 1
    gradient = c * x.T @ (weights * (1 / (1 + np.exp(-x @ coefficients)) - y))
    assert gradient.add(coefficients[FEATURE_COLUMNS], fill_value=0).abs().max() < 1e-5


@pytest.fixture(scope="module")
def outcomes(larger_dir) -> pd.Series:
    return load_feature_table(larger_dir).survived.dropna()


@pytest.fixture(scope="module")
def to_beat(outcomes) -> float:
    return outcomes.value_counts(normalize=True).max() + 0.05


@pytest.mark.parametrize(
    "query",
    [
        exploration.passenger_column_profile,
        exploration.survival_crosstab,
        exploration.survival_rate_by_class,
        exploration.survival_by_port_and_class,
        features.survival_features,
        features.passenger_scaled_split,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_query_matches_its_sql(spark, query, data_dir)


@pytest.mark.parametrize(
    "query", [exploration.survival_rate_by_age, exploration.passenger_age_histogram]
)
def test_histogram_matches_reference_sql_with_and_without_age_outlier(
    spark, data_dir, larger_dir, query
):
    assert_query_matches_its_sql(spark, query, data_dir)
    assert_query_matches_its_sql(spark, query, larger_dir)


def test_logistic_scores_use_optimal_coefficients(spark, data_dir, store):
    passengers = load_feature_table(data_dir)
    scores = (
        models.run_logistic_scores(spark, data_dir, store.root)
        .toPandas()
        .set_index("passenger_id")
    )
    coefficients = (
        store.read("logistic_coefficients")
        .toPandas()
        .set_index(["model_name", "term"])
        .coefficient
    )
    for name, column in (
        ("plain", "probability"),
        ("balanced", "balanced_probability"),
    ):
        assert_optimal(coefficients[name], passengers, 1.0, name == "balanced")
        expected = 1 / (
            1 + np.exp(-passengers[coefficients[name].index] @ coefficients[name])
        )
        assert scores[column].to_dict() == pytest.approx(expected.to_dict())
    assert (scores.predicted == (scores.probability > 0.5)).all()


def test_single_class_input_returns_null_scores(spark, folder_of):
    input_dir = folder_of(
        passengers=[
            {"passenger_id": 1, "survived": 1, "pclass": 1, "sibsp": 0, "parch": 0}
        ]
    )
    assert_rows_equal(
        models.survival_logistic_scores(spark, input_dir), [(1, None, None, None)]
    )


def test_newton_converges_on_separable_classes_with_large_weights(table):
    df = table(
        [(1, 0, 10**9), (2, 1, 1), (900, 1, 10**6)], "x int, label int, weight bigint"
    )
    (model,) = fit_logistic(df.coalesce(1), ["x"], "label", [LogisticTask()])
    x, y, weight = np.array(df.collect(), dtype=float).T
    residuals = weight * (
        1 / (1 + np.exp(-model.intercept - model.coefficients["x"] * x)) - y
    )
    assert (residuals.sum(), residuals @ x + model.coefficients["x"]) == pytest.approx(
        (0, 0), abs=1e-3
    )


def test_tree_models_beat_baseline_on_test_split(spark, larger_dir, outcomes, to_beat):
    predictions = (
        models.survival_predictions(spark, larger_dir)
        .toPandas()
        .set_index("passenger_id")
    )
    assert not predictions.isna().any(axis=None)
    assert set(predictions.query("split_name != 'unlabelled'").index) == set(
        outcomes.index
    )
    assert (
        predictions.forest_predicted == (predictions.forest_probability > 0.5)
    ).all()
    test_split = predictions.query("split_name == 'test'")
    assert len(test_split) / len(outcomes) == pytest.approx(0.25, abs=0.05)
    for column in ("tree_predicted", "forest_predicted"):
        assert (test_split[column] == outcomes[test_split.index]).mean() > to_beat


def test_leaderboard_from_csv_input(
    spark, larger_dir, tmp_path, store, outcomes, to_beat
):
    write_csv(
        read_table(spark, larger_dir, "passengers"), str(tmp_path / "passengers.csv")
    )
    leaderboard = selection.run_survival_leaderboard(
        spark, str(tmp_path), store.root
    ).toPandas()
    assert list(
        leaderboard.sort_values(
            ["test_accuracy", "model_name"], ascending=[False, True]
        ).place
    ) == [1, 2, 3]
    assert set(leaderboard.labelled_rows) == {len(outcomes)}
    assert (
        leaderboard.test_accuracy.min() > to_beat and leaderboard.test_auc.min() > 0.75
    )

    forest = leaderboard.set_index("model_name").loc["forest"]
    cm = (
        store.read("forest_confusion")
        .toPandas()
        .pivot(index="actual", columns="predicted", values="cases")
        .values
    )
    expected = (
        cm.sum(),
        cm.trace() / cm.sum(),
        cm[1, 1] / cm[:, 1].sum(),
        cm[1, 1] / cm[1].sum(),
    )
    assert tuple(
        forest[["test_rows", "test_accuracy", "test_precision", "test_recall"]]
    ) == pytest.approx(expected)


def test_cross_validation_splits_passengers_into_even_folds(
    spark, larger_dir, outcomes, to_beat
):
    results = selection.survival_cross_validation(spark, larger_dir).toPandas()
    trials = dict(list(results.groupby(["scheme", "model_name"])))
    assert set(trials) == {
        ("stratified", "forest"),
        *[("shuffled", name) for name in ("logistic", "tree", "forest")],
    }
    for (scheme, _), folds in trials.items():
        assert sorted(folds.fold) == list(range(10 if scheme == "shuffled" else 15))
        assert {folds.test_rows.sum(), *folds.labelled_rows} == {len(outcomes)}
        assert (
            folds.test_survivors.sum() == outcomes.sum()
            and np.ptp(folds.test_rows) <= 1
        )
        assert folds.mean_accuracy.to_numpy() == pytest.approx(folds.accuracy.mean())
        assert folds.accuracy.mean() > to_beat
    stratified = trials["stratified", "forest"]
    assert (
        np.ptp(stratified.test_survivors) <= 1
        and np.ptp(stratified.test_rows - stratified.test_survivors) <= 1
    )


def test_grid_search_refits_best_candidate(spark, larger_dir, store, outcomes):
    grid = (
        selection.run_grid_search(spark, larger_dir, store.root)
        .toPandas()
        .sort_values(["test_error", "candidate"])
    )
    assert list(grid.is_best) == [True, False, False, False, False]
    assert tuple(grid.sort_values("candidate").c_value) == selection.PENALTY_GRID
    assert (
        set(grid.labelled_rows) == {len(outcomes)}
        and (grid.test_error - grid.train_error).abs().max() < 0.05
    )
    best_coefficients = (
        store.read("best_model").toPandas().set_index("term").coefficient
    )
    assert_optimal(
        best_coefficients,
        load_feature_table(larger_dir),
        grid.c_value.iloc[0],
        balanced=True,
    )
