"""Tests for rental statistics (against reference SQL) and demand models (against NumPy and holdout data)."""

import hashlib
import itertools
import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from tabulith.plans import expected_sql
from tabulith.plans.demand import exploration, forecasts, rentals
from tabulith.plans.demand.rentals import FEATURES, TARGET
from tests.comparing import (
    assert_query_matches_its_sql,
    assert_rows_equal,
    records,
    run_sql,
)

BASE_HOURLY_ROW = {
    "station_id": 1,
    "ts": datetime(2021, 1, 1),
    "holiday": 0,
    "workingday": 1,
    "humidity": 5.0,
    "windspeed": 0.1,
}


def usable(data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(
        expected_sql("tabulith.plans.demand", "rental_features"), data_dir
    )
    return pd.DataFrame(rows, columns=columns).query("usable")


def centred_features_and_labels(
    hourly_df: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    labelled = hourly_df.dropna(subset=TARGET)[[*FEATURES, TARGET]].to_numpy(float)
    labelled = labelled - labelled.mean(axis=0)
    return labelled[:, :-1], labelled[:, -1]


@pytest.mark.parametrize(
    "query",
    [
        rentals.rental_features,
        exploration.rental_describe,
        exploration.demand_profiles,
        exploration.demand_weekday_pivot,
        exploration.demand_box_stats,
        exploration.demand_density,
        exploration.demand_correlations,
        exploration.demand_feature_correlations,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_query_matches_its_sql(spark, query, data_dir)


def test_approximate_quantiles_are_within_rank_error_bound(spark, larger_dir):
    hourly_rows = records(larger_dir, "rentals")
    estimates = exploration.rental_quantiles_approx(spark, larger_dir).collect()
    assert len(estimates) == 35
    for column, percentile, n, estimate in estimates:
        values = sorted(
            row[column]
            for row in hourly_rows
            if row[column] is not None and math.isfinite(row[column])
        )
        ranks = [
            rank for rank, value in enumerate(values, start=1) if value == estimate
        ]
        assert (
            n == len(values)
            and min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.001 * n + 1
        )


def test_csv_files_are_unioned_by_name_with_invalid_timestamps_as_null(spark, tmp_path):
    (tmp_path / "train.csv").write_text(
        "ts,station_id,temp_c,rental_count\n2021-03-14 02:00:00,1,3,7\n"
    )
    (tmp_path / "test.csv").write_text(
        "station_id,ts,temp_c,season\n2,2021-02-30 01:00:00,1.5,\n3,2021,,\n"
    )
    rentals_df = rentals.read_rentals(spark, str(tmp_path)).select(
        "station_id", "ts", "temp_c", "season", TARGET
    )
    assert [dtype for _, dtype in rentals_df.dtypes] == [
        "bigint",
        "timestamp_ntz",
        "double",
        "int",
        "int",
    ]
    assert_rows_equal(
        rentals_df,
        [
            (1, datetime(2021, 3, 14, 2), 3.0, None, 7),
            (2, None, 1.5, None, None),
            (3, *[None] * 4),
        ],
    )


def test_linear_forecast_matches_least_squares(spark, data_dir, store):
    hourly_df = usable(data_dir)
    coefficients = np.linalg.lstsq(*centred_features_and_labels(hourly_df))[0]
    means = hourly_df.dropna(subset=TARGET)[[*FEATURES, TARGET]].mean()
    intercept = means[TARGET] - means[FEATURES] @ coefficients
    expected = np.maximum(
        hourly_df[FEATURES].to_numpy(float) @ coefficients + intercept, 0
    )

    forecast_df = forecasts.run_linear_forecast(spark, data_dir, store.root)
    assert sorted(row.predicted for row in forecast_df.collect()) == pytest.approx(
        sorted(expected), abs=1e-6
    )
    assert_rows_equal(
        store.read("linear_coefficients"),
        [*zip(FEATURES, coefficients), ("intercept", intercept)],
        tolerance=1e-7,
    )


def test_collinear_features_get_minimum_norm_coefficients(spark, folder_of, store):
    hourly_rows = [
        BASE_HOURLY_ROW | {"temp_c": float(x), "humidity": 2.0 * x, TARGET: 5 * x + 3}
        for x in range(4)
    ]
    forecasts.run_linear_forecast(spark, folder_of(rentals=hourly_rows), store.root)
    expected = dict.fromkeys(FEATURES, 0) | {"temp_c": 1, "humidity": 2, "intercept": 3}
    assert dict(store.read("linear_coefficients").collect()) == pytest.approx(
        expected, abs=1e-9
    )


def test_no_model_is_fitted_without_labelled_rows(spark, folder_of):
    input_dir = folder_of(rentals=[BASE_HOURLY_ROW | {"temp_c": 1.0}])
    assert_rows_equal(
        forecasts.demand_linear_forecast(spark, input_dir),
        [(1, BASE_HOURLY_ROW["ts"], None, None)],
    )
    assert_rows_equal(
        forecasts.demand_tree_forecast(spark, input_dir),
        [(1, BASE_HOURLY_ROW["ts"], None, "unlabelled", None, None)],
    )
    assert_rows_equal(forecasts.demand_penalised_models(spark, input_dir), [])


def test_ridge_and_lasso_satisfy_optimality_conditions(spark, data_dir):
    x, y = centred_features_and_labels(usable(data_dir))
    models_df = (
        forecasts.demand_penalised_models(spark, data_dir)
        .toPandas()
        .set_index(["model_name", "term"])
    )
    assert set(models_df.fitted_rows) == {len(y)}
    ridge, lasso = (
        models_df.coefficient[name][FEATURES].to_numpy() for name in ("ridge", "lasso")
    )

    assert x.T @ (y - x @ ridge) == pytest.approx(0.1 * ridge, abs=1e-6)
    assert models_df.objective["ridge", "intercept"] == pytest.approx(
        ((y - x @ ridge) ** 2).sum() + 0.1 * ridge @ ridge
    )
    neg_gradient = x.T @ (y - x @ lasso) / len(y)
    assert neg_gradient == pytest.approx(
        np.where(lasso == 0, np.clip(neg_gradient, -0.01, 0.01), 0.01 * np.sign(lasso)),
        abs=1e-4,
    )
    objective = ((y - x @ lasso) ** 2).mean() / 2 + 0.01 * np.abs(lasso).sum()
    assert models_df.objective["lasso", "intercept"] == pytest.approx(objective)


def test_polynomial_forecast_minimises_squared_error(spark, larger_dir):
    join_keys = ["station_id", "ts", TARGET]
    forecast_df = forecasts.demand_polynomial_forecast(spark, larger_dir).toPandas()
    assert (
        len(forecast_df) == len(usable(larger_dir))
        and np.isfinite(forecast_df.predicted).all()
    )
    labelled_df = forecast_df.query("split_name != 'unlabelled'")
    noise = labelled_df.noisy_count - labelled_df[TARGET]
    assert (noise.mean(), noise.std()) == pytest.approx((0, 0.5), abs=0.05)
    assert (labelled_df.split_name == "test").mean() == pytest.approx(0.25, abs=0.05)

    train_df = forecast_df.query("split_name == 'train'").merge(
        usable(larger_dir).drop_duplicates(), on=join_keys, validate="m:1"
    )
    basis = [
        np.ones(len(train_df)),
        *(train_df[FEATURES] - train_df[FEATURES].mean()).to_numpy(float).T,
    ]
    design_matrix = np.column_stack(
        [a * b for a, b in itertools.combinations_with_replacement(basis, 2)]
    )
    best_fit = design_matrix @ np.linalg.lstsq(design_matrix, train_df.noisy_count)[0]
    assert ((train_df.predicted - train_df.noisy_count) ** 2).sum() == pytest.approx(
        ((best_fit - train_df.noisy_count) ** 2).sum()
    )


def test_duplicate_rows_are_split_independently_and_deterministically(spark, folder_of):
    hourly_df = rentals.read_rentals(
        spark, folder_of(rentals=[BASE_HOURLY_ROW | {"temp_c": 1.0, TARGET: 2}] * 3000)
    )
    split_rows = forecasts.train_test_split_hours(hourly_df, 0.2).collect()
    assert sum(row.split_name == "test" for row in split_rows) == pytest.approx(
        600, abs=75
    )
    assert_rows_equal(
        forecasts.train_test_split_hours(hourly_df.repartition(3), 0.2), split_rows
    )


def test_tree_models_exceed_minimum_r2_on_test_split(spark, larger_dir):
    forecast_df = forecasts.demand_tree_forecast(spark, larger_dir).toPandas()
    train_df, test_df = (
        forecast_df.query(f"split_name == '{name}'") for name in ("train", "test")
    )
    for column, min_r2 in (("tree_predicted", 0.5), ("forest_predicted", 0.65)):
        assert (
            forecast_df[column]
            .between(train_df[TARGET].min(), train_df[TARGET].max())
            .all()
        )
        assert (
            1
            - ((test_df[column] - test_df[TARGET]) ** 2).mean()
            / test_df[TARGET].var(ddof=0)
            > min_r2
        )


def test_leaderboard_from_csv_files(spark, larger_dir, tmp_path, store):
    hourly_df = pd.read_parquet(f"{larger_dir}/rentals.parquet")
    hourly_df.to_csv(tmp_path / "train.csv", index=False)
    leaderboard_df = (
        forecasts.run_demand_leaderboard(spark, str(tmp_path), store.root)
        .toPandas()
        .set_index("model_name")
    )
    assert list(leaderboard_df.sort_values("test_rmse").place) == [1, 2, 3, 4, 5, 6]
    assert (
        leaderboard_df.test_r2.min() > 0
        and leaderboard_df.test_r2["forest"] > leaderboard_df.test_r2["linear"] + 0.15
    )

    usable_df = usable(larger_dir)
    assert set(leaderboard_df.labelled_rows) == {usable_df[TARGET].count()}
    assert_rows_equal(
        store.read("rental_usability"),
        [
            (
                len(hourly_df),
                len(hourly_df) - len(usable_df),
                usable_df[TARGET].isna().sum(),
            )
        ],
    )


def test_actual_and_fitted_demand_densities_match_gaussian_kde(spark, data_dir):
    hourly_df = usable(data_dir).dropna(subset=TARGET)
    split_keys = [
        f"{station} {ts:%Y-%m-%d %H:%M:%S}"
        for station, ts in zip(hourly_df.station_id, hourly_df.ts)
    ]
    test_mask = np.array(
        [hashlib.md5(key.encode()).digest()[0] <= 50 for key in split_keys]
    )
    train_df = hourly_df[~test_mask]
    test_df = hourly_df[test_mask]
    coefficients = np.linalg.lstsq(*centred_features_and_labels(train_df), rcond=1e-10)[
        0
    ]
    predictions = (test_df[FEATURES] - train_df[FEATURES].mean()).to_numpy(
        float
    ) @ coefficients + train_df[TARGET].mean()

    expected = []
    for series, values in (
        ("actual", test_df[TARGET].to_numpy(float)),
        ("fitted", predictions.clip(0)),
    ):
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        for grid_idx, x in enumerate(
            np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 100)
        ):
            density = np.exp(-0.5 * ((x - values) / bandwidth) ** 2).mean() / (
                bandwidth * math.sqrt(2 * math.pi)
            )
            expected.append((series, grid_idx, len(values), bandwidth, x, density))
    assert_rows_equal(
        forecasts.demand_fit_density(spark, data_dir), expected, tolerance=1e-6
    )


def test_empty_input_yields_no_densities_and_null_correlations_for_all_feature_pairs(
    spark, folder_of
):
    input_dir = folder_of(rentals=[])
    assert forecasts.demand_fit_density(spark, input_dir).collect() == []
    assert_rows_equal(
        exploration.demand_feature_correlations(spark, input_dir).select(
            "n", "correlation"
        ),
        [(0, None)] * 361,
    )
