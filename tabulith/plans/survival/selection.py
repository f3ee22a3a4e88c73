"""Survival model selection: leaderboard, cross-validation and regularisation grid search."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, element_at, floor, lit, when

from tabulith.functions.draws import random_uniform
from tabulith.operators.logistic import LogisticTask, fit_logistic, score_with_models
from tabulith.operators.metrics import (
    area_under_curve,
    binary_metrics,
    confusion_matrix,
    metric_for_split,
    roc_points,
)
from tabulith.operators.ordering import add_global_row_number, rank_small_table
from tabulith.operators.reshape import union_by_name
from tabulith.operators.trees import TreeSettings
from tabulith.plans.survival.features import (
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    FillValues,
    encode,
    is_labelled,
)
from tabulith.plans.survival.models import (
    SEED,
    DEFAULT_TREE_SETTINGS,
    build_coefficient_table,
    build_weighted_samples,
    fit_trees,
    in_split,
    predict_probability,
    split_passengers,
    predict_label,
)
from tabulith.session import run_concurrently
from tabulith.sources.store import Store
from tabulith.sources.tables import read_table
from tabulith.sources.workspace import checkpoint, new_scratch_path

CV_FOLDS = {"shuffled": 10, "stratified": 15}
GRID_SEARCH_FOLDS = 5
PENALTY_GRID = (0.001, 0.01, 0.1, 1.0, 10.0)


def _build_fold_samples(
    passengers_df: DataFrame, num_folds: int, stratified: bool
) -> DataFrame:
    """Build weighted samples per ``fold``, assigning shuffled passengers round-robin (by class if ``stratified``)."""
    labelled_df = passengers_df.where(is_labelled())
    order_by = [
        *([LABEL_COLUMN] if stratified else []),
        random_uniform(["passenger_id"], SEED),
        "passenger_id",
    ]
    numbered_df, row_count = add_global_row_number(
        encode(labelled_df, FillValues.learn(labelled_df)), order_by, "turn"
    )
    if row_count < num_folds:
        raise ValueError(
            f"{row_count} labelled passengers cannot fill {num_folds} folds."
        )
    return build_weighted_samples(
        numbered_df, ((col("turn") - 1) % num_folds).cast("int").alias("fold")
    )


def _format_predictions(scored: DataFrame, *keys: str | Column) -> DataFrame:
    """Convert samples with a ``probability`` to the schema expected by the metric functions."""
    label_columns = [
        col("label").alias("actual"),
        predict_label("probability").alias("predicted"),
    ]
    return scored.select(*keys, *label_columns, "probability", "weight")


def predict_train_and_test(
    passengers_df: DataFrame, trees: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Return all three models' predictions for the training and test samples, by ``model_name``."""
    _, samples_df = split_passengers(passengers_df)

    def fit_and_score(model_name: str) -> DataFrame:
        train_df = samples_df.where(in_split("train"))
        if model_name == "logistic":
            scored_df = score_with_models(
                samples_df,
                FEATURE_COLUMNS,
                fit_logistic(train_df, FEATURE_COLUMNS, "label", [LogisticTask()]),
            )
        else:
            scored_df = predict_probability(
                fit_trees(model_name, train_df, trees), samples_df, "probability"
            )
        return checkpoint(
            _format_predictions(
                scored_df, lit(model_name).alias("model_name"), "split_name"
            )
        )

    return union_by_name(
        run_concurrently(
            samples_df.sparkSession, fit_and_score, ["logistic", "tree", "forest"]
        )
    )


def rank_models(predictions_df: DataFrame) -> DataFrame:
    """Compute metrics per model from the output of ``predict_train_and_test``, and rank by test accuracy."""
    auc_df = area_under_curve(
        roc_points(predictions_df.where(in_split("test")), ["model_name"]),
        ["model_name"],
    )
    metrics_df = (
        binary_metrics(predictions_df, ["model_name", "split_name"])
        .groupBy("model_name")
        .agg(
            F.sum("cases").alias("labelled_rows"),
            coalesce(metric_for_split("test", "cases"), lit(0)).alias("test_rows"),
            metric_for_split("train", "accuracy"),
            *[
                metric_for_split("test", metric)
                for metric in ("accuracy", "precision", "recall")
            ],
        )
        .join(auc_df.withColumnRenamed("auc", "test_auc"), "model_name", "left")
    )
    ranked_df = rank_small_table(metrics_df, [-col("test_accuracy"), "model_name"])
    return ranked_df.select("model_name", "place", *metrics_df.columns[1:])


def cross_validate(
    passengers_df: DataFrame, trees: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Compute per-fold accuracy for all three models on shuffled folds, and for the forest on stratified folds."""
    spark = passengers_df.sparkSession
    fold_dfs = run_concurrently(
        spark,
        lambda scheme: _build_fold_samples(
            passengers_df, CV_FOLDS[scheme], scheme == "stratified"
        ),
        CV_FOLDS,
    )
    samples_by_scheme = dict(zip(CV_FOLDS, fold_dfs))

    def run_trial(trial: tuple[str, str, int | None]) -> DataFrame:
        scheme, model_name, fold = trial
        samples_df = samples_by_scheme[scheme]
        if model_name == "logistic":
            tasks = [
                LogisticTask(col("fold") != test_fold)
                for test_fold in range(CV_FOLDS[scheme])
            ]
            scored_df = score_with_models(
                samples_df,
                FEATURE_COLUMNS,
                fit_logistic(samples_df, FEATURE_COLUMNS, "label", tasks),
            )
            scored_df = scored_df.where(col("model_no") == col("fold"))
        else:
            model = fit_trees(model_name, samples_df.where(col("fold") != fold), trees)
            scored_df = predict_probability(
                model, samples_df.where(col("fold") == fold), "probability"
            )
        key_columns = [lit(scheme).alias("scheme"), lit(model_name).alias("model_name")]
        return checkpoint(_format_predictions(scored_df, *key_columns, "fold"))

    # The logistic models for all folds are fitted in one batch, so they form a single trial.
    trials = [
        ("shuffled", "logistic", None),
        *itertools.product(["stratified"], ["forest"], range(CV_FOLDS["stratified"])),
        *itertools.product(
            ["shuffled"], ["forest", "tree"], range(CV_FOLDS["shuffled"])
        ),
    ]
    predictions_df = union_by_name(run_concurrently(spark, run_trial, trials))
    model_window = Window.partitionBy("scheme", "model_name")
    return binary_metrics(predictions_df, ["scheme", "model_name", "fold"]).select(
        "scheme",
        "model_name",
        "fold",
        F.sum("cases").over(model_window).alias("labelled_rows"),
        col("cases").alias("test_rows"),
        col("positives").alias("test_survivors"),
        "accuracy",
        avg("accuracy").over(model_window).alias("mean_accuracy"),
    )


def grid_search_penalty(cases: DataFrame, grid: Sequence[float]) -> DataFrame:
    """Compute the balanced model's mean train and test error across folds for each inverse regularisation strength.

    Each candidate is fitted once per fold, and all fits share the same few passes over the data.
    """
    tasks = [
        LogisticTask(col("fold") != fold, c, balanced=True)
        for c in grid
        for fold in range(GRID_SEARCH_FOLDS)
    ]
    scored_df = score_with_models(
        cases, FEATURE_COLUMNS, fit_logistic(cases, FEATURE_COLUMNS, "label", tasks)
    )
    is_test_fold = (col("model_no") % GRID_SEARCH_FOLDS == col("fold")).alias(
        "left_out"
    )

    def mean_error(condition: Column) -> Column:
        # Round so that candidates with identical errors tie regardless of floating-point summation order.
        return F.round(avg(when(condition, col("error"))), 12)

    errors_df = (
        binary_metrics(
            _format_predictions(scored_df, "model_no", is_test_fold),
            ["model_no", "left_out"],
        )
        .groupBy(
            (floor(col("model_no") / GRID_SEARCH_FOLDS) + 1)
            .cast("int")
            .alias("candidate")
        )
        .agg(
            F.sum(when(col("left_out"), col("cases"))).alias("labelled_rows"),
            mean_error(~col("left_out")).alias("train_error"),
            mean_error(col("left_out")).alias("test_error"),
        )
    )
    return rank_small_table(errors_df, ["test_error", "candidate"]).select(
        "candidate",
        element_at(lit([float(c) for c in grid]), col("candidate")).alias("c_value"),
        *errors_df.columns[1:],
        (col("place") == 1).alias("is_best"),
    )


def run_survival_leaderboard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    trees: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Rank the three classifiers, and publish ``survival_leaderboard`` and ``forest_confusion``."""
    predictions_df = predict_train_and_test(
        read_table(spark, input_dir, "passengers"), trees
    )
    forest_test_df = predictions_df.where(
        (col("model_name") == "forest") & in_split("test")
    )
    tables = {
        "survival_leaderboard": rank_models(predictions_df),
        "forest_confusion": confusion_matrix(forest_test_df),
    }
    return Store(spark, output_dir).replace_all(tables)["survival_leaderboard"]


def run_grid_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    grid: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Tune the balanced model's inverse regularisation strength with stratified cross-validation.

    Publishes ``grid_search``, and ``best_model`` with the best candidate's coefficients refitted on all labelled rows.
    """
    store = Store(spark, output_dir)
    samples_df = _build_fold_samples(
        read_table(spark, input_dir, "passengers"), GRID_SEARCH_FOLDS, stratified=True
    )
    results_df = store.replace("grid_search", grid_search_penalty(samples_df, grid))
    best_c = results_df.where("is_best").first().c_value
    (model,) = fit_logistic(
        samples_df, FEATURE_COLUMNS, "label", [LogisticTask(c=best_c, balanced=True)]
    )
    store.replace("best_model", build_coefficient_table(spark, {f"C={best_c}": model}))
    return results_df


def survival_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the survival classifiers by test accuracy."""
    return run_survival_leaderboard(spark, data_dir, new_scratch_path(spark))


def survival_cross_validation(
    spark: SparkSession, data_dir: str, trees: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Return each classifier's per-fold accuracy, to show how much it varies across splits."""
    return cross_validate(read_table(spark, data_dir, "passengers"), trees)


def survival_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated error of each candidate penalty, flagging the best one."""
    return run_grid_search(spark, data_dir, new_scratch_path(spark))
