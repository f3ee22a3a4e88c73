"""Training and evaluation of six regression models for hourly demand."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from tabulith.functions.draws import md5_prefix_below, random_normal, holdout_split
from tabulith.operators.distributions import kernel_density
from tabulith.operators.linear import Regression, fit_quadratic
from tabulith.operators.metrics import metric_for_split, regression_metrics
from tabulith.operators.ordering import add_duplicate_index, rank_small_table
from tabulith.operators.reshape import literal_table
from tabulith.operators.trees import (
    Growth,
    TreeSettings,
    fit_forest_regressor,
    fit_tree_regressor,
    in_leaf_order,
    predict,
    with_features,
)
from tabulith.plans.demand.rentals import (
    FEATURES,
    TARGET,
    derive_features,
    read_rentals,
)
from tabulith.session import run_actions_concurrently
from tabulith.sources.store import Store
from tabulith.sources.tables import spread
from tabulith.sources.workspace import checkpoint, new_scratch_path

SEED = 42
RIDGE_ALPHA = 0.1
LASSO_ALPHA = 0.01
NOISE_STDDEV = 0.5
TREE_SETTINGS = TreeSettings(
    tree=Growth(depth=12, min_leaf_rows=5), forest=Growth(depth=12, min_leaf_rows=5)
)

# Minimum value range for a density curve. Excludes constant fits that vary only by rounding error.
MIN_CURVE_SPAN = 1e-6

HOUR_COLUMNS = ["station_id", "ts", TARGET]
MODELS = ["linear", "polynomial", "ridge", "lasso", "tree", "forest"]


def filter_usable_hours(rentals: DataFrame) -> DataFrame:
    """Return the hourly records with no missing features."""
    return derive_features(rentals).where("usable").select(*HOUR_COLUMNS, *FEATURES)


def train_test_split_hours(rentals: DataFrame, test_fraction: float) -> DataFrame:
    """Return the usable hourly records with a deterministic ``split_name`` and ``row_key``.

    Rentals have no primary key, so ``row_key`` hashes a row's values and its index among duplicates.
    """
    hourly_df = add_duplicate_index(filter_usable_hours(rentals), "copy_no")
    keyed_df = hourly_df.withColumn("row_key", xxhash64(*hourly_df.columns)).drop(
        "copy_no"
    )
    return checkpoint(
        keyed_df.withColumn(
            "split_name",
            holdout_split(isnotnull(TARGET), ["row_key"], test_fraction, SEED),
        )
    )


def _training_rows(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.where(col("split_name") == "train")


def _null_prediction() -> Column:
    return lit(None).cast("double")


def _with_tree_predictions(hourly_df: DataFrame, trees: TreeSettings) -> DataFrame:
    """Add ``tree`` and ``forest`` prediction columns from models fitted on the training split."""
    features_df = with_features(spread(hourly_df, "row_key"), FEATURES)
    train_df = _training_rows(features_df).select(
        "row_key", "features", col(TARGET).alias("label")
    )
    if train_df.isEmpty():
        return hourly_df.withColumns(
            {"tree": _null_prediction(), "forest": _null_prediction()}
        )
    tree, forest = run_actions_concurrently(
        hourly_df.sparkSession,
        lambda: fit_tree_regressor(train_df, trees),
        lambda: fit_forest_regressor(train_df, trees),
    )
    return predict(
        forest, predict(tree, in_leaf_order(tree, features_df), "tree"), "forest"
    ).drop("features")


def penalised_coefficients(rentals: DataFrame) -> DataFrame:
    """Fit ridge and lasso models and return their coefficients and final objective values."""
    regression = Regression.summarise(
        filter_usable_hours(rentals).where(isnotnull(TARGET)), FEATURES, TARGET
    )
    fits = (
        {"ridge": regression.ridge(RIDGE_ALPHA), "lasso": regression.lasso(LASSO_ALPHA)}
        if regression
        else {}
    )
    rows = [
        (name, term, coefficient, regression.rows, objective)
        for name, (model, objective) in fits.items()
        for term, coefficient in model.terms.items()
    ]
    schema = "model_name string, term string, coefficient double, fitted_rows bigint, objective double"
    return literal_table(rentals.sparkSession, rows, schema)


def actual_and_fitted_densities(rentals: DataFrame) -> DataFrame:
    """Estimate the densities of 'actual' and 'fitted' demand for the linear model on a 20% holdout set."""
    hourly_df = filter_usable_hours(rentals).where(isnotnull(TARGET))
    is_holdout = md5_prefix_below(
        concat_ws(" ", "station_id", col("ts").cast("string").substr(1, 19)), "33"
    )
    regression = Regression.summarise(hourly_df.where(~is_holdout), FEATURES, TARGET)
    fitted = (
        greatest(regression.least_squares().predict(), lit(0.0))
        if regression
        else _null_prediction()
    )
    test_df = hourly_df.where(is_holdout & lit(regression is not None))
    series = test_df.select(col(TARGET).alias("actual"), fitted.alias("fitted"))
    densities = kernel_density(
        checkpoint(series), series.columns, min_span=MIN_CURVE_SPAN
    )
    return densities.withColumnRenamed("column_name", "series")


def polynomial_forecast(rentals: DataFrame) -> DataFrame:
    """Fit a quadratic model to the target plus Gaussian noise (25% holdout) and predict every usable hour."""
    noisy_count = col(TARGET) + NOISE_STDDEV * random_normal(["row_key"], SEED)
    hourly_df = train_test_split_hours(rentals, 0.25).withColumn(
        "noisy_count", noisy_count
    )
    model = fit_quadratic(_training_rows(hourly_df), FEATURES, "noisy_count")
    predicted = model.predict() if model else _null_prediction()
    return hourly_df.select(
        *HOUR_COLUMNS, "split_name", "noisy_count", predicted.alias("predicted")
    )


def tree_forecast(rentals: DataFrame, trees: TreeSettings = TREE_SETTINGS) -> DataFrame:
    """Fit a regression tree and a random forest (20% holdout) and predict every usable hour."""
    return _with_tree_predictions(train_test_split_hours(rentals, 0.2), trees).select(
        *HOUR_COLUMNS,
        "split_name",
        col("tree").alias("tree_predicted"),
        col("forest").alias("forest_predicted"),
    )


def rank_models(rentals: DataFrame, trees: TreeSettings = TREE_SETTINGS) -> DataFrame:
    """Fit all six models on an 80/20 train/test split of the labelled hours and rank them by test RMSE."""
    hourly_df = train_test_split_hours(rentals.where(isnotnull(TARGET)), 0.2)
    train_df = _training_rows(hourly_df)
    regression, quadratic, tree_predictions = run_actions_concurrently(
        hourly_df.sparkSession,
        lambda: Regression.summarise(train_df, FEATURES, TARGET),
        lambda: fit_quadratic(train_df, FEATURES, TARGET),
        lambda: _with_tree_predictions(hourly_df, trees),
    )
    if regression is None:
        raise ValueError("There are no usable, labelled hours to train on.")
    predictions = tree_predictions.withColumns(
        {
            "linear": greatest(regression.least_squares().predict(), lit(0.0)),
            "polynomial": quadratic.predict(),
            "ridge": regression.ridge(RIDGE_ALPHA)[0].predict(),
            "lasso": regression.lasso(LASSO_ALPHA)[0].predict(),
        }
    ).unpivot(["split_name", TARGET], MODELS, "model_name", "predicted")

    metrics = (
        regression_metrics(
            predictions, TARGET, "predicted", ["model_name", "split_name"]
        )
        .groupBy("model_name")
        .agg(
            F.sum("n").alias("labelled_rows"),
            coalesce(metric_for_split("test", "n"), lit(0)).alias("test_rows"),
            metric_for_split("train", "r2"),
            *[metric_for_split("test", metric) for metric in ("r2", "rmse", "rmsle")],
        )
    )
    return rank_small_table(metrics, ["test_rmse", "model_name"]).select(
        "model_name", "place", *metrics.columns[1:]
    )


def run_linear_forecast(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Fit the least-squares baseline and publish ``linear_coefficients`` and ``linear_forecast``."""
    hourly_df = filter_usable_hours(read_rentals(spark, input_dir))
    regression = Regression.summarise(
        hourly_df.where(isnotnull(TARGET)), FEATURES, TARGET
    )
    model = regression.least_squares() if regression else None
    predicted = greatest(model.predict(), lit(0.0)) if model else _null_prediction()
    coefficients = list(model.terms.items()) if model else []
    tables = {
        "linear_coefficients": literal_table(
            spark, coefficients, "term string, coefficient double"
        ),
        "linear_forecast": hourly_df.select(
            *HOUR_COLUMNS, predicted.alias("predicted")
        ),
    }
    return Store(spark, output_dir).replace_all(tables)["linear_forecast"]


def run_demand_leaderboard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    trees: TreeSettings = TREE_SETTINGS,
) -> DataFrame:
    """Rank the demand models and publish ``demand_leaderboard``, plus data quality counts in ``rental_usability``."""
    rentals = read_rentals(spark, input_dir)
    quality_counts = derive_features(rentals).agg(
        count("*").alias("rows_read"),
        count_if(~col("usable")).alias("unusable_rows"),
        count_if(col("usable") & isnull(TARGET)).alias("unlabelled_rows"),
    )
    tables = {
        "demand_leaderboard": rank_models(rentals, trees),
        "rental_usability": quality_counts,
    }
    return Store(spark, output_dir).replace_all(tables)["demand_leaderboard"]


def demand_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear baseline's prediction for every usable hour, clipped at 0."""
    return run_linear_forecast(spark, data_dir, new_scratch_path(spark))


def demand_penalised_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge and lasso coefficients for each feature."""
    return penalised_coefficients(read_rentals(spark, data_dir))


def demand_polynomial_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quadratic model's prediction for every usable hour."""
    return polynomial_forecast(read_rentals(spark, data_dir))


def demand_fit_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return density curves comparing the linear model's predictions with actual demand."""
    return actual_and_fitted_densities(read_rentals(spark, data_dir))


def demand_tree_forecast(
    spark: SparkSession, data_dir: str, trees: TreeSettings = TREE_SETTINGS
) -> DataFrame:
    """Return the regression tree and random forest predictions for every usable hour."""
    return tree_forecast(read_rentals(spark, data_dir), trees)


def demand_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand models ranked by test RMSE."""
    return run_demand_leaderboard(spark, data_dir, new_scratch_path(spark))
