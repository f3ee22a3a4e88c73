"""Logistic regression, decision tree and random forest models of survival.

The features have low cardinality, so any number of passengers reduces to a few thousand distinct samples
(*cases*). The logistic models and the tree are fitted on these, weighted by passenger count. The forest
resamples individual passengers.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit, xxhash64

from tabulith.functions.draws import holdout_split
from tabulith.operators.constraints import ConstraintError, any_null
from tabulith.operators.linear import LinearModel
from tabulith.operators.logistic import LogisticTask, fit_logistic, probability
from tabulith.operators.reshape import literal_table
from tabulith.operators.sparse_trees import (
    Trees,
    fit_forest,
    fit_tree,
    with_class_shares,
    with_entries,
)
from tabulith.operators.trees import Growth, TreeSettings
from tabulith.plans.survival.features import (
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    FillValues,
    encode,
    is_labelled,
)
from tabulith.session import run_concurrently
from tabulith.sources.store import Store
from tabulith.sources.tables import read_table
from tabulith.sources.workspace import checkpoint, new_scratch_path

SEED = 42
TEST_FRACTION = 0.25
DEFAULT_TREE_SETTINGS = TreeSettings(
    tree=Growth(depth=8), forest=Growth(depth=8), forest_size=50
)


def build_weighted_samples(
    features_df: DataFrame, *group_by: str | Column, training: Column | None = None
) -> DataFrame:
    """Return the distinct labelled feature rows per group, with their passenger count as ``weight``.

    Raises if any feature is null, or if the ``training`` predicate is given and matches no samples.
    """
    grouped = features_df.where(is_labelled()).groupBy(
        *group_by, *FEATURE_COLUMNS, col(LABEL_COLUMN).alias("label")
    )
    counts_df = grouped.agg(count("*").alias("weight"))
    samples_df = checkpoint(counts_df.sortWithinPartitions(*counts_df.columns))
    training_check = lit(True) if training is None else bool_or(training)
    has_null_features, has_training_rows = samples_df.agg(
        bool_or(any_null(FEATURE_COLUMNS)), training_check
    ).first()
    if has_null_features:
        raise ConstraintError("Some passengers still lack a feature after filling.")
    if not has_training_rows:
        raise ValueError("There are no labelled passengers to train on.")
    return samples_df.withColumn("row_key", xxhash64(*counts_df.columns))


def in_split(split_name: str) -> Column:
    """Return a predicate that selects the named split from the output of ``split_passengers``."""
    return col("split_name") == split_name


def split_passengers(passengers_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all passengers' features with a ``split_name``, imputed from the training set, and the weighted samples."""
    split_df = passengers_df.withColumn(
        "split_name",
        holdout_split(is_labelled(), ["passenger_id"], TEST_FRACTION, SEED),
    )
    features_df = encode(
        split_df,
        FillValues.learn(split_df.where(in_split("train"))),
        keep=["split_name"],
    )
    return features_df, build_weighted_samples(
        features_df, "split_name", training=in_split("train")
    )


def fit_trees(model_name: str, cases: DataFrame, trees: TreeSettings) -> Trees:
    """Fit a decision tree if ``model_name`` is 'tree', otherwise a random forest."""
    train_df = with_entries(cases, FEATURE_COLUMNS)
    return (
        fit_tree(train_df, 2, trees)
        if model_name == "tree"
        else fit_forest(train_df, 2, len(FEATURE_COLUMNS), trees)
    )


def predict_probability(model: Trees, df: DataFrame, output_col: str) -> DataFrame:
    """Add the survival probability predicted by a tree or forest as ``output_col``."""
    return (
        with_class_shares(model, with_entries(df, FEATURE_COLUMNS), output_col)
        .withColumn(output_col, col(output_col)[1])
        .drop("entries")
    )


def predict_label(probability_col: str) -> Column:
    """Return 1 where the survival probability exceeds 0.5, otherwise 0."""
    return (col(probability_col) > 0.5).cast("int")


def build_coefficient_table(
    spark: SparkSession, models: Mapping[str, LinearModel | None]
) -> DataFrame:
    """Build a table of the named coefficients and intercept of each logistic model."""
    rows = [
        (name, *term)
        for name, model in models.items()
        if model
        for term in model.terms.items()
    ]
    return literal_table(
        spark, rows, "model_name string, term string, coefficient double"
    )


def predict_survival(
    passengers_df: DataFrame, trees: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Score every passenger with a tree and a forest fitted on 75% of the labelled rows."""
    features_df, samples_df = split_passengers(passengers_df)
    fit_model = partial(
        fit_trees, cases=samples_df.where(in_split("train")), trees=trees
    )
    tree, forest = run_concurrently(
        samples_df.sparkSession, fit_model, ["tree", "forest"]
    )
    scored_df = predict_probability(tree, features_df, "tree_probability")
    return predict_probability(forest, scored_df, "forest_probability").select(
        "passenger_id",
        "split_name",
        predict_label("tree_probability").alias("tree_predicted"),
        predict_label("forest_probability").alias("forest_predicted"),
        "forest_probability",
    )


def run_logistic_scores(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Fit a plain and a class-balanced model, and publish ``logistic_coefficients`` and ``logistic_scores``."""
    passengers_df = read_table(spark, input_dir, "passengers")
    features_df = encode(
        passengers_df, FillValues.learn(passengers_df.where(is_labelled()))
    )
    tasks = [LogisticTask(), LogisticTask(balanced=True)]
    plain_model, balanced_model = fit_logistic(
        build_weighted_samples(features_df), FEATURE_COLUMNS, "label", tasks
    )
    scores_df = features_df.select(
        "passenger_id",
        probability(plain_model).alias("probability"),
        probability(balanced_model).alias("balanced_probability"),
    )
    tables = {
        "logistic_scores": scores_df.withColumn(
            "predicted", predict_label("probability")
        ),
        "logistic_coefficients": build_coefficient_table(
            spark, {"plain": plain_model, "balanced": balanced_model}
        ),
    }
    return Store(spark, output_dir).replace_all(tables)["logistic_scores"]


def survival_predictions(
    spark: SparkSession, data_dir: str, trees: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Return the tree and forest predictions for every passenger."""
    return predict_survival(read_table(spark, data_dir, "passengers"), trees)


def survival_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's survival probability under the plain and class-balanced logistic models."""
    return run_logistic_scores(spark, data_dir, new_scratch_path(spark))
