"""Recommendations from a matrix factorisation model that is fitted once and saved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, year

from tabulith.operators.factorization import Factorization, factorize, fold_in
from tabulith.operators.recommendation import recommend
from tabulith.operators.reshape import union_by_name
from tabulith.plans.recommend.ratings import (
    MOVIE_COLUMN_MAPPING,
    rating_cells,
    read_ratings,
)
from tabulith.sources.store import Store
from tabulith.sources.workspace import checkpoint, new_scratch_path

NUM_RECOMMENDATIONS = 10
NEW_USER_CUTOFF_YEAR = 2023
MODEL_TABLES = ("user_factors", "title_factors")


def fit_and_save(store: Store, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Factorise the rating matrix, and write ``user_factors`` and ``title_factors`` with their means."""
    return tuple(
        store.replace_together(dict(zip(MODEL_TABLES, factorize(cells)))).values()
    )


def _recommend_top_titles(
    user_factors: DataFrame, title_factors: DataFrame, cells: DataFrame
) -> DataFrame:
    top_titles = recommend(user_factors, title_factors, cells, NUM_RECOMMENDATIONS)
    return top_titles.select("user", "place", "item", "score").withColumnsRenamed(
        MOVIE_COLUMN_MAPPING
    )


def recommend_to_new_users(store: Store, cells: DataFrame) -> DataFrame:
    """Recommend ten unrated titles to each user in ``cells``, using the saved model without refitting it."""
    _, title_factors = store.read_together(MODEL_TABLES)
    return _recommend_top_titles(
        checkpoint(fold_in(cells, title_factors, Factorization.rank)),
        title_factors,
        cells,
    )


def split_by_first_rating(
    ratings: DataFrame, cutoff_year: int
) -> tuple[DataFrame, DataFrame]:
    """Split the rating matrix into users whose first rating predates ``cutoff_year`` and all other users."""
    cells = rating_cells(
        ratings, bool_or(year("rated_at") < cutoff_year).alias("early")
    )
    user_flags = cells.groupBy("user").agg(bool_or("early").alias("early"))
    flagged = checkpoint(cells.drop("early").join(user_flags, "user"))
    return flagged.where("early").drop("early"), flagged.where("NOT early").drop(
        "early"
    )


def run_recommendations(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Fit and save the model, and write each user's top ten unrated titles to ``recommendations``."""
    store = Store(spark, output_dir)
    cells = rating_cells(read_ratings(spark, input_dir))
    return store.replace(
        "recommendations", _recommend_top_titles(*fit_and_save(store, cells), cells)
    )


def run_new_user_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    new_ratings: DataFrame | None = None,
) -> DataFrame:
    """Fit and save the model on existing users, and write ``new_user_recommendations`` for new users.

    If ``new_ratings`` is omitted, new users are those in the input whose first rating is from 2023 or later.
    """
    store = Store(spark, output_dir)
    ratings = read_ratings(spark, input_dir)
    if new_ratings is None:
        training_cells, new_user_cells = split_by_first_rating(
            ratings, NEW_USER_CUTOFF_YEAR
        )
    else:
        training_cells = rating_cells(ratings)
        new_user_cells = rating_cells(new_ratings)
    fit_and_save(store, training_cells)
    return store.replace(
        "new_user_recommendations", recommend_to_new_users(store, new_user_cells)
    )


def run_newcomer_scoring(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Score the input users with the model saved in ``output_dir``, and write ``new_user_recommendations``."""
    store = Store(spark, output_dir)
    cells = rating_cells(read_ratings(spark, input_dir))
    return store.replace(
        "new_user_recommendations", recommend_to_new_users(store, cells)
    )


def rating_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five non-negative latent factors for each user and each title."""
    cells = rating_cells(read_ratings(spark, data_dir))
    user_factors, title_factors = fit_and_save(
        Store(spark, new_scratch_path(spark)), cells
    )
    return union_by_name(
        df.select(
            lit(side).alias("side"),
            col(key).cast("string").alias("entity"),
            "cells",
            "factors",
        )
        for side, df, key in (
            ("user", user_factors, "user"),
            ("title", title_factors, "item"),
        )
    )


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten unrated titles with the highest predicted score for each user."""
    return run_recommendations(spark, data_dir, new_scratch_path(spark))


def new_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten unrated titles for each new user, from a model trained only on earlier users."""
    return run_new_user_recommendations(spark, data_dir, new_scratch_path(spark))
