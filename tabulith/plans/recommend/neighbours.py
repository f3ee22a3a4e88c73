"""Recommendations from user-based collaborative filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, isnull, least, lit

from tabulith.operators.joins import skew_aware_join
from tabulith.operators.similarity import (
    approximate_neighbours,
    nearest_neighbours,
    similar_pairs,
)
from tabulith.operators.skew import ROWS_PER_TASK
from tabulith.plans.recommend.ratings import (
    MOVIE_COLUMN_MAPPING,
    rating_cells,
    read_ratings,
)
from tabulith.sources.store import Store
from tabulith.sources.workspace import checkpoint, new_scratch_path

NUM_NEIGHBOURS = 5


def predict_from_neighbours(cells: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Predict ratings for each user's unrated items as the similarity-weighted mean of their neighbours' ratings.

    Neighbour ratings and the user's own are range-partitioned by user in one shuffle, with partitions sized
    to fit a task. The result keeps that partitioning, so sorting it by user needs no further shuffle.
    """
    weighted_mean = F.sum(col("rating") * col("similarity")) / F.sum("similarity")
    n_cells = cells.count()
    neighbour_ratings = cells.withColumnRenamed("user", "neighbour")
    candidates = skew_aware_join(
        checkpoint(neighbours), neighbour_ratings, ["neighbour"], row_count=n_cells
    )
    rated_items = cells.select("user", "item", lit(True).alias("own"))
    return (
        candidates.select("user", "item", "rating", "similarity")
        .unionByName(rated_items, allowMissingColumns=True)
        .repartitionByRange(1 + (1 + NUM_NEIGHBOURS) * n_cells // ROWS_PER_TASK, "user")
        .groupBy("user", "item")
        .agg(
            # Clamp the mean so floating-point error cannot push it outside the range of its input ratings.
            greatest(F.min("rating"), least(weighted_mean, F.max("rating"))).alias(
                "predicted"
            ),
            count("*").cast("int").alias("neighbours"),
            F.max("own").alias("own"),
        )
        .where(isnull("own"))
        .drop("own")
    )


def _read_rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_cells(read_ratings(spark, data_dir))


def run_neighbour_predictions(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Predict ratings for unrated titles, and write ``neighbour_predictions`` sorted by user, highest first."""
    cells = _read_rating_cells(spark, input_dir)
    predictions = predict_from_neighbours(
        cells, nearest_neighbours(cells, NUM_NEIGHBOURS)
    )
    sorted_df = predictions.orderBy(
        "user", desc("predicted"), "item"
    ).withColumnsRenamed(MOVIE_COLUMN_MAPPING)
    return Store(spark, output_dir).replace("neighbour_predictions", sorted_df)


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cosine similarity of every pair of users with a rated title in common."""
    return similar_pairs(_read_rating_cells(spark, data_dir)).withColumnsRenamed(
        MOVIE_COLUMN_MAPPING
    )


def nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five nearest neighbours."""
    neighbours = nearest_neighbours(_read_rating_cells(spark, data_dir), NUM_NEIGHBOURS)
    return neighbours.select(
        "user", "place", "neighbour", "similarity"
    ).withColumnsRenamed(MOVIE_COLUMN_MAPPING)


def nearest_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five approximate nearest neighbours, at a cost that scales linearly."""
    neighbours = approximate_neighbours(
        _read_rating_cells(spark, data_dir), NUM_NEIGHBOURS
    )
    return neighbours.select(
        "user", "place", "neighbour", "similarity"
    ).withColumnsRenamed(MOVIE_COLUMN_MAPPING)


def neighbour_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted ratings for unrated titles that their five nearest neighbours have rated."""
    return run_neighbour_predictions(spark, data_dir, new_scratch_path(spark))
