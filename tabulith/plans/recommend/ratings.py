"""The user-title rating matrix in long format.

A matrix *cell* is the mean of one user's ratings of one title, from 0 to 5. Titles are matched by exact
string, so different movies with the same title are treated as one item.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, isnotnull, when

from tabulith.operators.joins import skew_aware_join
from tabulith.sources.files import read_csv
from tabulith.sources.folders import path_exists
from tabulith.sources.tables import read_table
from tabulith.sources.workspace import checkpoint

UNTITLED_RATINGS_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"
)
MOVIES_SCHEMA = "movie_id bigint, title string"

# Maps the operators' generic column names to their movie-specific output names.
MOVIE_COLUMN_MAPPING = {
    "user": "user_id",
    "item": "title",
    "neighbour": "neighbour_id",
    "shared_items": "shared_titles",
}


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``ratings`` table or, if ``movies.csv`` exists, join ``ratings.csv`` to it to look up titles."""
    if not path_exists(spark, f"{data_dir}/movies.csv"):
        return read_table(spark, data_dir, "ratings")
    ratings = read_csv(
        spark, f"{data_dir}/ratings.csv", UNTITLED_RATINGS_SCHEMA, multiLine=False
    )
    movies = read_csv(spark, f"{data_dir}/movies.csv", MOVIES_SCHEMA)
    return skew_aware_join(ratings, movies, ["movie_id"], "left")


def _is_valid_rating() -> Column:
    return col("rating").between(0, 5)


def rating_cells(ratings: DataFrame, *aggregates: Column) -> DataFrame:
    """Build the matrix as ``(user, item, rating, *aggregates)``, checkpointed because models read it repeatedly."""
    valid_ratings = ratings.where(isnotnull("title") & _is_valid_rating())
    grouped = valid_ratings.groupBy(
        col("user_id").alias("user"), col("title").alias("item")
    )
    return checkpoint(grouped.agg(avg("rating").alias("rating"), *aggregates))


def impute_ratings(ratings: DataFrame) -> DataFrame:
    """Return every observed user-title pair, imputing missing ratings with the title's mean across users."""
    cells = checkpoint(
        ratings.where(isnotnull("title"))
        .groupBy("user_id", "title")
        .agg(avg(when(_is_valid_rating(), col("rating"))).alias("rating"))
    )
    title_means = cells.groupBy("title").agg(avg("rating").alias("title_mean"))
    return skew_aware_join(cells, title_means, ["title"]).select(
        "user_id",
        "title",
        "rating",
        "title_mean",
        coalesce("rating", "title_mean").alias("filled_rating"),
    )


def rating_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating matrix with missing ratings imputed from title means."""
    return impute_ratings(read_ratings(spark, data_dir))
