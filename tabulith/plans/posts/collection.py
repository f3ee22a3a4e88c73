"""Build a collection of posts deduplicated by cleaned text.

``flatten_posts`` and ``matching_posts`` support both streaming and batch DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, element_at, isnotnull, lit

from tabulith.functions.text import clean_post, first_matching_phrase_index
from tabulith.operators.ordering import first_per_group
from tabulith.sources.store import Store
from tabulith.sources.tables import read_table, spread

# Search terms in priority order. A post that matches several is assigned to the first.
SEARCH_TERMS = (
    "#globalwarming",
    "#climatechange",
    "#climatechangeisreal",
    "#climateaction",
    "#climatechangehoax",
    "#climatedeniers",
    "#climatechangeisfalse",
    "#globalwarminghoax",
    "#climatechangenotreal",
    "climate change",
    "global warming",
)

COLLECTION_TABLE = "post_collection"
POST_COLUMNS = ["post_id", "created_at", "username", "userlocation", "followers"]
COLLECTION_COLUMNS = ["clean_text", "hashtag", *POST_COLUMNS]


def flatten_posts(posts: DataFrame) -> DataFrame:
    """Flatten the ``author`` struct into top-level columns and add ``clean_text``."""
    return posts.withColumns(
        {
            "username": col("author.screen_name"),
            "userlocation": col("author.user_location"),
            "followers": col("author.followers_count"),
            "clean_text": clean_post("full_text"),
        }
    )


def matching_posts(
    posts: DataFrame, terms: Sequence[str] = SEARCH_TERMS, language: str = "en"
) -> DataFrame:
    """Return flattened posts in ``language`` that match a term, adding it as ``hashtag`` with its ``term_no``."""
    return (
        flatten_posts(posts.where(col("lang") == language))
        .withColumn("term_no", first_matching_phrase_index("full_text", terms))
        .where(isnotnull("term_no"))
        .withColumn("hashtag", element_at(lit(list(terms)), col("term_no")))
    )


def collect_posts(posts: DataFrame, terms: Sequence[str] = SEARCH_TERMS) -> DataFrame:
    """Deduplicate matching posts by cleaned text, preferring the first term, then newest post, then earliest fetch."""
    matched = matching_posts(posts, terms).withColumn(
        "newest_first", bitwise_not("post_id")
    )
    sort_keys = ["term_no", "newest_first", "collected_on", *POST_COLUMNS, "hashtag"]
    return first_per_group(matched, ["clean_text"], sort_keys).select(
        *COLLECTION_COLUMNS
    )


def merge_posts(store: Store, posts: DataFrame) -> DataFrame:
    """Append matching ``posts`` whose text is not yet in the collection; existing rows are never updated.

    Returns the full collection, with ``inserted`` set to true on new rows. The merge is idempotent,
    so an interrupted run can be retried safely.
    """
    incoming = collect_posts(posts)
    existing = (
        store.read(COLLECTION_TABLE)
        if store.has(COLLECTION_TABLE)
        else incoming.limit(0)
    )
    inserted = store.append(
        COLLECTION_TABLE, incoming.join(existing, "clean_text", "left_anti")
    )
    return existing.withColumn("inserted", lit(False)).unionByName(
        inserted.withColumn("inserted", lit(True))
    )


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "posts"))


def run_post_collection(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Filter raw posts by search term, deduplicate them and overwrite ``post_collection``."""
    return Store(spark, output_dir).replace(
        COLLECTION_TABLE, collect_posts(_read_posts(spark, input_dir))
    )


def run_post_merge(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Filter and deduplicate newly landed posts, and append those with new text to ``post_collection``."""
    return merge_posts(Store(spark, output_dir), _read_posts(spark, input_dir))


def post_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts flattened, with mentions, hash signs, repost markers, links and symbols removed."""
    return flatten_posts(_read_posts(spark, data_dir)).select(
        *POST_COLUMNS, "clean_text"
    )
