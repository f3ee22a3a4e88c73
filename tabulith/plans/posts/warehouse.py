"""Load the post collection into the warehouse table that dashboards query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from tabulith.plans.posts.collection import (
    COLLECTION_TABLE,
    COLLECTION_COLUMNS,
    run_post_collection,
)
from tabulith.sources.database import Database
from tabulith.sources.store import Store
from tabulith.sources.workspace import new_scratch_path

WAREHOUSE_TABLE = "warehouse_posts"


def build_warehouse_rows(collection: DataFrame) -> DataFrame:
    """Add the fixed-width primary key ``text_key`` and the reporting date ``posted_on`` to the collection."""
    return collection.select(
        sha2("clean_text", 256).alias("text_key"),
        col("created_at").cast("date").alias("posted_on"),
        *COLLECTION_COLUMNS,
    )


def run_warehouse_transfer(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    database: Database | None = None,
) -> DataFrame:
    """Incrementally load new posts from the store in ``input_dir`` into ``warehouse_posts``.

    The table is also registered as a temporary view of the same name. If ``database`` is given, missing
    rows are inserted into its table of that name too. The load is idempotent.
    """
    incoming = build_warehouse_rows(Store(spark, input_dir).read(COLLECTION_TABLE))
    warehouse = Store(spark, output_dir)
    if warehouse.has(WAREHOUSE_TABLE):
        incoming = incoming.join(
            warehouse.read(WAREHOUSE_TABLE), "text_key", "left_anti"
        )
    warehouse.append(WAREHOUSE_TABLE, incoming)
    table = warehouse.read(WAREHOUSE_TABLE)
    table.createOrReplaceTempView(WAREHOUSE_TABLE)
    if database is not None:
        database.insert_missing(WAREHOUSE_TABLE, table, "text_key")
    return table


def post_warehouse_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the post collection, load it into the warehouse table and return that table."""
    collection_dir = new_scratch_path(spark)
    run_post_collection(spark, data_dir, collection_dir)
    return run_warehouse_transfer(spark, collection_dir, new_scratch_path(spark))
