"""Ingest a delivery of CSV files containing post text, some of which may be corrupt.

Post text contains quotes and line breaks, so one missing quote can change how the rest of a file is parsed.
A corrupt file is therefore rejected in full and reported by name for redelivery, so no rows are silently lost.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull, isnull, length

from tabulith.sources.files import (
    PRESERVE_EMPTY_STRING_OPTIONS,
    require_valid_files,
    validate_csv_files,
)
from tabulith.sources.store import Store

DELIVERY_SCHEMA = "post_id bigint, full_text string"


def summarise_delivery(posts: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per file with its rejection ``reason``, if any, and its load metrics."""
    metrics = {
        "rows_loaded": count("*"),
        "null_texts": count_if(isnull("full_text")),
        "text_length": F.sum(length("full_text")),
    }
    file_stats = posts.groupBy("file_name").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return (
        files.join(file_stats, "file_name", "left")
        .fillna(0, list(metrics))
        .select("file_name", "reason", *metrics)
    )


def run_post_delivery(
    spark: SparkSession, input_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load a directory's valid ``*.csv`` files into ``delivered_posts``, and list the rest in ``refused_files``.

    Writes and returns ``delivery_summary``, which has one row per file. With ``strict``, a corrupt
    file raises a ``CorruptFileError`` naming the file, and nothing is written.
    """
    posts, files = validate_csv_files(
        spark, input_dir, DELIVERY_SCHEMA, **PRESERVE_EMPTY_STRING_OPTIONS
    )
    if strict:
        require_valid_files(files)
    tables = {
        "delivered_posts": posts,
        "refused_files": files.where(isnotnull("reason")),
        "delivery_summary": summarise_delivery(posts, files),
    }
    return Store(spark, output_dir).replace_together(tables)["delivery_summary"]
