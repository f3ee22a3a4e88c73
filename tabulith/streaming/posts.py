"""Streaming ingestion of posts from JSON files.

The ingest job appends through Spark's file sink, whose metadata log gives exactly-once semantics. Read its
table with ``spark.read.parquet``, which honours that log. Malformed lines go to ``rejected_posts``.

Deduplication has two tiers. Spark's state store holds recently seen texts, which removes most duplicates
because reposts come in bursts. The remaining rows are checked against a digest ``archive`` of all stored
texts. This keeps the state bounded while still detecting duplicates that arrive arbitrarily late.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    current_timestamp,
    from_json,
    inline,
    isnotnull,
    isnull,
    sha2,
    trim,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from tabulith.operators.reshape import literal_table
from tabulith.plans.posts.collection import (
    COLLECTION_COLUMNS,
    POST_COLUMNS,
    matching_posts,
)
from tabulith.sources.schemas import INPUT_SCHEMAS
from tabulith.sources.store import Store
from tabulith.sources.workspace import stage
from tabulith.streaming import build_file_stream_reader, with_checkpoint_and_trigger
from tabulith.streaming.archive import DigestArchive

MATCHING_POSTS_TABLE = "matching_posts"
DISTINCT_POSTS_TABLE = "distinct_posts"
REJECTED_POSTS_TABLE = "rejected_posts"
DIGEST_ARCHIVE_NAME = "post_digests"
DEDUP_WINDOW = "1 hour"


def _read_post_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream JSON lines as posts with their ``file_name``. Lines that do not match the schema go in ``bad_line``."""
    lines = (
        build_file_stream_reader(spark, "value string", files_per_batch)
        .text(input_dir)
        .where(trim("value") != "")
    )
    schema = f"{INPUT_SCHEMAS['posts']}, bad_line string"
    record = from_json("value", schema, {"columnNameOfCorruptRecord": "bad_line"})
    # Using a generator expression stops Spark from re-parsing the JSON for each filter.
    return lines.select("_metadata.file_name", inline(array(record)))


def _read_matching_post_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None
) -> DataFrame:
    return matching_posts(
        _read_post_stream(spark, input_dir, files_per_batch).where(isnull("bad_line"))
    )


def _start_append_query(
    df: DataFrame, output_dir: str, table: str, interval: str | None
) -> StreamingQuery:
    writer = with_checkpoint_and_trigger(
        df.writeStream.format("parquet"), output_dir, table, interval
    )
    return writer.start(f"{output_dir}/{table}")


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["clean_text"]
        yield batch.take(pc.index_in(pc.unique(texts), value_set=texts))


def deduplicate_within_window(
    posts: DataFrame, recent: str = DEDUP_WINDOW
) -> DataFrame:
    """Drop rows whose ``clean_text`` was seen recently, and add a ``digest`` column with the text's hash.

    State for a text expires after the duration ``recent``. The watermark uses processing time rather
    than the post's event time, so no row is ever dropped as late.

    Spark does no map-side deduplication before the shuffle of a stream, so duplicates of a viral
    text are first dropped within each task.
    """
    dedup_columns = {
        "digest": unhex(sha2("clean_text", 256)),
        "arrived": current_timestamp(),
    }
    keyed = posts.mapInArrow(_deduplicate_arrow_batches, posts.schema).withColumns(
        dedup_columns
    )
    return (
        keyed.withWatermark("arrived", recent)
        .dropDuplicatesWithinWatermark(["digest"])
        .drop("arrived")
    )


def append_new_posts(store: Store, posts: DataFrame, batch_tag: str) -> None:
    """Append the posts whose text is not stored yet. Idempotent when a batch is replayed after a restart."""
    if (batch := stage(posts)).isEmpty():
        return
    archive = DigestArchive(store, DIGEST_ARCHIVE_NAME)
    new_posts = stage(archive.unseen(batch))
    if not store.has(DISTINCT_POSTS_TABLE, batch_tag):
        store.append(DISTINCT_POSTS_TABLE, new_posts.drop("digest"), batch_tag)
    archive.add(new_posts)


def read_distinct_posts(store: Store) -> DataFrame:
    """Return one post per distinct text, as of the last completed batch."""
    if store.has(DISTINCT_POSTS_TABLE):
        return store.read(DISTINCT_POSTS_TABLE)
    return matching_posts(
        literal_table(store.spark, [], INPUT_SCHEMAS["posts"])
    ).select(*COLLECTION_COLUMNS)


def start_post_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that tags and cleans posts matching a search term and appends them to ``matching_posts``."""
    matches = _read_matching_post_stream(spark, input_dir, files_per_batch)
    return _start_append_query(
        matches.select(*POST_COLUMNS, "hashtag", "clean_text"),
        output_dir,
        MATCHING_POSTS_TABLE,
        interval,
    )


def start_post_dedup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    recent: str = DEDUP_WINDOW,
) -> StreamingQuery:
    """Start a query that appends each cleaned text to ``distinct_posts`` once, across all batches and restarts."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so the tag also includes the query ID.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        append_new_posts(Store(spark, output_dir), batch, f"{query_id}.{batch_id}")

    matches = _read_matching_post_stream(spark, input_dir, files_per_batch).select(
        *COLLECTION_COLUMNS
    )
    writer = deduplicate_within_window(matches, recent).writeStream.foreachBatch(
        write_batch
    )
    return with_checkpoint_and_trigger(
        writer, output_dir, DISTINCT_POSTS_TABLE, interval
    ).start()


def start_reject_capture(
    spark: SparkSession, input_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append malformed lines and their file names to ``rejected_posts``. Run this alongside the other queries."""
    rejected = _read_post_stream(spark, input_dir, None).where(isnotnull("bad_line"))
    return _start_append_query(
        rejected.select("file_name", "bad_line"),
        output_dir,
        REJECTED_POSTS_TABLE,
        interval,
    )


def run_post_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the posts that have arrived since the last run to ``matching_posts``."""
    reject_query = start_reject_capture(spark, input_dir, output_dir)
    start_post_ingest(spark, input_dir, output_dir, files_per_batch).awaitTermination()
    reject_query.awaitTermination()
    return spark.read.parquet(f"{output_dir}/{MATCHING_POSTS_TABLE}")


def run_post_dedup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate the posts that have arrived since the last run and append them to ``distinct_posts``."""
    reject_query = start_reject_capture(spark, input_dir, output_dir)
    start_post_dedup(spark, input_dir, output_dir, files_per_batch).awaitTermination()
    reject_query.awaitTermination()
    return read_distinct_posts(Store(spark, output_dir))
