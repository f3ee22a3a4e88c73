"""Write pages to WARC archives, deduplicated with revisit records, and read them back through a capture index.

An archive folder contains ``records/*.warc.gz``, ``index/*.cdx.gz``, and two Parquet tables that act as
manifests: ``captures`` lists the committed record files, and ``shards``, which is written last, lists
the committed index files. Files left by failed task attempts appear in neither and are never read.
"""

import hashlib
import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    format_string,
    isnotnull,
    lit,
    nullif,
    sha1,
    spark_partition_id,
    split,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabulith.functions import ColumnOrName, as_column
from tabulith.llm.capture_index import BLOCK_LINES, IndexReader, url_key, write_index
from tabulith.llm.frames import join_lookup, null_to_empty, materialize
from tabulith.llm.texts import slice_by_bytes
from tabulith.llm.warc_records import (
    SharedFiles,
    compress,
    build_warcinfo_record,
    build_page_record,
    parse_record,
    parse_payload_digest,
)
from tabulith.operators.batches import repartition_for_compute
from tabulith.sources.folders import get_qualified_uri

MIN_REVISIT_BYTES = 1000
MAX_FILE_BYTES = 10**9

_CAPTURE_SCHEMA = "key string, digest string, original_key string, file string, offset bigint, length bigint"
_BLOCK_SCHEMA = "prefix string, file string, offset bigint, length bigint"
_PAGE_SCHEMA = """prefix string, page_id bigint, uri string, record_type string, refers_to bigint, payload_digest string,
    payload binary"""
_BATCH_BYTES = 2**22


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_file_bytes: int = MAX_FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to a new folder and build the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    becomes the response record and the others become revisit records that refer to it. Records are
    timestamped with ``captured_at``, which defaults to the current time.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``; spaces and control
    characters in URLs are percent-encoded. Null ids sort lowest, and ties are broken by URL.
    Duplicate rows produce duplicate records of the same type. A page is never split, even if it exceeds
    ``max_file_bytes``. Other columns are ignored, and an empty input produces an empty archive.

    Record and index files are written through Arrow, using its URI schemes and credentials rather than
    Hadoop's. If Arrow cannot access the folder, the call fails before any page is read.
    """
    spark = pages.sparkSession
    folder_uri = get_qualified_uri(pages.sparkSession, folder)
    SharedFiles(folder_uri).make_folder()
    payload = null_to_empty("html").cast("binary")
    payloads_df = pages.select(
        col("page_id").cast("bigint"),
        _target_uri("url").alias("uri"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    page_ref = struct("page_id", "uri")
    dedup_candidates_df = payloads_df.where(F.length("payload") >= min_revisit_bytes)
    digest_groups_df = dedup_candidates_df.groupBy("digest").agg(
        F.max(page_ref).alias("original"), count("*").alias("pages")
    )
    with_original_df = join_lookup(
        payloads_df,
        materialize(digest_groups_df.where("pages > 1").drop("pages")),
        "left",
    )
    records_df = with_original_df.withColumn(
        "original", when(col("original") != page_ref, col("original"))
    ).withColumns(
        {
            "key": _key("uri", "page_id"),
            "original_key": when(
                isnotnull("original"), _key("original.uri", "original.page_id")
            ),
        }
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_records, folder_uri=folder_uri, date=date, max_file_bytes=max_file_bytes
    )
    _map_partition_rows(records_df, write_partition, _CAPTURE_SCHEMA).write.parquet(
        f"{folder}/captures"
    )
    captures_df = spark.read.schema(_CAPTURE_SCHEMA).parquet(f"{folder}/captures")
    index_entries_df = captures_df.select(
        "key", to_json(struct(*captures_df.columns[1:])).alias("entry")
    )
    shards_df = write_index(index_entries_df, folder_uri, block_lines).withColumn(
        "number", spark_partition_id()
    )
    shards_df.write.parquet(f"{folder}/shards")


def read_archive(requests: DataFrame, folder: str) -> DataFrame:
    """Fetch the captures whose index key starts with a request's ``prefix``, reading only their byte ranges.

    Build prefixes with ``page_prefix``, ``url_prefix`` or ``host_prefix``; an empty prefix matches
    everything. Returns one row per distinct prefix and capture, with ``prefix``, ``page_id``, ``uri``,
    ``record_type``, ``refers_to`` (the page id of a revisit's response), ``payload_digest`` and ``payload``.
    A revisit's payload is read from its response record. A digest mismatch raises an error. A null prefix
    matches nothing. A prefix with many captures is distributed across tasks by index block.
    """
    spark = requests.sparkSession
    # Safe to collect: there is one shard per task of the index sort, and shard keys have a bounded length.
    shard_rows = sorted(
        spark.read.parquet(f"{folder}/shards").collect(), key=lambda shard: shard.number
    )
    shards_bc = spark.sparkContext.broadcast([shard[:4] for shard in shard_rows])
    archive_kwargs = {
        "folder_uri": get_qualified_uri(spark, folder),
        "shards": shards_bc,
    }
    prefixes_df = (
        requests.select("prefix")
        .dropna()
        .distinct()
        .repartitionByRange("prefix")
        .sortWithinPartitions("prefix")
    )
    blocks_df = _map_partition_rows(
        prefixes_df, partial(_find_blocks, **archive_kwargs), _BLOCK_SCHEMA
    )
    sorted_blocks_df = repartition_for_compute(
        blocks_df, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    return _map_partition_rows(
        sorted_blocks_df, partial(_fetch_captures, **archive_kwargs), _PAGE_SCHEMA
    )


def page_prefix(url: ColumnOrName, page_id: ColumnOrName) -> Column:
    """Return the index key prefix that matches the capture of a single page."""
    return _key(_target_uri(url), page_id)


def url_prefix(url: ColumnOrName) -> Column:
    """Return the index key prefix that matches all captures of a URL after canonicalization."""
    return concat(url_key(_target_uri(url)), lit(" "))


def host_prefix(host: ColumnOrName) -> Column:
    """Return the index key prefix that matches all captures of a host."""
    return url_key(host)


def _key(uri: ColumnOrName, page_id: ColumnOrName) -> Column:
    return concat(
        url_key(uri),
        lit(" "),
        coalesce(as_column(page_id).cast("string"), lit("-")),
        lit(" "),
    )


def _target_uri(url: ColumnOrName) -> Column:
    """Sanitize a URL so it is safe to use in a header line or an index key."""
    url = coalesce(nullif(as_column(url), lit("")), lit("about:blank"))
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def percent_encode(char: Column) -> Column:
        return when(
            char.rlike(unsafe_pattern), format_string("%%%02X", F.ascii(char))
        ).otherwise(char)

    return when(
        url.rlike(unsafe_pattern),
        array_join(transform(split(url, ""), percent_encode), ""),
    ).otherwise(url)


def _map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as dicts, using size-bounded Arrow batches for input and output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            largest_column = (
                batch["payload"] if "payload" in batch.column_names else batch["prefix"]
            )
            for row_slice in slice_by_bytes(largest_column, _BATCH_BYTES):
                yield from batch[row_slice].to_pylist()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffered_bytes += 1024 + len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _write_records(
    pages: Iterator[dict], folder_uri: str, date: str, max_file_bytes: int
) -> Iterator[dict]:
    """Write a partition's records to new WARC files and yield the location of each record."""
    files = SharedFiles(folder_uri)
    for first_page in pages:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        with files.create(f"records/{file_name}") as file:
            offset = file.write(compress(build_warcinfo_record(file_name, date)))
            for page in itertools.chain([first_page], pages):
                length = file.write(compress(build_page_record(page, date)))
                location = {
                    "file": f"records/{file_name}",
                    "offset": offset,
                    "length": length,
                }
                yield {
                    field: page[field] for field in ("key", "digest", "original_key")
                } | location
                offset += length
                if offset >= max_file_bytes:
                    break


def _find_blocks(
    requests: Iterable[dict], folder_uri: str, shards: Broadcast
) -> Iterator[dict]:
    with SharedFiles(folder_uri) as files:
        index = IndexReader(files, shards.value)
        for request in requests:
            for file_name, offset, length in index.blocks(request["prefix"]):
                yield request | {"file": file_name, "offset": offset, "length": length}


def _fetch_captures(
    requests: Iterable[dict], folder_uri: str, shards: Broadcast
) -> Iterator[dict]:
    with SharedFiles(folder_uri) as files:
        index = IndexReader(files, shards.value)
        for request in requests:
            for capture in index.entries(_byte_range(request), request["prefix"]):
                headers, payload = parse_record(
                    files.read_member(*_byte_range(capture))
                )
                if headers["WARC-Type"] == "revisit":
                    _, payload = parse_record(
                        files.read_member(
                            *_byte_range(_resolve_revisit(capture, index))
                        )
                    )
                digest = hashlib.sha1(payload).hexdigest()
                if digest != parse_payload_digest(headers):
                    raise ValueError(
                        f"The payload of record {headers['WARC-Record-ID']} fails its digest."
                    )
                yield {
                    "prefix": request["prefix"],
                    "page_id": _parse_optional_int(headers.get("Page-ID")),
                    "uri": headers["WARC-Target-URI"],
                    "record_type": headers["WARC-Type"],
                    "refers_to": _parse_optional_int(headers.get("Refers-To-Page-ID")),
                    "payload_digest": digest,
                    "payload": payload,
                }


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)


def _byte_range(row: dict) -> tuple[str, int, int]:
    return row["file"], row["offset"], row["length"]


def _resolve_revisit(revisit: dict, index: IndexReader) -> dict:
    key = revisit["original_key"]
    captures = (
        capture for block in index.blocks(key) for capture in index.entries(block, key)
    )
    responses = (capture for capture in captures if "original_key" not in capture)
    return next(
        response for response in responses if response["digest"] == revisit["digest"]
    )
