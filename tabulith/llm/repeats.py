"""Exact substring deduplication: remove long repeated substrings from a corpus using suffix arrays.

A *window* is the first ``min_bytes`` bytes of a suffix. Equal windows are adjacent in a suffix array,
but a single corpus-wide array would shuffle many bytes per byte of text. Instead:

1. Each suffix is bucketed by a q-gram that is selected from its window by hash (a minimizer). Equal
   windows share a bucket, as do runs of consecutive suffixes, which are shuffled as one *chunk*.
2. Buckets are counted without their text. Most contain a single chunk and need no further work.
3. Identical chunks are deduplicated before the shuffle. Oversized buckets are split repeatedly using
   longer q-grams; once the q-gram spans the whole window, each bucket contains one chunk.
4. Each task sorts its buckets' suffixes by bucket-pointer refinement and compares adjacent suffixes.

Hashes only determine which suffixes are compared. Window equality is always checked on the bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    flatten,
    isnotnull,
    isnull,
    struct,
    xxhash64,
)

from tabulith.llm.arrays import (
    sizes_to_offsets,
    build_list_array,
    merge_spans,
    slice_by_size,
    concat_ranges,
    run_offsets,
    mix64,
    build_struct_array,
    rebatch_by_group,
)
from tabulith.llm.frames import join_lookup, null_to_empty, materialize
from tabulith.llm.suffixes import build_suffix_array
from tabulith.llm.texts import TextBuffer, sliding_uint64, slice_by_bytes
from tabulith.operators.batches import repartition_for_compute
from tabulith.operators.reshape import union_by_name

MIN_BYTES = 200
MAX_BUCKET_BYTES = 2**19

_SCAN_BYTES = 2**16
_SORT_BYTES = 2**18
_WINDOW_BATCH_SIZE = 2**12
_POSITION_MASK = 2**32 - 1

# Rows are keyed by id and text hash, so ids may be null or duplicated.
_ROW_KEY_COLUMNS = ["doc_id", "variant"]
# A run covers the windows that start in the half-open range ``[first, end)``.
_RUN_SCHEMA = "doc_id bigint, variant bigint, first int, end int"
_CHUNK_SCHEMA = f"{_RUN_SCHEMA}, bucket bigint, text binary, copied boolean"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"

Batches = Iterator[pa.RecordBatch]


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the input.

    Expects ``doc_id`` and ``text``. Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal
    removed ``spans`` as half-open UTF-8 byte ranges, and the ``kept`` bytes. ``kept`` is binary because a span
    boundary may split a character. All occurrences are removed, including repeats within one text, and matches
    never cross text boundaries. ``max_bucket_bytes`` bounds task memory and does not affect the result.

    Null texts are treated as empty. Rows count separately regardless of id, so a duplicate row is removed
    like any other repeat. Each text is loaded whole, which takes tens of bytes of task memory per byte of
    text. Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more.")
    gram = max(8, min_bytes // 4)
    text = null_to_empty("text").cast("binary")
    rows = documents.select(
        col("doc_id").cast("bigint"),
        xxhash64(text).alias("variant"),
        text.alias("text"),
    )

    singleton_runs = materialize(
        _collect_runs_per_row(_find_unique_anchor_runs(rows, min_bytes, gram))
    )
    candidates = _join_runs(rows, singleton_runs).mapInArrow(
        partial(_extract_candidate_chunks, window=min_bytes, gram=gram), _CHUNK_SCHEMA
    )
    chunks = _split_oversized_buckets(candidates, min_bytes, gram, max_bucket_bytes)
    sorted_chunks = repartition_for_compute(chunks, "bucket").sortWithinPartitions(
        "bucket"
    )
    unmatched_runs = materialize(
        _collect_runs_per_row(
            sorted_chunks.mapInArrow(
                partial(_find_unique_runs, window=min_bytes), _RUN_SCHEMA
            )
        )
    )

    unique_runs = (
        singleton_runs.unionByName(unmatched_runs)
        .groupBy("row")
        .agg(flatten(collect_list("runs")).alias("runs"))
    )
    return _join_runs(rows, unique_runs).mapInArrow(
        partial(_remove_duplicate_spans, window=min_bytes), _RESULT_SCHEMA
    )


def _find_unique_anchor_runs(rows: DataFrame, window: int, gram: int) -> DataFrame:
    """Return the runs whose q-gram is used as an anchor only once, which makes all of their windows unique."""
    runs = rows.mapInArrow(
        partial(_bucket_runs, window=window, gram=gram),
        f"{_RUN_SCHEMA}, bucket bigint, anchors int",
    )
    location_aggs = [
        F.first(name).alias(name) for name in (*_ROW_KEY_COLUMNS, "first", "end")
    ]
    return (
        runs.groupBy("bucket")
        .agg(F.sum("anchors").alias("anchors"), *location_aggs)
        .where(col("anchors") == 1)
    )


def _collect_runs_per_row(runs: DataFrame) -> DataFrame:
    """Collect the runs into one array per row. Repartitions first, as partial aggregation does not shrink lists."""
    grouped = (
        runs.repartition(*_ROW_KEY_COLUMNS)
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(collect_list(struct("first", "end")).alias("runs"))
    )
    return grouped.select(struct(*_ROW_KEY_COLUMNS).alias("row"), "runs")


def _join_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    return (
        rows.withColumn("row", struct(*_ROW_KEY_COLUMNS))
        .join(runs, "row", "left")
        .drop("row")
    )


def _split_oversized_buckets(
    chunks: DataFrame, window: int, gram: int, max_bytes: int
) -> DataFrame:
    """Deduplicate chunks and split buckets until each has at most ``max_bytes`` bytes or a single chunk."""
    completed = []
    while True:
        # A chunk's location only matters if it has no duplicates.
        location_aggs = [
            F.first(name).alias(name) for name in (*_ROW_KEY_COLUMNS, "first", "end")
        ]
        is_duplicate = (count("*") > 1) | bool_or("copied")
        chunks = materialize(
            chunks.groupBy("bucket", "text").agg(
                is_duplicate.alias("copied"), *location_aggs
            )
        )
        bucket_sizes = chunks.groupBy("bucket").agg(
            F.sum(col("end") - col("first") + (window - 1)).alias("bytes")
        )
        oversized = materialize(bucket_sizes.where(col("bytes") > max_bytes))
        if gram == window or oversized.isEmpty():
            return union_by_name([*completed, chunks])
        flagged = join_lookup(chunks, oversized, "left")
        completed.append(flagged.where(isnull("bytes")).drop("bytes"))
        gram = window - (window - gram) // 6
        split_fn = partial(_split_chunks, window=window, gram=gram)
        chunks = flagged.where(isnotnull("bytes")).mapInArrow(split_fn, _CHUNK_SCHEMA)


def _compute_anchor_runs(
    texts: TextBuffer, window: int, gram: int
) -> dict[str, np.ndarray]:
    """Group the consecutive windows of each text into runs that share an anchor q-gram.

    A window's anchor (minimizer) is the leftmost q-gram whose first eight bytes have the smallest hash.
    ``anchors`` is the number of anchor positions in a run. A single anchor has a different offset in
    each window, so in that case the run's windows are all distinct.
    """
    words = sliding_uint64(texts.data + bytes(window)).copy()
    minimizers = (words * np.uint64(0x9E3779B97F4A7C15)).view(
        np.int64
    ) & ~_POSITION_MASK | np.arange(len(words))
    covered, grams_per_window = 1, window - gram + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    window_ends = texts.starts + np.maximum(texts.sizes - window + 1, 0)
    boundaries = np.sort(
        np.concatenate([run_offsets(minimizers), texts.starts, window_ends])
    )
    first, end = boundaries[:-1], boundaries[1:]
    is_valid = (first < end) & (end <= window_ends[texts.owners(first)])
    first, end = first[is_valid], end[is_valid]

    offsets = np.append(np.arange(0, gram - 8, 8), gram - 8)
    word_hashes = mix64(words[(minimizers[first] & _POSITION_MASK)[:, None] + offsets])
    buckets = (word_hashes @ (mix64(offsets.astype(np.uint64)) | 1)).view(np.int64)
    # Merge adjacent runs in the same bucket: in periodic text the anchor advances but its q-gram stays the same.
    group_offsets = run_offsets(buckets, texts.owners(first))
    group_starts = group_offsets[:-1]
    return {
        "first": first[group_starts],
        "end": end[group_offsets[1:] - 1],
        "bucket": buckets[group_starts],
        "anchors": np.diff(group_offsets),
    }


def _build_run_columns(
    batch: pa.RecordBatch, texts: TextBuffer, first: np.ndarray, end: np.ndarray
) -> dict:
    """Build the ``_RUN_SCHEMA`` columns for runs in full texts or in chunks, which carry their own start offset."""
    row_indices = texts.owners(first)
    shift = (
        batch["first"].to_numpy()[row_indices] if "first" in batch.column_names else 0
    ) - texts.starts[row_indices]
    key_columns = {name: batch[name].take(row_indices) for name in _ROW_KEY_COLUMNS}
    return key_columns | {
        "first": (first + shift).astype(np.int32),
        "end": (end + shift).astype(np.int32),
    }


def _flatten_runs(
    batch: pa.RecordBatch, texts: TextBuffer
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ``runs`` column into start and end offsets in the concatenated text buffer."""
    runs = batch["runs"].flatten()
    shift = texts.starts[pc.list_parent_indices(batch["runs"]).to_numpy()]
    return runs.field("first").to_numpy() + shift, runs.field("end").to_numpy() + shift


def _make_arrow_mapper(work: Callable[..., dict]) -> Callable[..., Batches]:
    """Wrap a function that takes a batch slice and its ``TextBuffer`` for use with ``mapInArrow``."""

    def map_batches(batches: Batches, **kwargs: int) -> Batches:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SCAN_BYTES):
                yield pa.record_batch(
                    work(
                        batch[row_slice], TextBuffer(batch["text"][row_slice]), **kwargs
                    )
                )

    return map_batches


@_make_arrow_mapper
def _bucket_runs(
    batch: pa.RecordBatch, texts: TextBuffer, window: int, gram: int
) -> dict:
    runs = _compute_anchor_runs(texts, window, gram)
    bucket_columns = {
        "bucket": runs["bucket"],
        "anchors": runs["anchors"].astype(np.int32),
    }
    return _build_run_columns(batch, texts, runs["first"], runs["end"]) | bucket_columns


@_make_arrow_mapper
def _extract_candidate_chunks(
    batch: pa.RecordBatch, texts: TextBuffer, window: int, gram: int
) -> dict:
    """Extract a chunk for every run that is not already listed as unique in the ``runs`` column."""
    runs = _compute_anchor_runs(texts, window, gram)
    is_candidate = ~np.isin(runs["first"], _flatten_runs(batch, texts)[0], kind="table")
    first = runs["first"][is_candidate]
    end = runs["end"][is_candidate]
    return _build_run_columns(batch, texts, first, end) | {
        "bucket": runs["bucket"][is_candidate],
        "text": pa.array(texts.excerpts(first, end + window - 1), pa.binary()),
        "copied": np.zeros(len(first), dtype=bool),
    }


@_make_arrow_mapper
def _split_chunks(
    batch: pa.RecordBatch, texts: TextBuffer, window: int, gram: int
) -> dict:
    """Split chunks into smaller ones and assign each to a sub-bucket of its parent bucket."""
    runs = _compute_anchor_runs(texts, window, gram)
    row_indices = texts.owners(runs["first"])
    parent_hashes = mix64(batch["bucket"].to_numpy().view(np.uint64)).view(np.int64)
    return _build_run_columns(batch, texts, runs["first"], runs["end"]) | {
        "bucket": runs["bucket"] ^ parent_hashes[row_indices],
        "text": pa.array(
            texts.excerpts(runs["first"], runs["end"] + window - 1), pa.binary()
        ),
        "copied": batch["copied"].take(row_indices),
    }


def _find_unique_runs(batches: Batches, window: int) -> Batches:
    """Sort the suffixes of complete buckets and yield the runs of unique windows."""
    for batch, offsets in rebatch_by_group(batches, ["bucket"]):
        # Skip buckets in which every chunk is a duplicate, as they contain no unique windows.
        needs_sort = ~np.logical_and.reduceat(
            batch["copied"].to_numpy(zero_copy_only=False), offsets[:-1]
        )
        bucket_sizes = np.add.reduceat(
            pc.binary_length(batch["text"]).to_numpy(), offsets[:-1]
        )
        chunk_counts = np.diff(offsets)
        batch = batch.filter(np.repeat(needs_sort, chunk_counts))
        offsets = sizes_to_offsets(chunk_counts[needs_sort])
        for bucket_slice in slice_by_size(bucket_sizes[needs_sort], _SORT_BYTES):
            chunks = batch[offsets[bucket_slice.start] : offsets[bucket_slice.stop]]
            texts = TextBuffer(chunks["text"])
            is_unique = _mark_unique_windows(texts, window)
            is_unique &= ~np.repeat(
                chunks["copied"].to_numpy(zero_copy_only=False), texts.sizes + 1
            )
            boundaries = np.flatnonzero(np.diff(is_unique, prepend=False))
            yield pa.record_batch(
                _build_run_columns(chunks, texts, boundaries[0::2], boundaries[1::2])
            )


def _mark_unique_windows(texts: TextBuffer, window: int) -> np.ndarray:
    """Return a mask of the positions whose window differs from both adjacent windows in suffix order."""
    is_unique = np.zeros(len(texts.data), dtype=bool)
    is_unique[concat_ranges(texts.starts, texts.sizes - window + 1)] = True
    suffix_array = build_suffix_array(np.frombuffer(texts.data, np.uint8), depth=window)
    suffix_array = suffix_array[is_unique[suffix_array]]
    windows = np.ndarray(
        len(texts.data) - window + 1, f"S{window}", buffer=texts.data, strides=(1,)
    )
    for start in range(0, len(suffix_array), _WINDOW_BATCH_SIZE):
        suffixes = suffix_array[start : start + _WINDOW_BATCH_SIZE + 1]
        sorted_windows = windows[suffixes]
        equals_next = sorted_windows[:-1] == sorted_windows[1:]
        is_unique[suffixes[:-1][equals_next]] = is_unique[suffixes[1:][equals_next]] = (
            False
        )
    return is_unique


@_make_arrow_mapper
def _remove_duplicate_spans(
    batch: pa.RecordBatch, texts: TextBuffer, window: int
) -> dict:
    """Remove the bytes covered by any window outside the unique runs in the ``runs`` column."""
    unique_first, unique_end = _flatten_runs(batch, texts)
    first = np.sort(np.concatenate([texts.starts, unique_end]))
    end = np.sort(
        np.concatenate(
            [unique_first, texts.starts + np.maximum(texts.sizes - window + 1, 0)]
        )
    )
    starts, ends = merge_spans(first[first < end], end[first < end] + window - 1)
    row_indices = texts.owners(starts)
    spans = build_struct_array(
        start=starts - texts.starts[row_indices], end=ends - texts.starts[row_indices]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": texts.sizes,
        "spans": build_list_array(row_indices, spans, len(texts)),
        "kept": texts.without(starts, ends),
    }
