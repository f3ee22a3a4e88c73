"""Helpers for processing Arrow batches with NumPy on executors and aggregating the per-partition results."""

import contextlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, lit, sequence
from pyspark.sql.types import StructType

from tabulith.functions.draws import random_bucket
from tabulith.operators.joins import broadcast_if_small

CogroupFunc = Callable[[pa.Table, pa.Table], pa.Table]

WIDE_ROWS_PER_BATCH = 1000

_ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def unchunk(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_lists(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a 1-D NumPy array, preserving order."""
    return unchunk(list_column).flatten().to_numpy(zero_copy_only=False)


def to_matrix(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return flatten_lists(list_column).reshape(len(list_column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ravel(matrix))


@contextlib.contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Cap the Arrow batch size for actions run inside the block, for wide rows such as pages and images.

    A Python worker holds several copies of each batch and retains that memory afterwards. The setting is
    session-wide, so it is restored on exit. It does not affect results.
    """
    with contextlib.ExitStack() as stack:
        original_batch_size = spark.conf.get(_ARROW_BATCH_SIZE_CONF)
        if not 0 < int(original_batch_size) <= WIDE_ROWS_PER_BATCH:
            spark.conf.set(_ARROW_BATCH_SIZE_CONF, WIDE_ROWS_PER_BATCH)
            stack.callback(spark.conf.set, _ARROW_BATCH_SIZE_CONF, original_batch_size)
        yield


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``rows`` rows to amortize per-table overhead. The last may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key before a compute-heavy stage, with at least one partition per core.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce small but slow ones into one task.
    """
    spark = rows.sparkSession
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = int(
        aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )


def group_for_compute(rows: DataFrame, *keys: str) -> GroupedData:
    """Group rows for a compute-heavy Python function. The caller must keep group sizes bounded."""
    return repartition_for_compute(rows, *keys).groupBy(*keys)


def apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    work: CogroupFunc,
    schema: StructType | str,
) -> DataFrame:
    """Cogroup both sides by ``keys`` and apply ``work`` to each pair of groups. The caller must keep group sizes bounded."""
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left, right = (
        group_for_compute(df.toDF(*df.columns), *keys) for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(work, schema)


def apply_cogrouped_salted(
    probe_df: DataFrame,
    build_df: DataFrame,
    key: str,
    rows_per_salt: int,
    work: CogroupFunc,
    schema: StructType | str,
) -> DataFrame:
    """Run ``apply_cogrouped`` with key salting, for a skewed ``probe_df`` and a ``build_df`` that is bounded per key.

    Each key's probe rows, which must be distinct, are split into salt buckets of about ``rows_per_salt``
    rows, and its build rows are replicated to every bucket. Build rows with no matching probe key are not
    shuffled. ``probe_df`` is read twice, so materialize it first.
    """
    salt_counts_df = broadcast_if_small(
        probe_df.groupBy(key).agg(
            ceil(count("*") / rows_per_salt).cast("int").alias("_team")
        )
    )
    salted_df = probe_df.join(salt_counts_df, key).withColumn(
        "_team", random_bucket(probe_df.columns, col("_team"))
    )
    replicated_df = build_df.join(salt_counts_df, key).withColumn(
        "_team", explode(sequence(lit(0), col("_team") - 1))
    )
    return apply_cogrouped(salted_df, replicated_df, [key, "_team"], work, schema)


@contextlib.contextmanager
def pinned(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Repartition, sort and cache ``rows`` once, for loops that repeatedly join or cogroup on ``keys``.

    Spark tracks the partitioning of cached data, so only the other side is shuffled. Partitions lost to
    an executor failure are recomputed from ``rows``.
    """
    cached_df = (
        repartition_for_compute(rows, *keys).sortWithinPartitions(*keys).persist()
    )
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def sum_over_partitions(
    rows: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum element-wise the arrays that ``partition_func`` computes per partition. It may also return a scalar 0.

    The sum runs in Spark, so the driver receives one array of ``shape`` regardless of the partition count.
    """

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = np.ravel(partition_func(batches)).astype(np.float64)
        yield pa.record_batch({"position": np.arange(len(values)), "value": values})

    partial_sums_df = rows.mapInArrow(
        emit_partial_sums, "position bigint, value double"
    )
    sums = (
        partial_sums_df.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return total
