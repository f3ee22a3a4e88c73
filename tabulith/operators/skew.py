"""Data skew handling: detect keys with too many rows for one task, and partition the rest evenly."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, xxhash64

# A key is hot if it has at least this many rows, or at least this fraction of all rows.
HOT_KEY_ROW_THRESHOLD = 5_000_000
HOT_SHARE = 0.02
MAX_HOT_KEYS = 1000
ROWS_PER_TASK = 500_000

_PROBED_SHARE = 0.002
_MIN_SAMPLE_COUNT = 5


def detect_hot_keys(rows: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the hashes of up to ``MAX_HOT_KEYS`` hot keys, estimated from a sample of the key columns.

    Sampling may miss a borderline key, so use the result only to choose between exact strategies.
    """
    sample_df = rows.select(xxhash64(*key).alias("hash")).sample(_PROBED_SHARE, seed=0)
    counts_df = (
        sample_df.rollup("hash").count().where(col("count") >= _MIN_SAMPLE_COUNT)
    )
    key_counts = dict(counts_df.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
    threshold = min(
        HOT_KEY_ROW_THRESHOLD * _PROBED_SHARE, HOT_SHARE * key_counts.pop(None, 0)
    )
    return [key_hash for key_hash, count in key_counts.items() if count >= threshold]


def is_hot_key(key: Sequence[str], hashes: Sequence[int]) -> Column:
    """Match rows whose key hash was returned by ``detect_hot_keys``. Key types must match those sampled."""
    return xxhash64(*key).isin(hashes) if hashes else lit(False)


def repartition_by_row_count(
    rows: DataFrame, key: Sequence[str], count: int
) -> DataFrame:
    """Repartition about ``count`` rows by key, using enough partitions to keep each task small.

    Adaptive query execution sizes partitions by compressed bytes and only coalesces them. Narrow rows take
    many times that space in a sort or a hash table, so memory per task would otherwise grow with the table.
    """
    return rows.repartition(
        max(
            rows.sparkSession.sparkContext.defaultParallelism,
            1 + count // ROWS_PER_TASK,
        ),
        *key,
    )


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an aggregation that groups by the key, or a superset of it, and has nearly as many groups as rows.

    Map-side aggregation would hold most of a file's rows in memory for little benefit. Regular keys are
    therefore repartitioned first, and only hot keys are partially aggregated before the shuffle.
    """
    hot_keys = detect_hot_keys(rows, key)
    is_hot = is_hot_key(key, hot_keys)
    regular_result = aggregate(
        repartition_by_row_count(rows.where(~is_hot), key, rows.count())
    )
    return (
        regular_result.unionByName(aggregate(rows.where(is_hot)))
        if hot_keys
        else regular_result
    )
