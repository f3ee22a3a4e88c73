"""Row numbers, running totals and top-k selection that never sort a whole group in one task.

A plain window function sends each group, or the whole table, to a single task. These operators
range-partition the rows, compute within each partition, and exchange only one row per partition.
"""

import itertools
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    from_json,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
)

from tabulith.functions import ColumnOrName, as_column
from tabulith.functions.draws import random_bucket
from tabulith.operators.joins import join_group_summary, broadcast_if_small
from tabulith.sources.workspace import checkpoint

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33
_TOP_K_SALTS = 256
_COPIES_PER_CHUNK = 50_000
_ROWS_PER_STRETCH = 500_000


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> tuple[DataFrame, int]:
    """Add a 1-based row number in the given order, and return the DataFrame and its row count.

    The rows are range-partitioned and sorted once. Only the partition sizes are collected to the
    driver, to compute each partition's starting offset.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = checkpoint(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = itertools.accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[partition_id]
    return with_ids.withColumn(
        output_col, offset + col(output_col) % 2**_ROW_BITS
    ), sum(sizes.values())


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute the cumulative sum of each amount within every group.

    For each entry of ``amounts``, column ``<name>`` is the sum up to and including the current row,
    and ``<name>_total`` is the group total. A large group spans many range partitions, so each
    partition is offset by the sum of the preceding ones.
    """
    range_partitioned = rows.withColumns(dict(amounts)).repartitionByRange(
        *by, *order_by
    )
    with_partition_id = checkpoint(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )

    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        with_partition_id.groupBy(*by, "_slice")
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            *by,
            "_slice",
            *[
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"_{name}")
                for name in amounts
            ],
            *[F.sum(name).over(full_window).alias(f"{name}_total") for name in amounts],
        )
    )

    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_group_summary(with_partition_id, offsets, [*by, "_slice"])
        .withColumns(
            {
                name: col(f"_{name}") + F.sum(name).over(running_window)
                for name in amounts
            }
        )
        .drop("_slice", *[f"_{name}" for name in amounts])
    )


def add_group_row_number(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size.

    Rows are numbered globally and then rebased on their group's first row number. That offset is
    replicated to every bucket of row numbers that the group spans, so the join has no hot keys.
    """

    def bucket_id(col_name: str) -> Column:
        return floor(col(col_name) / _ROWS_PER_STRETCH)

    numbered, _ = add_global_row_number(rows, [*by, *order_by], output_col)
    bounds = numbered.groupBy(*by).agg(
        F.min(output_col).alias("_first"), F.max(output_col).alias("_last")
    )
    offsets = bounds.select(
        *by,
        explode(sequence(bucket_id("_first"), bucket_id("_last"))).alias("_stretch"),
        "_first",
    )
    joined = join_group_summary(
        numbered.withColumn("_stretch", bucket_id(output_col)),
        broadcast_if_small(offsets),
        [*by, "_stretch"],
    )
    return joined.withColumn(output_col, col(output_col) - col("_first") + 1).drop(
        "_first", "_stretch"
    )


def top_k_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of every group, with their 1-based rank in ``output_col``.

    For a small ``k``, Spark's window group limit prunes each partition before the shuffle. For a
    larger one, the groups are salted and each salt bucket is reduced to its top ``k`` first.
    """
    if k >= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_window = Window.partitionBy(
            *by, random_bucket(rows.columns, _TOP_K_SALTS)
        ).orderBy(*order_by)
        rows = rows.withColumn(output_col, row_number().over(salted_window)).where(
            col(output_col) <= k
        )
    group_window = Window.partitionBy(*by).orderBy(*order_by)
    return rows.withColumn(output_col, row_number().over(group_window)).where(
        col(output_col) <= k
    )


def rank_small_table(
    rows: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "place"
) -> DataFrame:
    """Add a 1-based rank by ascending ``order_by`` values to a small table, such as one row per model."""
    sort_keys = [
        as_column(column).alias(f"_key{index}") for index, column in enumerate(order_by)
    ]
    keyed_row = struct(*sort_keys, struct(*rows.columns).alias("row"))
    ranking = rows.agg(sort_array(collect_list(keyed_row)).alias("ranking"))
    return ranking.select(posexplode("ranking")).select(
        "col.row.*", (col("pos") + 1).alias(output_col)
    )


def first_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the keys and ``order_by`` columns of each group's first row, sorting ascending with nulls last.

    This uses an aggregate, so the rows of a hot key are combined map-side before the shuffle.
    """
    sort_fields = [
        field
        for name in order_by
        for field in (isnull(name).alias(f"_no_{name}"), col(name))
    ]
    first_rows = rows.groupBy(*by).agg(F.min(struct(*sort_fields)).alias("_least"))
    return first_rows.select(
        *by, *[col("_least")[name].alias(name) for name in order_by]
    )


def add_duplicate_index(rows: DataFrame, output_col: str) -> DataFrame:
    """Add a 0-based index within each set of duplicate rows, which gives a keyless table a stable key.

    Duplicates are counted and then exploded again. A heavily duplicated row is split into chunks
    that are distributed across many tasks.
    """
    counts = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    max_index = col("_copies") - 1
    needs_chunking = col("_copies") > _COPIES_PER_CHUNK
    chunk_starts = sequence(lit(0), max_index, lit(_COPIES_PER_CHUNK))
    chunks = (
        counts.where(needs_chunking)
        .withColumn("_from", explode(chunk_starts))
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *rows.columns, "_from"
        )
        .unionByName(counts.where(~needs_chunking).withColumn("_from", lit(0)))
    )
    indices = sequence(
        "_from", least(max_index, col("_from") + (_COPIES_PER_CHUNK - 1))
    )
    return chunks.select(*rows.columns, explode(indices).alias(output_col))
