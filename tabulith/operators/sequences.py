"""A skew-tolerant ``lead`` that pairs each event with the next one in its group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, isnull, lead, lit, row_number, struct

from tabulith.operators.skew import (
    MAX_HOT_KEYS,
    repartition_by_row_count,
    detect_hot_keys,
    is_hot_key,
)


def with_next_row(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], slice_by: Column
) -> DataFrame:
    """Deduplicate rows and add ``successor``: the ``order_by`` columns of the group's next row, or null.

    Regular groups take one shuffle and one window, with a bounded number of rows per task. Hot groups are
    split by ``slice_by``, which must be non-decreasing in sort order, such as the minute of a day's events.
    Successors are resolved within each slice, and only its first and last rows go through the per-group window.
    """
    next_row = lead(struct(*order_by))
    group_window = Window.partitionBy(*by).orderBy(*order_by)
    hot_keys = detect_hot_keys(df, by)
    is_hot = is_hot_key(by, hot_keys) if len(hot_keys) < MAX_HOT_KEYS else lit(True)
    n_hot, n_regular = df.agg(count_if(is_hot), count_if(~is_hot)).first()
    regular_df = repartition_by_row_count(df.where(~is_hot), by, n_regular)
    regular_result = regular_df.distinct().withColumn(
        "successor", next_row.over(group_window)
    )

    slice_window = Window.partitionBy(*by, "_slice").orderBy(*order_by)
    hot_df = repartition_by_row_count(
        df.where(is_hot).distinct().withColumn("_slice", slice_by),
        [*by, "_slice"],
        n_hot,
    )
    within_slices = hot_df.withColumns(
        {
            "successor": next_row.over(slice_window),
            "_opens": row_number().over(slice_window) == 1,
        }
    )
    is_slice_end = isnull("successor")
    across_slices = (
        within_slices.where(col("_opens") | is_slice_end)
        .withColumn("_beyond", next_row.over(group_window))
        .where(is_slice_end)
        .select(*df.columns, col("_beyond").alias("successor"))
    )
    return regular_result.unionByName(
        within_slices.where(~is_slice_end).drop("_slice", "_opens")
    ).unionByName(across_slices)
