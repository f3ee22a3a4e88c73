"""Broadcast and skew-aware joins to group summaries and lookup tables."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tabulith.functions.draws import random_bucket
from tabulith.operators.broadcasts import MAX_BROADCAST_BYTES, estimate_table_size
from tabulith.operators.skew import detect_hot_keys, is_hot_key
from tabulith.session import run_concurrently
from tabulith.sources.workspace import checkpoint

MAX_BROADCAST_ROWS = 500_000
HOT_KEY_SALTS = 4096

JoinType = Literal["inner", "left"]


def fits_broadcast(
    lookup: DataFrame, row_count: int | None = None, times: int = 1
) -> bool:
    """Check whether a materialized table is within the broadcast row and byte limits.

    The byte limit applies to the total size across ``times`` broadcasts.
    """
    if row_count is not None and row_count > MAX_BROADCAST_ROWS:
        return False
    size = estimate_table_size(lookup, row_count)
    return size.rows <= MAX_BROADCAST_ROWS and times * size.bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame, row_count: int | None = None) -> DataFrame:
    """Materialize a table and add a broadcast hint if its measured size is within the limits.

    Spark cannot know the size of an aggregate at planning time. Without the hint, it would first shuffle
    the other side of the join, often on a low-cardinality key. Larger tables fall back to a shuffle
    join, where adaptive query execution splits skewed partitions. Pass ``row_count`` if the table is
    already materialized and counted.
    """
    if row_count is None:
        lookup = checkpoint(lookup)
    return broadcast(lookup) if fits_broadcast(lookup, row_count) else lookup


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join the non-key columns of ``summary``, which has at most one row per group, onto ``rows``.

    The join is null-safe, matching ``groupBy`` semantics. With no join keys, the summary is a single
    row and is read as a scalar subquery instead of being joined.
    """
    value_columns = [name for name in summary.columns if name not in by]
    if not by:
        scalar_summary = summary.select(struct(*value_columns)).scalar()
        return rows.withColumn("_summary", scalar_summary).select(
            *rows.columns, "_summary.*"
        )
    renamed_summary = summary.withColumnsRenamed({key: f"_group_{key}" for key in by})
    join_condition = [col(key).eqNullSafe(col(f"_group_{key}")) for key in by]
    return rows.join(renamed_summary, join_condition, "left").select(
        *rows.columns, *value_columns
    )


def skew_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: JoinType = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Join facts to a lookup table, broadcasting it if it is small enough and salting hot keys otherwise.

    Pass ``row_count`` if ``lookup`` is already materialized and counted.
    """
    if row_count is None:
        lookup = checkpoint(lookup)
    if fits_broadcast(lookup, row_count):
        return facts.join(broadcast(lookup), list(key), how)
    return _salted_join(facts, lookup, key, detect_hot_keys(facts, key), how)


def join_lookups(
    facts: DataFrame, lookups: Mapping[str, DataFrame], how: JoinType
) -> DataFrame:
    """Join facts to large lookup tables with unique keys, salting hot keys to spread them across tasks.

    ``lookups`` maps each foreign key column of ``facts`` to a table whose first column is the join key.
    That table's remaining columns are added to the result.
    """
    hot_keys_per_column = run_concurrently(
        facts.sparkSession, lambda column: detect_hot_keys(facts, [column]), lookups
    )
    for (column, lookup), hot_keys in zip(lookups.items(), hot_keys_per_column):
        key, *value_columns = lookup.columns
        lookup = lookup.select(
            col(key).try_cast(facts.schema[column].dataType).alias(column),
            *value_columns,
        )
        facts = _salted_join(facts, lookup, [column], hot_keys, how)
    return facts


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    hot_keys: list[int],
    how: JoinType,
) -> DataFrame:
    """Join facts to a lookup table, salting only the hot keys.

    The salt is derived from each fact's values and partition ID, which spreads even exact duplicates.
    Only lookup rows with a hot key are replicated for each salt.
    """
    if not hot_keys:
        return facts.join(lookup, list(key), how)
    n_salts = when(is_hot_key(key, hot_keys), HOT_KEY_SALTS).otherwise(1)
    salted_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    facts = facts.withColumn(
        "_salt", random_bucket([*facts.columns, spark_partition_id()], n_salts)
    )
    return facts.join(salted_lookup, [*key, "_salt"], how).drop("_salt")
