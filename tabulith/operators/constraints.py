"""Validate and enforce relational schema constraints with Spark."""

import functools
import operator
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)
from pyspark.sql.types import StructType

from tabulith.operators.hierarchy import find_roots
from tabulith.operators.joins import broadcast_if_small, skew_aware_join
from tabulith.session import run_concurrently
from tabulith.sources.workspace import stage


class ConstraintError(ValueError):
    """Raised for a constraint violation that cannot be resolved by rejecting individual rows."""


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns in ``schema``, in schema order. Missing columns are filled with nulls."""
    return df.select(
        *[
            (col(field.name) if field.name in df.columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
    )


def too_long(max_lengths: Mapping[str, int]) -> Column:
    """Return a condition that is true if any column exceeds its maximum length in code points."""
    violations = (length(name) > max_length for name, max_length in max_lengths.items())
    return functools.reduce(operator.or_, violations, lit(False))


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return functools.reduce(operator.or_, map(isnull, columns))


def first_violated_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose violation condition is true, or null for a valid row."""
    return coalesce(*[when(is_violated, name) for name, is_violated in rules.items()])


def count_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each distinct key."""
    return df.groupBy(*key_columns).agg(count("*").alias("row_count"))


def find_orphaned_keys(
    child_df: DataFrame, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Return the non-null values of ``column`` that are missing from ``parent_keys``, with their ``row_count``."""
    key_counts_df = count_by_key(child_df.where(isnotnull(column)), [column])
    return key_counts_df.join(parent_keys.toDF(column), column, "left_anti")


def flag_orphans(
    child_df: DataFrame, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Add an ``unknown_<column>`` flag per foreign key, true if the value is non-null and missing from the parent.

    Only distinct keys are anti-joined with the parents. The child is then joined to just the orphaned keys,
    which are usually few enough to broadcast, avoiding a shuffle. The child is scanned once per foreign key.
    """

    def build_orphan_lookup(column: str) -> DataFrame:
        orphans_df = find_orphaned_keys(child_df, column, parent_keys[column])
        return broadcast_if_small(
            orphans_df.select(column, lit(True).alias(f"unknown_{column}"))
        )

    flagged_df = child_df
    for column, orphans_df in zip(
        parent_keys,
        run_concurrently(child_df.sparkSession, build_orphan_lookup, parent_keys),
    ):
        flagged_df = flagged_df.join(orphans_df, column, "left").fillna(
            {f"unknown_{column}": False}
        )
    return flagged_df


def enforce_self_reference(
    validated_df: DataFrame, key: str, column: str, role: str = "parent"
) -> DataFrame:
    """Enforce a self-referencing foreign key to the unique ``key``, updating ``reason`` and adding ``cause_id``.

    A row with no rejection reason gets 'unknown_<role>' if ``column`` references a missing row, and
    'rejected_<role>' if following ``column`` leads to a row rejected for another reason. ``cause_id`` is
    the key of the first such row, which may be the row itself. The remaining valid rows therefore
    reference only other valid rows or have a null foreign key. Cycles are allowed.
    """
    flagged_df = flag_orphans(validated_df, {column: validated_df.select(key)})
    direct_reason = coalesce(
        "reason", when(col(f"unknown_{column}"), f"unknown_{role}")
    )
    staged_df = stage(
        flagged_df.withColumn("reason", direct_reason).select(*validated_df.columns)
    )

    edges_df = (
        staged_df.where(isnull("reason") & isnotnull(column))
        .select(key, column)
        .toDF("node", "parent")
    )
    rejected_df = staged_df.where(isnotnull("reason")).select(col(key).alias("end"))
    causes_df = (
        skew_aware_join(find_roots(edges_df), rejected_df, ["end"])
        .select("node", "end")
        .toDF(key, "cause_id")
    )
    updates = {
        "reason": coalesce("reason", when(isnotnull("cause_id"), f"rejected_{role}")),
        "cause_id": when(isnotnull("reason"), col(key)).otherwise(col("cause_id")),
    }
    return (
        staged_df.join(broadcast_if_small(causes_df), key, "left")
        .withColumns(updates)
        .select(*staged_df.columns, "cause_id")
    )


def require_primary_key(df: DataFrame, key: str, table_name: str) -> None:
    """Raise ``ConstraintError`` if the key column contains nulls or duplicates."""
    violation = (
        count_by_key(df, [key]).where(isnull(key) | (col("row_count") > 1)).first()
    )
    if violation is not None:
        raise ConstraintError(
            f"{table_name}.{key} is not a primary key: {violation[key]!r} is in {violation.row_count} row(s)."
        )


def cascade_key_changes(
    child_df: DataFrame,
    column: str,
    changes_df: DataFrame,
    on_delete: Literal["delete", "detach"],
) -> DataFrame:
    """Cascade parent key updates and deletes to ``column`` simultaneously, and add each row's ``outcome``.

    ``changes_df`` has one row per changed parent, with its ``old_key`` and its ``new_key``, which is null
    for a delete. The outcome is 'kept', 'renamed' or 'detached'.
    """
    outcome = (
        when(isnull("old_key"), "kept")
        .when(isnull("new_key"), "detached")
        .otherwise("renamed")
    )
    updated_df = (
        child_df.join(
            changes_df.select("old_key", "new_key"),
            col(column) == col("old_key"),
            "left",
        )
        .withColumn("outcome", outcome)
        .withColumn(
            column, when(isnull("old_key"), col(column)).otherwise(col("new_key"))
        )
        .drop("old_key", "new_key")
    )
    return (
        updated_df.where(col("outcome") != "detached")
        if on_delete == "delete"
        else updated_df
    )
