"""Helpers for reshaping DataFrames: union, explode and unpivot."""

import functools
import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from tabulith.functions.numeric import finite

Variant = Mapping[str, Column | str | int | float]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def columns_between(df: DataFrame, first: str, last: str) -> list[str]:
    """Return the column names from ``first`` to ``last``, inclusive."""
    return df.columns[df.columns.index(first) : df.columns.index(last) + 1]


def records(variants: Iterable[Variant]) -> Column:
    """Build an array with one struct per variant. All variants must map the same names to expressions or literals."""
    return array(
        *[
            struct(*[lit(value).alias(name) for name, value in variant.items()])
            for variant in variants
        ]
    )


def explode_variants(variants: Iterable[Variant]) -> Column:
    """Return a generator expression that emits each row once per variant, with that variant's columns."""
    return inline(records(variants))


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few literal rows, such as model coefficients, without a Python worker."""
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(column_names, row, strict=True)) for row in rows])
    parsed = from_json(
        lit(rows_json), ArrayType(StructType.fromDDL(schema)), {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, 1, 1).select(inline(parsed))


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to ``(*id_cols, column_name, value)``, replacing non-finite values with null."""
    doubles_df = df.select(*id_cols, *[col(name).cast("double") for name in columns])
    return doubles_df.unpivot(
        list(id_cols), list(columns), "column_name", "value"
    ).withColumn("value", finite("value"))
