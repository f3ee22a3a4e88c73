"""DataFrame and column helpers shared by the corpus operators."""

import contextlib
from collections.abc import Callable, Iterator
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    sequence,
    transform,
    when,
)

from tabulith.operators.joins import fits_broadcast, join_lookups
from tabulith.sources.workspace import stage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextlib.contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark clean up shuffle files as each query in the session finishes.

    Shuffle files are not reused once a table is written, so a multi-step job only needs disk for its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a staging table in the shared directory and clean up its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return stage(df)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Join to a materialized lookup table on its first column, which must be a unique key.

    The lookup table is broadcast if its measured size is small enough. Otherwise both sides are
    shuffled, with hot keys salted.
    """
    key = lookup_df.columns[0]
    return (
        df.join(broadcast(lookup_df), key, how)
        if fits_broadcast(lookup_df)
        else join_lookups(df, {key: lookup_df}, how)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for use in ``body``.

    Spark would otherwise re-evaluate it for every element in a higher-order function that references it.
    """
    return transform(array(value), lambda x: body(x))[0]


def array_range(start: Column | int, end: Column, step: int = 1) -> Column:
    """Return the array equivalent of Python's ``range``. Unlike ``sequence``, the result may be empty."""
    start = lit(start)
    return when(end > start, sequence(start, end - 1, lit(step))).otherwise(array())


def null_to_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))
