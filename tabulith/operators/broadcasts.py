"""Helpers for estimating a table's size before broadcasting it, and for releasing the broadcast after use."""

import contextlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

MAX_BROADCAST_BYTES = 32 * 2**20

# Size of a fixed-width value, or of the offset and length of a variable-width value.
_SLOT_BYTES = 8


class TableSize(NamedTuple):
    """A table's row count and estimated in-memory size in bytes."""

    rows: int
    bytes: int


def estimate_row_bytes(schema: StructType) -> Column | int:
    """Estimate the row size in bytes: an int for a fixed-width schema, otherwise a column expression."""
    return sum(_value_bytes(col(f"`{field.name}`"), field.dataType) for field in schema)


def estimate_table_size(table: DataFrame, row_count: int | None = None) -> TableSize:
    """Estimate a table's size. No Spark job runs if the schema is fixed-width and ``row_count`` is given."""
    row_bytes = estimate_row_bytes(table.schema)
    if isinstance(row_bytes, int):
        num_rows = table.count() if row_count is None else row_count
        return TableSize(num_rows, num_rows * row_bytes)
    num_rows, total_bytes = table.agg(count("*"), F.sum(row_bytes)).first()
    return TableSize(num_rows, total_bytes or 0)


@contextlib.contextmanager
def shared(
    table: DataFrame,
    prepare: Callable[[pa.Table], object] = lambda arrow_table: arrow_table,
) -> Iterator[Broadcast]:
    """Collect a table as Arrow, broadcast the result of ``prepare``, and destroy the broadcast on exit.

    The caller must have checked that the table is small. Without explicit cleanup, Spark keeps a broadcast
    on every node until it is garbage collected, so broadcasts created in a loop accumulate. Checkpoint or
    write any DataFrame that depends on the broadcast before leaving the block.
    """
    broadcast = table.sparkSession.sparkContext.broadcast(prepare(table.toArrow()))
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def _value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StringType | BinaryType):
        return _SLOT_BYTES + coalesce(octet_length(value), lit(0)).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, MapType):
        return _array_bytes(map_keys(value), data_type.keyType) + _array_bytes(
            map_values(value), data_type.valueType
        )
    if isinstance(data_type, ArrayType):
        return _array_bytes(value, data_type.elementType)
    return _SLOT_BYTES


def _array_bytes(array: Column, element_type: DataType) -> Column:
    zero = lit(0).cast("bigint")
    if isinstance(element_bytes := _value_bytes(array[0], element_type), int):
        content_bytes = array_size(array).cast("bigint") * element_bytes
    else:
        content_bytes = aggregate(
            array, zero, lambda acc, x: acc + _value_bytes(x, element_type)
        )
    return _SLOT_BYTES + coalesce(content_bytes, zero)
