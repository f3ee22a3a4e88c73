"""Recoding and encoding of categorical values."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tabulith.functions import ColumnOrName, as_column


def recode(code: ColumnOrName, mapping: Mapping) -> Column:
    """Look up the code in ``mapping``, returning null for unmapped codes."""
    code = as_column(code)
    return coalesce(*[when(code == key, lit(value)) for key, value in mapping.items()])


def label_or_code(code: ColumnOrName, labels: Mapping[int, str]) -> Column:
    """Return the code's label, falling back to the code as a string so that unmapped codes stay visible."""
    return coalesce(recode(code, labels), as_column(code).cast("string"))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def one_hot(
    value: ColumnOrName, categories: Iterable[str], prefix: str = ""
) -> dict[str, Column]:
    """Return a 0/1 column per category, named ``prefix`` plus the lowercased category.

    Values outside ``categories`` are encoded as all zeros.
    """
    value = as_column(value)
    return {
        prefix + category.lower(): indicator(value == category)
        for category in categories
    }
