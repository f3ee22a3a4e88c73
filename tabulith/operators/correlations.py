"""Pairwise correlations across many columns.

One aggregate per pair would produce a query plan with thousands of expressions. Instead, partial statistics
are computed for each Arrow batch with a few matrix products, and Spark aggregates them per pair.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, sqrt, try_divide, when

from tabulith.functions.numeric import finite, snap_to_zero
from tabulith.operators.reshape import literal_table

_SUMS = ("n", "x", "y", "xx", "yy", "xy")
_EXTREMES = {"x_min": F.min, "y_min": F.min, "x_max": F.max, "y_max": F.max}


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered column pair: ``(x_column, y_column, n, correlation)``.

    Each pair uses the ``n`` rows where both values are finite. The correlation is null unless both columns
    vary over those rows.
    """
    numeric_df = df.select(*[col(name).cast("double") for name in columns])
    # Centre each column on its mean to avoid catastrophic cancellation when the sums are subtracted.
    means = np.nan_to_num(
        np.array(
            numeric_df.agg(*[avg(finite(name)) for name in columns]).first(),
            dtype=float,
        )
    )

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = (
                np.column_stack(
                    [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                )
                - means
            )
            stats = {
                name: np.ravel(matrix)
                for name, matrix in _pairwise_statistics(values).items()
            }
            yield pa.record_batch({"pair": np.arange(len(columns) ** 2)} | stats)

    schema = ", ".join(
        ["pair bigint", *[f"{name} double" for name in (*_SUMS, *_EXTREMES)]]
    )
    agg_funcs = dict.fromkeys(_SUMS, F.sum) | _EXTREMES
    pair_stats = numeric_df.mapInArrow(compute_partial_stats, schema).groupBy("pair")
    pair_stats = pair_stats.agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )

    def scaled_covariance(a: str, b: str) -> Column:
        return col("n") * col(a + b) - col(a) * col(b)

    both_vary = (col("x_min") < col("x_max")) & (col("y_min") < col("y_max"))
    correlation = when(
        both_vary,
        try_divide(
            scaled_covariance("x", "y"),
            sqrt(scaled_covariance("x", "x") * scaled_covariance("y", "y")),
        ),
    )
    # (x, y) and (y, x) share a join key and use the same statistics, so the result is exactly symmetric.
    pair_rows = [
        (min(i, j) * len(columns) + max(i, j), x, y)
        for i, x in enumerate(columns)
        for j, y in enumerate(columns)
    ]
    pairs_df = literal_table(
        df.sparkSession, pair_rows, "pair bigint, x_column string, y_column string"
    )
    return pairs_df.join(pair_stats, "pair", "left").select(
        "x_column",
        "y_column",
        coalesce(col("n").cast("bigint"), lit(0)).alias("n"),
        snap_to_zero(correlation).alias("correlation"),
    )


def _pairwise_statistics(values: np.ndarray) -> dict[str, np.ndarray]:
    """Return each statistic as an x-by-y matrix, computed over the rows where both columns are finite."""
    finite_mask = np.isfinite(values)
    indicator = finite_mask.astype(float)
    zero_filled = np.where(finite_mask, values, 0.0)
    sums = zero_filled.T @ indicator
    squares = (zero_filled * zero_filled).T @ indicator
    products = zero_filled.T @ zero_filled
    np.fill_diagonal(products, squares.diagonal())
    min_input = np.where(finite_mask, values, np.inf)
    max_input = np.where(finite_mask, values, -np.inf)
    minima = np.column_stack(
        [min_input[row_mask].min(axis=0, initial=np.inf) for row_mask in finite_mask.T]
    )
    maxima = np.column_stack(
        [max_input[row_mask].max(axis=0, initial=-np.inf) for row_mask in finite_mask.T]
    )
    stats = (
        indicator.T @ indicator,
        sums,
        sums.T,
        squares,
        squares.T,
        products,
        minima,
        minima.T,
        maxima,
        maxima.T,
    )
    return dict(zip((*_SUMS, *_EXTREMES), stats))
