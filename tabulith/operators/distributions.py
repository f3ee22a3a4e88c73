"""Histograms and kernel density estimates."""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    try_divide,
)

from tabulith.functions.numeric import is_finite, snap_to_zero
from tabulith.operators.joins import join_group_summary, broadcast_if_small
from tabulith.operators.reshape import unpivot_numeric
from tabulith.operators.statistics import aggregate_per_column, value_counts

# Values within this distance of a bin edge are treated as lying on the edge.
EDGE_TOLERANCE = 1e-9

# Beyond this many bandwidths, the Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39


def histogram(
    df: DataFrame,
    value_column: str,
    bins: int | Column,
    by: Sequence[str] = (),
    closed: Literal["left", "right"] = "left",
    means: Sequence[str] = (),
) -> DataFrame:
    """Count rows in equal-width bins between each group's minimum and maximum, including empty bins.

    Returns ``(*by, bin, lo, hi, n)`` and the per-bin mean of each column in ``means``. ``bins`` may
    vary by group. ``closed`` selects which bin edge is inclusive; the minimum or maximum that this
    would exclude is assigned to the outermost bin.
    """
    df = df.where(is_finite(value_column))
    ranges_df = broadcast_if_small(
        df.groupBy(*by)
        .agg(
            F.min(value_column).alias("_least"),
            (F.max(value_column) - F.min(value_column)).alias("_span"),
        )
        .withColumn("_bins", lit(bins))
    )
    min_value = col("_least")
    span = col("_span")
    num_bins = col("_bins")

    offset = col(value_column) - min_value
    if closed == "left":
        bin_index = coalesce(
            floor(try_divide((offset + EDGE_TOLERANCE) * num_bins, span)), num_bins
        )
    else:
        bin_index = coalesce(
            ceil(try_divide((offset - EDGE_TOLERANCE) * num_bins, span) - 1), lit(0)
        )
    bin_stats_df = (
        join_group_summary(df, ranges_df, by)
        .groupBy(
            *by,
            greatest(least(bin_index, num_bins - 1), lit(0)).cast("int").alias("bin"),
        )
        .agg(count("*").alias("n"), *[avg(name).alias(name) for name in means])
    )

    all_bins_df = (
        ranges_df.where(min_value.isNotNull())
        .withColumn("bin", explode(sequence(lit(0), num_bins - 1)))
        .select(
            *by,
            "bin",
            (min_value + col("bin") * span / num_bins).alias("lo"),
            (min_value + (col("bin") + 1) * span / num_bins).alias("hi"),
        )
    )
    return join_group_summary(all_bins_df, bin_stats_df, [*by, "bin"]).fillna({"n": 0})


def kernel_density(
    df: DataFrame, columns: Sequence[str], points: int = 100, min_span: float = 0.0
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per column: ``(column_name, point_no, n, bandwidth, x, density)``.

    The bandwidth follows Scott's rule, and the grid extends three bandwidths beyond the minimum and maximum.
    Kernels are evaluated once per distinct value. A column that is constant, or whose range is less than
    ``min_span``, produces no rows.
    """

    def build_aggregates(values: Column) -> dict[str, Column]:
        scott_bandwidth = stddev_samp(values) * F.pow(count(values), -0.2)
        return {
            "n": count(values),
            "bandwidth": scott_bandwidth,
            "minimum": F.min(values),
            "maximum": F.max(values),
        }

    bandwidth = col("bandwidth")
    start = col("start")
    step = col("step")
    grids_df = (
        aggregate_per_column(df, columns, build_aggregates)
        .where(
            (col("minimum") < col("maximum"))
            & (col("maximum") - col("minimum") >= min_span)
        )
        .withColumn("start", col("minimum") - 3 * bandwidth)
        .withColumn("step", (col("maximum") + 3 * bandwidth - start) / (points - 1))
        .select("column_name", "n", "bandwidth", "start", "step")
    )
    x = start + col("point_no") * step

    def to_grid_index(value: Column) -> Column:
        return greatest(
            least(F.round((value - start) / step), lit(points - 1)), lit(0)
        ).cast("int")

    value = col("value")
    radius = _KERNEL_CUTOFF * bandwidth
    distance = (x - value) / bandwidth
    kernel = exp(-0.5 * distance * distance) / (bandwidth * math.sqrt(2 * math.pi))
    densities_df = (
        value_counts(unpivot_numeric(df, columns), ["column_name"])
        .join(
            broadcast(grids_df), "column_name"
        )  # Safe to broadcast: one row per column.
        .withColumn(
            "point_no",
            explode(
                sequence(to_grid_index(value - radius), to_grid_index(value + radius))
            ),
        )
        .groupBy("column_name", "point_no")
        .agg(F.sum(kernel * col("frequency") / col("n")).alias("density"))
    )
    return (
        grids_df.withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
        .join(densities_df, ["column_name", "point_no"], "left")
        .select(
            "column_name",
            "point_no",
            "n",
            "bandwidth",
            x.alias("x"),
            snap_to_zero(coalesce("density", lit(0.0)), 1e-12).alias("density"),
        )
    )
