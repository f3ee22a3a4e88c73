"""Descriptive statistics. Null, NaN and infinite values are ignored unless a function explicitly counts them."""

import itertools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    covar_pop,
    desc,
    floor,
    greatest,
    inline,
    isnan,
    isnotnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from tabulith.functions.numeric import finite, is_finite, snap_to_zero
from tabulith.operators.joins import join_group_summary, broadcast_if_small
from tabulith.operators.ordering import running_totals
from tabulith.operators.reshape import (
    explode_variants,
    literal_table,
    unpivot_numeric,
    records,
)
from tabulith.sources.workspace import checkpoint

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
Z_SCORE_95 = 1.96
WHISKER_IQR_MULTIPLIER = 1.5


def value_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``frequency`` of each non-null ``value`` per group."""
    return (
        df.where(isnotnull("value"))
        .groupBy(*by, "value")
        .agg(count("*").alias("frequency"))
    )


def _quantile(probability: float) -> Column:
    """Build a quantile aggregate from a group's ``value`` and its cumulative frequency, ``rank``."""
    position = probability * (col("rank_total") - 1)
    lower, upper = (
        F.min(when(col("rank") > round_fn(position), col("value")))
        for round_fn in (floor, ceil)
    )
    return lower + (upper.cast("double") - lower) * F.max(position % 1)


def exact_quantiles(
    counts: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group from ``value_counts`` output, one column per entry of ``quantiles``.

    Quantile p is linearly interpolated at 0-based position p(n - 1) of the sorted values. Spark's
    built-in ``percentile`` holds all of a group's values in one buffer; this function instead uses
    distributed cumulative counts to find the two values around each position.
    """
    ranked = running_totals(counts, by, ["value"], {"rank": col("frequency")})
    return ranked.groupBy(*by).agg(
        *[_quantile(probability).alias(name) for name, probability in quantiles.items()]
    )


def describe(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Compute summary statistics per group and column in a single scan.

    Returns the count, sum, mean, sample variance, standard deviation, min, max and exact quantiles.
    Each row is counted ``weight`` times. A column with no values still gets an output row.
    """
    keys = [*by, "column_name"]
    value = col("value")
    frequency = col("frequency")
    n = F.max("rank_total")
    counts = (
        unpivot_numeric(df.withColumn("copies", lit(weight)), columns, [*by, "copies"])
        .groupBy(*keys, "value")
        .agg(F.sum(when(value.isNull(), 0).otherwise(col("copies"))).alias("frequency"))
    )
    if not by:
        placeholder_rows = [(name, None, 0) for name in columns]
        counts = counts.union(
            literal_table(
                df.sparkSession,
                placeholder_rows,
                "name string, value double, frequency bigint",
            )
        )
    ranked = running_totals(
        counts, keys, ["value"], {"rank": frequency, "sum": value * frequency}
    )

    mean = try_divide("sum_total", "rank_total")
    sum_of_squares = when(F.min(value) == F.max(value), 0.0).otherwise(
        F.sum(frequency * (value - mean) * (value - mean))
    )
    variance = when(n > 1, sum_of_squares / (n - 1))
    return ranked.groupBy(*keys).agg(
        n.alias("n"),
        F.max("sum_total").alias("total"),
        F.max(mean).alias("mean"),
        variance.alias("variance"),
        sqrt(variance).alias("deviation"),
        F.min(value).alias("minimum"),
        *[
            _quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ],
        F.max(value).alias("maximum"),
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles in one pass with mergeable sketches, returning ``(column_name, pct, n, estimate)``.

    Each estimate is an actual value from the column, with a rank error of at most ``n / accuracy``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = aggregate_per_column(
        df,
        columns,
        lambda value: {
            "n": count(value),
            "estimates": percentile_approx(value, probabilities, accuracy),
        },
    )
    return estimates.select(
        "column_name",
        explode_variants(
            {"pct": percentile, "n": col("n"), "estimate": col("estimates")[index]}
            for index, percentile in enumerate(percentiles)
        ),
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Compute the named ``aggregates`` over each column's finite values in one pass, returning one row per column."""
    summaries = records(
        {"column_name": name, **aggregates(finite(name).cast("double"))}
        for name in columns
    )
    return df.agg(summaries.alias("columns")).select(inline("columns"))


def box_statistics(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute box plot statistics of ``value`` per group.

    Whiskers extend to the most extreme values within 1.5 IQR of the box and never end inside it.
    ``outliers`` counts the rows beyond the whiskers.
    """
    counts = checkpoint(value_counts(df, by))
    value = col("value").cast("double")
    q1 = col("q1")
    q3 = col("q3")
    is_inlier = value.between(
        q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1), q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    )
    return (
        join_group_summary(
            counts, broadcast_if_small(exact_quantiles(counts, by, QUARTILES)), by
        )
        .groupBy(*by)
        .agg(
            F.sum("frequency").alias("n"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.min(least(when(is_inlier, value), q1)).alias("whisker_low"),
            F.max(greatest(when(is_inlier, value), q3)).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("frequency"))).alias("outliers"),
        )
    )


def mean_confidence_intervals(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``n``, ``mean`` and ``margin`` (half-width of the normal 95% confidence interval) per group."""
    has_variance = (F.min(value_col) < F.max(value_col)).cast(
        "int"
    )  # Rounding can give constant values a nonzero stddev.
    margin = Z_SCORE_95 * has_variance * stddev_samp(value_col) / sqrt(count("*"))
    return (
        df.where(is_finite(value_col))
        .groupBy(*by)
        .agg(
            count("*").alias("n"), avg(value_col).alias("mean"), margin.alias("margin")
        )
    )


def pairwise_regressions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation and least-squares fit for every ordered pair of columns.

    Each pair uses the rows where both values are finite. Statistics that are undefined for a
    constant column are null. The input is scanned once, and each unordered pair is aggregated once.
    """
    pairs = list(itertools.combinations_with_replacement(columns, 2))
    summary = df.agg(array(*[_pair_summary(a, b) for a, b in pairs]).alias("pairs"))
    a, b = col("a"), col("b")
    ordered_pairs = (
        summary.select(inline("pairs"))
        .select(
            "n",
            "covariance",
            explode_variants(
                [{"x": a, "y": b, "again": False}, {"x": b, "y": a, "again": True}]
            ),
        )
        .where(~col("again") | (col("x.name") != col("y.name")))
    )
    x, y = col("x"), col("y")
    slope = when(x.varies, try_divide("covariance", x.variance))
    correlation = when(y.varies, slope * try_divide(sqrt(x.variance), sqrt(y.variance)))
    return ordered_pairs.select(
        x["name"].alias("x_column"),
        y["name"].alias("y_column"),
        "n",
        snap_to_zero(correlation).alias("correlation"),
        snap_to_zero(slope).alias("slope"),
        snap_to_zero(y.mean - slope * x.mean).alias("intercept"),
    )


def _pair_summary(col_a: str, col_b: str) -> Column:
    both_finite = is_finite(col_a) & is_finite(col_b)
    values = {
        name: when(both_finite, col(name).cast("double")) for name in (col_a, col_b)
    }

    def summarise_column(name: str) -> Column:
        # Rounding can give a constant column a tiny nonzero variance, so compare min and max instead.
        return struct(
            lit(name).alias("name"),
            avg(values[name]).alias("mean"),
            var_pop(values[name]).alias("variance"),
            (F.min(values[name]) < F.max(values[name])).alias("varies"),
        )

    return struct(
        count(values[col_a]).alias("n"),
        covar_pop(values[col_a], values[col_b]).alias("covariance"),
        summarise_column(col_a).alias("a"),
        summarise_column(col_b).alias("b"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, missing and present counts, exact distinct count and top frequency.

    Null and NaN count as missing; empty strings do not.
    """

    def normalise_value(name: str, dtype: str) -> Column:
        if dtype in ("float", "double"):
            return when(
                ~isnan(name), col(name) + 0.0
            )  # Adding zero normalises -0.0 to 0.0.
        return col(name)

    unpivoted = df.select(
        posexplode(
            array(
                *[
                    normalise_value(name, dtype).cast("string")
                    for name, dtype in df.dtypes
                ]
            )
        )
    )
    is_present = isnotnull("col")
    column_stats = (
        unpivoted.groupBy("pos", "col")
        .count()
        .groupBy("pos")
        .agg(
            F.sum(when(~is_present, col("count"))).alias("missing"),
            F.sum(when(is_present, col("count"))).alias("present"),
            count("col").alias("distinct_values"),
            F.max(when(is_present, col("count"))).alias("top_count"),
        )
    )
    schema_rows = [(position, *field) for position, field in enumerate(df.dtypes)]
    schema_df = literal_table(
        df.sparkSession, schema_rows, "pos int, column_name string, type_name string"
    )
    return schema_df.join(column_stats, "pos", "left").drop("pos").fillna(0)


def most_frequent_value(df: DataFrame, column: str) -> DataFrame:
    """Return at most one row with the column's most frequent non-null value. Ties go to the smallest value."""
    counts = df.where(isnotnull(column)).groupBy(column).count()
    return counts.orderBy(desc("count"), column).limit(1).select(column)
