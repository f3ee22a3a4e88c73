"""Tests for statistics, distributions and metrics on small and degenerate inputs."""

import math

import pytest

from tabulith.operators import distributions, metrics, statistics
from tests.comparing import assert_rows_equal


def test_describe_handles_columns_with_one_or_no_finite_values(table):
    df = table([(4.0, math.nan), (math.inf, None)], "one double, none double")
    assert_rows_equal(
        statistics.describe(df, ["one", "none"], {"median": 0.5}),
        [("one", 1, 4.0, 4.0, None, None, 4.0, 4.0, 4.0), ("none", 0, *[None] * 7)],
    )


def test_statistics_handle_empty_input(table):
    empty_df = table([], "a double")
    assert_rows_equal(
        statistics.profile_columns(empty_df), [("a", "double", 0, 0, 0, 0)]
    )
    assert_rows_equal(
        statistics.pairwise_regressions(empty_df, ["a"]),
        [("a", "a", 0, None, None, None)],
    )
    assert_rows_equal(
        statistics.approximate_quantiles(empty_df, ["a"], [50]), [("a", 50, 0, None)]
    )
    assert_rows_equal(distributions.histogram(empty_df, "a", 3), [])


def test_constant_column_has_no_correlation_or_density(table):
    df = table(
        [(0.1, float(x)) for x in range(30)], "flat double, x double"
    ).repartition(7)
    assert_rows_equal(
        statistics.pairwise_regressions(df, ["flat", "x"]),
        [
            ("flat", "flat", 30, None, None, None),
            ("flat", "x", 30, None, None, None),
            ("x", "flat", 30, None, 0.0, 0.1),
            ("x", "x", 30, 1.0, 1.0, 0.0),
        ],
    )
    assert distributions.kernel_density(df, ["flat"]).isEmpty()


@pytest.mark.parametrize(
    ("closed", "values", "counts"),
    [
        ("left", [0, 2, 5, 10], [1, 1, 1, 0, 1]),
        ("right", [0, 2, 5, 10], [2, 0, 1, 0, 1]),
        ("left", [3, 3], [0, 0, 0, 0, 2]),
        ("right", [3, 3], [2, 0, 0, 0, 0]),
        ("left", [0, 0.3, 0.5], [1, 0, 0, 1, 1]),
    ],
)
def test_histogram_bin_edges(table, closed, values, counts):
    bins_df = distributions.histogram(
        table([(value,) for value in values], "x double"), "x", 5, closed=closed
    )
    assert_rows_equal(bins_df.select("bin", "n"), enumerate(counts))


def test_box_plot_whiskers_are_clamped_to_quartiles(table):
    df = table([("a", value) for value in (1, 1, 1, 100)], "name string, value int")
    assert_rows_equal(
        statistics.box_statistics(df, ["name"]),
        [("a", 4, 1.0, 1.0, 25.75, 1.0, 25.75, 1)],
    )


def test_regression_metrics_treat_undefined_logarithms_as_zero(table):
    df = table([(0, -2.0), (1, 3.0)], "actual int, predicted double")
    expected = (2, 4.0, 2.0, -15.0, math.log(2) / math.sqrt(2))
    assert_rows_equal(metrics.regression_metrics(df, "actual", "predicted"), [expected])


def test_classification_report_includes_unseen_class(table):
    df = table(
        [(1, 1, 2), (1, 0, 1), (0, 0, 2)], "actual int, predicted int, weight int"
    )
    assert_rows_equal(
        metrics.classification_report(metrics.confusion_matrix(df), classes=[1, 2]),
        [
            ("0", 2, 0, 0, 2 / 3, 1.0, 0.8, 0.8),
            ("1", 3, 2, 0, 1.0, 2 / 3, 0.8, 0.8),
            ("2", 0, 0, 0, 0.0, 0.0, 0.0, 0.8),
            ("macro", 5, 2, 0, 5 / 9, 5 / 9, 1.6 / 3, 0.8),
            ("weighted", 5, 2, 0, 13 / 15, 0.8, 0.8, 0.8),
        ],
    )


def test_roc_auc_counts_ties_as_half_and_requires_both_classes(table):
    rows = [("m", 1, 0.9), ("m", 1, 0.4), ("m", 0, 0.4), ("m", 0, 0.1), ("one", 1, 0.0)]
    log_loss = -math.log(0.9 * 0.4 * 0.6 * 0.9) / 4
    assert_rows_equal(
        metrics.roc_report(
            table(rows, "model string, actual int, probability double"), ["model"]
        ),
        [
            ("m", 1, 0.9, 0.5, 0.0, 0.875, log_loss),
            ("m", 2, 0.4, 1.0, 0.5, 0.875, log_loss),
            ("m", 3, 0.1, 1.0, 1.0, 0.875, log_loss),
            ("one", 1, 0.0, 1.0, None, None, -math.log(1e-7)),
        ],
    )
