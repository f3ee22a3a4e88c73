"""Tests for column expressions on handwritten inputs. The posts and addresses are synthetic."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit

from tabulith.functions import draws, numeric, text, times


@pytest.fixture
def check(table):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict, dtype: str = "string") -> None:
        results = (
            table([(value,) for value in cases], f"value {dtype}")
            .select(column_fn(col("value")))
            .collect()
        )
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def test_finite_replaces_nan_and_infinities_with_null(check):
    check(
        numeric.finite,
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None, None: None},
        "double",
    )


def test_bins_are_right_closed_after_truncation(check):
    cases = {10.0: 0, 10.9: 0, 11.0: 1, 60.0: 5, 61.0: 6, -0.5: 0, 1e300: 6}
    check(
        lambda age: numeric.bin_index(numeric.truncate(age), range(10, 70, 10)),
        cases,
        "double",
    )


def test_quotients_round_half_up_without_precision_loss(check):
    check(
        lambda numerator: numeric.rounded_quotient(numerator, lit(2)),
        {0: 0, 1: 1, 5: 3, 2**62 + 1: 2**61 + 1},
        "bigint",
    )


def test_parses_only_valid_dates_and_timestamps(check):
    valid_dates = {
        "2024-02-29": date(2024, 2, 29),
        "2024-01-02 23:59:59": date(2024, 1, 2),
    }
    check(
        times.parse_day,
        valid_dates
        | dict.fromkeys(
            ["2023-02-29", "2024-1-2", " 2024-01-02", "2024-01-02\n", "2024"]
        ),
    )
    valid_timestamps = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    check(
        times.parse_timestamp,
        valid_timestamps
        | dict.fromkeys(["2024-03-10", "2024-03-10T02:30:00", "2024-03-10 24:00:00"]),
    )


def test_calendar_features_use_iso_weeks_and_calendar_years(table):
    features_df = (
        table([(datetime(2021, 1, 1, 7),)], "ts timestamp_ntz")
        .withColumns(times.calendar_features("ts"))
        .drop("ts")
    )
    assert tuple(features_df.first()) == (7, 1, 4, 53, 1, 2021, 0)


def test_post_cleaning_preserves_spacing_and_case(check):
    cases = {
        "RT @ab12: #Heat rises! https://x.example/a": "  Heat rises  ",
        "START now": "START now",
        "a😀b\n@ c": "a b   c",
        None: None,
    }
    check(text.clean_post, cases)


def test_paragraphs_split_after_full_stop_unless_next_line_is_indented(check):
    check(
        text.split_paragraphs,
        {
            "One\ntwo.\nThree.\n four": ["One\ntwo.", "Three.\n four"],
            "End.\n": ["End.", ""],
        },
    )


def test_paragraph_cleaning(check):
    cases = {
        " 12 Low - carbon\nplan , 2024 .": "Low-carbon plan, 2024.",
        "  12 stays": "12 stays",
        "Call 1234567 or write to a@b.example now": "Call or write to now",
        "7": "",
    }
    check(text.clean_paragraph, cases)


def test_regexes_run_in_linear_time_on_long_character_runs(check):
    check(lambda value: length(text.clean_paragraph(value)), {"a" * 500_000: 500_000})
    check(lambda value: length(text.strip_tags(value)), {"<" * 500_000: 500_000})


def test_strip_tags_does_not_match_across_lines(check):
    check(text.strip_tags, {"a<b>c<d\n>e<<f>g": "ac<d\n>eg"})


def test_bigrams_of_short_arrays(check):
    check(
        lambda value: text.bigrams(text.tokenize_whitespace(value)),
        {"": [], "a": [], "a b c": ["a b", "b c"]},
    )


def test_random_values_match_distribution_and_are_independent_of_partitioning(spark):
    def generate_samples(num_partitions: int) -> np.ndarray:
        df = spark.range(0, 20_000, 1, num_partitions).select(
            draws.random_uniform(["id"], 1), draws.random_normal(["id"], 1)
        )
        return np.array(df.collect())

    samples = generate_samples(1)
    assert (samples == generate_samples(7)).all()
    assert samples.mean(axis=0) == pytest.approx([0.5, 0], abs=0.02)
    assert samples.std(axis=0) == pytest.approx([12**-0.5, 1], abs=0.02)
