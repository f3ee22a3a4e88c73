"""Test distributed ordering operators against plain Python sorting, on data skewed towards one group."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    floor,
    spark_partition_id,
    when,
)

from tabulith.operators import joins, ordering, sequences, skew
from tests.comparing import assert_rows_equal

SCHEMA = "team string, step int, amount int"
_random = random.Random(1)
ROWS = [
    (_random.choice(["hot"] * 8 + ["a", "b", None]), step, _random.randint(-5, 5))
    for step in range(3000)
]
ROWS_BY_TEAM = [
    [row for row in ROWS if row[0] == team] for team in ("hot", "a", "b", None)
]


@pytest.fixture
def rows(spark, table):
    """Yield a DataFrame of ROWS in random order, with AQE partition coalescing disabled."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield table(_random.sample(ROWS, len(ROWS)), SCHEMA)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_global_row_number_spans_partitions(rows):
    numbered_df, count = ordering.add_global_row_number(
        rows, [desc("amount"), "step"], "place"
    )
    expected = sorted(ROWS, key=lambda row: (-row[2], row[1]))
    assert count == len(ROWS) and numbered_df.rdd.getNumPartitions() > 1
    assert_rows_equal(
        numbered_df, [(*row, row_num) for row_num, row in enumerate(expected, start=1)]
    )


def test_global_row_number_handles_empty_input(table):
    numbered_df, count = ordering.add_global_row_number(
        table([], SCHEMA), ["step"], "place"
    )
    assert count == 0 and numbered_df.collect() == []


def test_running_totals_span_partitions(rows):
    expected = [
        (*row, running_total, sum(row[2] for row in group))
        for group in ROWS_BY_TEAM
        for row, running_total in zip(
            group, itertools.accumulate(row[2] for row in group)
        )
    ]
    assert_rows_equal(
        ordering.running_totals(rows, ["team"], ["step"], {"sum": col("amount")}),
        expected,
    )


def test_group_row_number_restarts_per_group(rows):
    expected = [
        (*row, row_num)
        for group in ROWS_BY_TEAM
        for row_num, row in enumerate(group, start=1)
    ]
    assert_rows_equal(
        ordering.add_group_row_number(rows, ["team"], ["step"], "place"), expected
    )


def test_skewed_group_is_split_when_group_count_exceeds_broadcast_limit(
    rows, monkeypatch, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(ordering, "_ROWS_PER_STRETCH", 50)
    numbered_df = ordering.add_group_row_number(rows, ["team"], ["step"], "place")
    assert_rows_equal(
        numbered_df,
        [(*row, i) for group in ROWS_BY_TEAM for i, row in enumerate(group, start=1)],
    )
    partition_counts = (
        numbered_df.groupBy(spark_partition_id()).agg(F.count("place")).collect()
    )
    assert max(count for _, count in partition_counts) < len(ROWS_BY_TEAM[0]) / 2


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group(rows, k):
    expected = [
        (*row, rank)
        for group in ROWS_BY_TEAM
        for rank, row in enumerate(group[::-1][:k], start=1)
    ]
    assert_rows_equal(
        ordering.top_k_per_group(rows, ["team"], [desc("step")], k), expected
    )


@pytest.mark.parametrize(
    "hot_share", [0.0, 0.5, 2.0], ids=["all hot", "one hot", "none hot"]
)
def test_with_next_row_skips_duplicates_and_spans_buckets(rows, monkeypatch, hot_share):
    monkeypatch.setattr(skew, "HOT_SHARE", hot_share)
    monkeypatch.setattr(skew, "_PROBED_SHARE", 0.5)
    result_df = sequences.with_next_row(
        rows.union(rows), ["team"], ["step"], floor(col("step") / 7)
    )
    expected = [
        (row[1], lead and lead[1])
        for group in ROWS_BY_TEAM
        for row, lead in zip(group, [*group[1:], None])
    ]
    assert_rows_equal(result_df.select("step", "successor.step"), expected)


def test_first_per_group_sorts_nulls_last(table):
    df = table([("a", None, 0), ("a", 2, None), ("a", 2, 9), ("b", None, None)], SCHEMA)
    assert_rows_equal(
        ordering.first_per_group(df, ["team"], ["step", "amount"]),
        [("a", 2, 9), ("b", None, None)],
    )


def test_duplicate_index_splits_skewed_value_across_partitions(spark):
    df = spark.range(250_003).select(when(col("id") < 2, "rare").alias("value"))
    indexed_df = ordering.add_duplicate_index(df, "copy").withColumn(
        "task", spark_partition_id()
    )
    summary_df = indexed_df.groupBy("value").agg(
        F.count("*"), count_distinct("copy"), F.max("copy"), count_distinct("task") > 1
    )
    assert_rows_equal(
        summary_df, [("rare", 2, 2, 1, False), (None, 250_001, 250_001, 250_000, True)]
    )
