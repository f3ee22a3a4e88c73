"""Tests for size-checked broadcast joins and salted lookup joins."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tabulith.operators import joins
from tests.comparing import assert_rows_equal


@pytest.fixture(autouse=True)
def shuffled_joins(spark):
    """Disable auto-broadcast and AQE partition coalescing so that small tables behave like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("size", [3, 4])
def test_broadcasts_only_tables_within_row_limit(spark, monkeypatch, capsys, size):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    joined_df = spark.range(9).join(joins.broadcast_if_small(spark.range(size)), "id")
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == (size == 3)
    assert joined_df.count() == size


@pytest.mark.parametrize(
    "wrap", ["{}", "array({}, null)", "struct(array(map(1, {})))", "split({}, '')"]
)
def test_wide_rows_over_byte_limit_are_not_broadcast(spark, monkeypatch, wrap):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    narrow_df, wide_df = (
        spark.range(2).selectExpr("id", wrap.format(f"repeat('é', {n})") + " AS value")
        for n in (9, 300)
    )
    assert joins.fits_broadcast(narrow_df, 2) and not joins.fits_broadcast(wide_df, 2)


def test_group_summary_join_is_null_safe_and_handles_empty_summary(table):
    df = table([("a",), (None,)], "name string")
    summary_df = table([(None, 1)], "name string, total int")
    assert_rows_equal(
        joins.join_group_summary(df, summary_df, ["name"]), [("a", None), (None, 1)]
    )
    assert_rows_equal(
        joins.join_group_summary(df, table([], "total int")),
        [("a", None), (None, None)],
    )


def test_salting_spreads_skewed_key_without_dropping_or_duplicating_rows(spark):
    join_key = (
        when(col("id") % 2 == 0, 7).when(col("id") % 4 == 1, col("id")).cast("int")
    )
    facts_df = spark.range(0, 80_000, 1, 64).select(join_key.alias("key"))
    lookup_df = spark.range(40_000).select("id", (-col("id")).alias("negative"))
    joined_df = (
        joins.join_lookups(facts_df, {"key": lookup_df}, "left")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )

    assert len(joined_df) == 80_000 and joined_df.task.value_counts().max() < 20_000
    assert joined_df.negative.equals(-joined_df.key.where(joined_df.key < 40_000))
