"""Tests for file and table sources, the shared directory and the table store."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id

from tabulith.sources import files
from tabulith.sources.tables import read_table, spread
from tabulith.sources.workspace import new_scratch_path, get_shared_dir
from tests.comparing import assert_rows_equal


def test_csv_round_trip_preserves_edge_case_values(spark, table, tmp_path):
    texts = ["a\r\nb", " x ", "", None, 'q"\\",', "#c", "é😀", "\n"]
    rows = [
        (text, datetime(2024, 3, 10, 2, 30, 0, 123456), 0.1 + 0.2) for text in texts
    ]
    schema = "text string, moment timestamp_ntz, number double"
    files.write_csv(table(rows, schema), str(tmp_path / "out"), nullValue="NULL")
    assert_rows_equal(
        files.read_csv(spark, str(tmp_path / "out"), schema, nullValue="NULL"),
        rows,
        tolerance=0,
    )


def test_read_table_detects_json_source(spark, data_dir, tmp_path):
    posts_df = read_table(spark, data_dir, "posts")
    files.write_json(posts_df, str(tmp_path / "posts.json"))
    assert_rows_equal(read_table(spark, str(tmp_path), "posts"), posts_df.collect())


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ratings.csv"):
        read_table(spark, str(tmp_path), "ratings")


def test_spread_repartitions_only_small_scans(spark):
    parallelism = spark.sparkContext.defaultParallelism
    large_df = spark.range(0, 1000, 1, parallelism + 1)
    assert spread(large_df) is large_df
    assert spread(spark.range(0, 1000, 1, 1)).rdd.getNumPartitions() == parallelism


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def session_without_shared_folder(master: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_shared_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_without_shared_folder(master))


def test_local_session_gets_default_shared_dir():
    assert Path(get_shared_dir(session_without_shared_folder("local[2]"))).is_dir()


def test_replace_supports_reading_from_target_table(spark, store):
    store.replace("numbers", spark.range(2))
    store.append("numbers", spark.range(2, 3))
    store.replace(
        "numbers",
        store.read("numbers").select((col("id") * 10).alias("id")),
        tag="tenfold",
    )
    assert_rows_equal(store.read("numbers"), [(0,), (10,), (20,)])
    assert (
        store.has("numbers", "tenfold")
        and not store.has("numbers", "other")
        and not store.has("letters")
    )


def test_failed_write_preserves_existing_table(spark, store):
    store.replace("numbers", spark.range(1))
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "if(id < 7, id, raise_error('stop')) AS id"
    )
    for write in (store.replace, store.append):
        with pytest.raises(PySparkException):
            write("numbers", failing_df)
    assert_rows_equal(store.read("numbers"), [(0,)])


def test_read_ignores_uncommitted_files(spark, store):
    store.replace("numbers", spark.range(1))
    store.append("numbers", spark.range(5, 9))
    (Path(store.folders("numbers")[-1]) / "_SUCCESS").unlink()
    store.append("numbers", spark.range(1, 2))
    assert_rows_equal(store.read("numbers"), [(0,), (1,)])


def test_replace_partitions_overwrites_only_affected_partitions(table, store):
    store.replace_partitions(
        "cells", table([("old", 1), ("old", 2)], "value string, part int"), "part"
    )
    store.replace_partitions(
        "cells", table([("new", 2), ("new", 3)], "value string, part int"), "part"
    )
    assert_rows_equal(store.read("cells"), [("old", 1), ("new", 2), ("new", 3)])


def test_replace_rejects_path_traversal_in_tag(spark, store):
    with pytest.raises(ValueError, match="tag"):
        store.replace("numbers", spark.range(1), tag="../elsewhere")


def test_read_together_returns_latest_complete_snapshot(spark, store):
    with pytest.raises(FileNotFoundError):
        store.read_together(["left", "right"])
    for size in (1, 2):
        store.replace_together({"left": spark.range(size), "right": spark.range(size)})
    assert [df.count() for df in store.read_together(["left", "right"])] == [2, 2]
    (Path(store.folders("right")[0]) / "_SUCCESS").unlink()
    assert [df.count() for df in store.read_together(["left", "right"])] == [1, 1]


@pytest.mark.parametrize("last", ['"a, ""b"""', '"two\nlines"'])
def test_large_csv_is_split_across_partitions(spark, tmp_path, settings, last):
    settings("spark.sql.files.maxPartitionBytes", "2k")
    (tmp_path / "large.csv").write_text(
        "id,text\n" + "1,plain\n" * 1000 + f"2,{last}\n"
    )
    df = files.read_csv(spark, str(tmp_path / "large.csv"), "id int, text string")
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1001 and max(partition_sizes) < 300


def test_session_config_skips_multiline_detection(spark, settings):
    settings(files.MULTILINE_CONFIG_KEY, "false")
    assert not files.has_multiline_records(spark, "never read")
