"""Test post collection, merging and warehouse transfer. The posts defined here are synthetic."""

from datetime import date, datetime

import pytest

from tabulith.plans import expected_sql
from tabulith.plans.posts import collection, warehouse
from tabulith.sources.files import write_json
from tabulith.sources.tables import read_table
from tests.comparing import (
    assert_matches_sql,
    assert_query_matches_its_sql,
    assert_rows_equal,
)


def make_post(post_id: int, text: str) -> tuple:
    return (post_id, datetime(2024, 3, 1), date(2024, 3, 1), "en", text)


@pytest.mark.parametrize(
    "query", [collection.post_cleaning, warehouse.post_warehouse_transfer]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_query_matches_its_sql(spark, query, data_dir)


def test_post_collection_from_json_is_idempotent(spark, data_dir, tmp_path, store):
    write_json(read_table(spark, data_dir, "posts"), str(tmp_path / "posts.json"))
    for _ in range(2):
        collection.run_post_collection(spark, str(tmp_path), store.root)
    sql = expected_sql("tabulith.plans.posts", "post_collection")
    assert_matches_sql(store.read(collection.COLLECTION_TABLE), sql, data_dir)


def test_merge_inserts_only_new_texts_and_is_idempotent(spark, folder_of, store):
    collection.run_post_merge(
        spark,
        folder_of(posts=[make_post(1, "globalwarming #climateaction")]),
        store.root,
    )
    increment_dir = folder_of(
        posts=[
            make_post(2, "#globalwarming climateaction"),
            make_post(3, "Climate change"),
        ]
    )
    merged_df = collection.run_post_merge(spark, increment_dir, store.root).select(
        "post_id", "hashtag", "inserted"
    )
    assert_rows_equal(
        merged_df, [(1, "#climateaction", False), (3, "climate change", True)]
    )
    rerun_df = collection.run_post_merge(spark, increment_dir, store.root)
    assert_rows_equal(rerun_df.select("post_id", "inserted"), [(1, False), (3, False)])
