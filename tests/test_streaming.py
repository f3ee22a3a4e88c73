"""Tests that streaming jobs match the batch jobs across multiple micro-batches, restarts and replays."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, sha2, unhex, xxhash64

from tabulith.plans import expected_sql
from tabulith.sources.files import write_csv, write_json
from tabulith.sources.store import Store
from tabulith.sources.tables import read_table
from tabulith.streaming import archive, posts, visits
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql

MATCHING_POSTS_SQL = expected_sql("tabulith.plans.posts", "matching_posts")


def split_into_batches(df):
    """Split rows by hash into two batches of two files each, so that many rows arrive late."""
    in_first_batch = xxhash64(*df.columns) % 2 == 0
    return [
        df.where(in_first_batch).repartition(2),
        df.where(~in_first_batch).repartition(2),
    ]


def delete_last_commit(output_dir: str, table: str) -> None:
    """Simulate a query that stopped after writing its last batch but before committing it to the checkpoint."""
    commits_dir = Path(output_dir, "_progress", table, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


def test_ingest_writes_matching_rows_exactly_once(spark, data_dir, tmp_path, store):
    # Synthetic truncated record.
    (tmp_path / "broken.json").write_text(
        '{"lang": "en", "full_text": "climate change\n'
    )
    for batch_df in split_into_batches(read_table(spark, data_dir, "posts")):
        write_json(batch_df, str(tmp_path))
        stored_df = posts.run_post_ingest(
            spark, str(tmp_path), store.root, files_per_batch=1
        )
        delete_last_commit(store.root, posts.MATCHING_POSTS_TABLE)
    assert_matches_sql(
        stored_df,
        f"SELECT {', '.join(stored_df.columns)} FROM ({MATCHING_POSTS_SQL})",
        data_dir,
    )
    rejected_df = spark.read.parquet(f"{store.root}/{posts.REJECTED_POSTS_TABLE}")
    assert_rows_equal(
        rejected_df, [("broken.json", '{"lang": "en", "full_text": "climate change')]
    )


def test_dedup_state_persists_across_restart(spark, data_dir, tmp_path, store):
    snapshots = []
    for batch_df in split_into_batches(read_table(spark, data_dir, "posts")):
        write_json(batch_df, str(tmp_path))
        stored_df = posts.run_post_dedup(
            spark, str(tmp_path), store.root, files_per_batch=1
        )
        snapshots.append([tuple(row) for row in stored_df.collect()])
        delete_last_commit(store.root, posts.DISTINCT_POSTS_TABLE)
    _, matching_rows = run_sql(
        f"SELECT {', '.join(stored_df.columns)} FROM ({MATCHING_POSTS_SQL})", data_dir
    )
    assert set(snapshots[0]) < set(snapshots[1]) <= set(matching_rows)
    assert sorted(row[0] for row in snapshots[1]) == sorted(
        {row[0] for row in matching_rows}
    )


def test_dedup_drops_duplicates_after_state_eviction_and_keeps_late_posts(
    spark, tmp_path, store
):
    for post_id, (year, text) in enumerate(
        [(2024, "a"), (2025, "b"), (2026, "c"), (2027, "a"), (1999, "late")]
    ):
        # Synthetic post.
        post = {
            "post_id": post_id,
            "created_at": f"{year}-03-01T12:00:00",
            "lang": "en",
        }
        input_file = tmp_path / f"{post_id}.json"
        input_file.write_text(
            json.dumps(post | {"full_text": f"climate change {text}"})
        )
        os.utime(input_file, (1000 + post_id, 1000 + post_id))
    assert posts.read_distinct_posts(store).isEmpty()
    query = posts.start_post_dedup(
        spark, str(tmp_path), store.root, files_per_batch=1, recent="1 millisecond"
    )
    query.awaitTermination()
    assert_rows_equal(
        posts.read_distinct_posts(store).select("post_id"), [(0,), (1,), (2,), (4,)]
    )
    states = [progress.stateOperators[0] for progress in query.recentProgress]
    assert (
        sum(state.numRowsUpdated for state in states) == 5
        and max(state.numRowsTotal for state in states) <= 2
    )
    assert store.has(posts.DISTINCT_POSTS_TABLE, f"{query.id}.0")


def make_digests(spark, start: int, end: int):
    return spark.range(start, end, 1, 2).withColumn(
        "digest", unhex(sha2(col("id").cast("string"), 256))
    )


def test_growing_archive_retains_all_digests_with_few_filter_false_positives(
    spark, store, monkeypatch
):
    monkeypatch.setattr(archive, "BATCHES_PER_COMPACTION", 1)
    digest_archive = archive.DigestArchive(store, "seen")
    for start, end in [
        (0, 3000),
        (3000, 3010),
        (3010, 4000),
        (4000, 9000),
        (9000, 9001),
    ]:
        digest_archive.add(make_digests(spark, start, end))
        assert_rows_equal(
            digest_archive.unseen(make_digests(spark, 0, end + 2)).select("id"),
            [(end,), (end + 1,)],
        )
    assert digest_archive.suspects(make_digests(spark, 10_000, 30_000)).count() < 100
    assert (
        store.read("seen_filter").count() <= 4500
        and len(store.folders("seen_recent")) == 1
    )


@pytest.mark.parametrize(
    "failing_write",
    [posts.DISTINCT_POSTS_TABLE, "post_digests_filter", "post_digests_recent"],
)
def test_batch_retry_is_idempotent_after_any_write_failure(spark, store, failing_write):
    class FailingStore(Store):
        def append(self, name, *args):
            if name == failing_write:
                raise OSError("Stopped.")
            return super().append(name, *args)

    posts.append_new_posts(store, make_digests(spark, 0, 3), "first")
    with pytest.raises(OSError, match="Stopped"):
        posts.append_new_posts(
            FailingStore(spark, store.root), make_digests(spark, 2, 5), "second"
        )
    posts.append_new_posts(store, make_digests(spark, 2, 5), "second")
    assert_rows_equal(store.read(posts.DISTINCT_POSTS_TABLE), [(i,) for i in range(5)])
    assert (
        archive.DigestArchive(store, posts.DIGEST_ARCHIVE_NAME)
        .unseen(make_digests(spark, 0, 6))
        .count()
        == 1
    )


def test_late_events_update_visits_across_compactions(
    spark, data_dir, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(visits, "BATCHES_PER_COMPACTION", 1)
    input_glob = f"{tmp_path}/*"
    (tmp_path / "nothing_yet").mkdir()
    assert visits.run_visit_updates(spark, input_glob, store.root).isEmpty()
    for index, batch_df in enumerate(
        split_into_batches(read_table(spark, data_dir, "shop_events").drop("file_name"))
    ):
        write_csv(
            batch_df,
            f"{tmp_path}/{index}",
            sep=";",
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        )
        stored_df = visits.run_visit_updates(
            spark, input_glob, store.root, files_per_batch=1
        )
        delete_last_commit(store.root, visits.VISITS_TABLE)
    assert_matches_sql(
        stored_df, expected_sql("tabulith.plans.shop", "visit_duration"), data_dir
    )


def test_small_batch_skips_partition_rewrite_and_quarantines_corrupt_line_once(
    spark, tmp_path, store
):
    header = "ts;customer_no;aisle\n"
    (tmp_path / "day.csv").write_text(
        header + "".join(f"2024-01-01 09:00:00;{i};fruit\n" for i in range(100))
    )
    visits.run_visit_updates(spark, str(tmp_path), store.root)
    visits.compact_visits(store)
    initial_dirs = store.folders(visits.VISITS_TABLE)

    # Synthetic late event and corrupt line.
    (tmp_path / "late.csv").write_text(
        header + "2024-01-01 08:59:00;7;dairy\n2024-01-01 09:00:00;seven;dairy\n"
    )
    for _ in range(2):
        visits.run_visit_updates(spark, str(tmp_path), store.root)
        delete_last_commit(store.root, visits.VISITS_TABLE)
    visits.compact_visits(store)
    assert (
        store.folders(visits.VISITS_TABLE) == initial_dirs
        and store.read(visits.VISIT_UPDATES_TABLE).count() == 1
    )
    visits_df = visits.read_visits(store).select("duration_seconds", "entry_aisle")
    assert_rows_equal(visits_df, [(60, "dairy"), *[(0, "fruit")] * 99])
    assert_rows_equal(
        store.read("rejected_events").select("file_name", "reason"),
        [("late.csv", "unreadable_line")],
    )
