"""Test shop event ingestion and customer journey analytics."""

import re
from datetime import date, datetime

import pytest

from tabulith.operators import skew
from tabulith.operators.markov import propagate
from tabulith.plans.shop import events, journeys
from tabulith.streaming import visits
from tests.comparing import assert_query_matches_its_sql, assert_rows_equal

# The malformed lines in the second file are synthetic.
EVENT_FILES = {
    "monday.csv": """timestamp;customer_no;location
2024-01-01 08:00:00;1;fruit
2024-01-01 08:02:00;1;dairy
2024-01-01 08:05:00;1;checkout
2024-01-01 08:00:00;2;fruit
2024-01-01 08:00:00;2;fruit
2024-01-01 08:01:00;2;checkout
""",
    "tuesday.csv": """timestamp;customer_no;location
2024-01-02 09:00:00;1;dairy
02.01.2024 09:00;3;dairy
;3;dairy
2024-01-02 09:00:00;three;dairy
2024-01-02 09:00:00;3;dairy;extra
2024-01-02 09:00:00;;dairy
2024-01-02 09:00:00;3;""
""",
    "notes.txt": "heading\n2024-01-02 09:00:00;9;spices\n",
}


@pytest.fixture
def event_folder(tmp_path) -> str:
    for name, content in EVENT_FILES.items():
        (tmp_path / name).write_text(content)
    return str(tmp_path)


@pytest.mark.parametrize(
    "query",
    [
        journeys.transition_matrix,
        journeys.aisle_revenue,
        journeys.aisle_traffic,
        journeys.visit_duration,
        journeys.dwell_time,
        journeys.entry_aisle_shares,
        journeys.state_distribution,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_query_matches_its_sql(spark, query, data_dir)


def test_transition_matrix_from_csv_directory(spark, event_folder, store):
    journeys.run_transition_matrix(spark, event_folder, store.root)
    assert_rows_equal(
        store.read("transition_matrix"),
        [
            ("fruit", "dairy", 1, 0.5),
            ("fruit", "checkout", 1, 0.5),
            ("dairy", "checkout", 2, 1.0),
            ("checkout", "checkout", 2, 1.0),
            ("", "checkout", 1, 1.0),
        ],
    )


def test_large_file_is_read_in_parallel_and_malformed_line_is_reported(
    spark, tmp_path, store, settings, caplog
):
    settings("spark.sql.files.maxPartitionBytes", "8k")
    lines = [f"2024-01-01 08:00:00;{customer_no};fruit" for customer_no in range(1000)]
    (tmp_path / "all.csv").write_text(
        "\n".join(["ts;customer_no;aisle", *lines, "yesterday;1;fruit"])
    )
    assert len(events.read_events(spark, str(tmp_path)).inputFiles()) > 2
    assert_rows_equal(
        journeys.run_transition_matrix(spark, str(tmp_path), store.root),
        [("fruit", "checkout", 1000, 1.0)],
    )
    assert_rows_equal(
        store.read("rejected_events").select("ts", "reason"),
        [("yesterday", "unreadable_time")],
    )
    assert "1 unreadable lines" in caplog.text


@pytest.mark.parametrize(
    "job",
    [journeys.run_transition_matrix, events.run_event_ingest, visits.run_visit_updates],
)
def test_unclosed_quote_rejects_one_line_and_preserves_multiline_fields(
    spark, tmp_path, store, settings, job
):
    settings("spark.sql.files.maxPartitionBytes", "8k")
    lines = [f"2024-01-01 08:00:00;{customer_no};fruit" for customer_no in range(999)]
    # Intentionally malformed: the closing quote is missing.
    bad_line = '2024-01-01 08:00:00;5000;"dairy'
    content = [
        "ts;customer_no;aisle",
        *lines[:10],
        bad_line,
        *lines[10:],
        '2024-01-01 08:00:00;6000;"two\r\nlines"',
    ]
    (tmp_path / "all day.csv").write_bytes("\n".join(content).encode())
    result_df = job(spark, str(tmp_path), store.root)
    [aisle_col] = {"src", "aisle", "entry_aisle"} & set(result_df.columns)
    counts_df = (
        result_df.select(aisle_col, "transitions")
        if aisle_col == "src"
        else result_df.groupBy(aisle_col).count()
    )
    assert_rows_equal(counts_df, [("fruit", 999), ("two\r\nlines", 1)])
    rejected_df = store.read("rejected_events").select(
        "file_name", "bad_line", "reason"
    )
    assert_rows_equal(rejected_df, [("all day.csv", bad_line, "unreadable_line")])


def test_revenue_is_counted_once_per_aisle_and_minute(spark, event_folder, store):
    assert_rows_equal(
        journeys.run_aisle_revenue(spark, event_folder, store.root),
        [("fruit", 1, 4), ("dairy", 2, 10)],
    )
    assert (datetime(2024, 1, 1, 8), "fruit", 4) in map(
        tuple, store.read("revenue_by_minute").collect()
    )


def test_ingest_quarantines_invalid_lines(spark, event_folder, store):
    loaded_rows = events.run_event_ingest(spark, event_folder, store.root).collect()
    assert len(loaded_rows) == 7
    assert (
        date(2024, 1, 2),
        1,
        datetime(2024, 1, 2, 9),
        "dairy",
        9,
        0,
        "Tuesday",
    ) in map(tuple, loaded_rows)
    reasons = [
        "unreadable_time",
        "missing_time",
        *["unreadable_line"] * 2,
        "missing_customer",
        "missing_aisle",
    ]
    rejected_df = store.read("rejected_events").select("file_name", "reason")
    assert_rows_equal(rejected_df, [("tuesday.csv", reason) for reason in reasons])


def test_state_without_outgoing_transitions_is_absorbing(table):
    transitions_df = table(
        [("a", "a", 0.5), ("a", "end", 0.5)],
        "src string, dst string, probability double",
    )
    initial_df = table([("all", "a", 1.0)], "cohort string, state string, share double")
    expected_transient = [("all", step, "a", 0.5**step) for step in range(1, 14)]
    expected_absorbed = [("all", step, "end", 1 - 0.5**step) for step in range(1, 14)]
    assert_rows_equal(
        propagate(transitions_df, initial_df, 13),
        expected_transient + expected_absorbed,
    )


@pytest.fixture
def busy_day(table, monkeypatch):
    """Return a DataFrame of 900 events, with the target task size lowered to 20 rows."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    journey = list(enumerate(["fruit", "dairy", "checkout"]))
    rows = [
        (datetime(2024, 1, 1, 8, minute), i, aisle)
        for i in range(300)
        for minute, aisle in journey
    ]
    return table(rows, "ts timestamp_ntz, customer_no bigint, aisle string")


def get_visit_shuffle_partition_counts(df, capsys) -> set[int]:
    """Return the distinct partition counts of the plan's shuffles on the visit key."""
    df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(visit_date#\d+, customer_no.*?, (\d+)\)",
        capsys.readouterr().out,
    )
    return set(map(int, partition_counts))


def test_minutes_per_aisle_scales_partitions_with_event_count(busy_day, capsys):
    minutes_df = journeys.minutes_per_aisle(busy_day)
    assert get_visit_shuffle_partition_counts(minutes_df, capsys) == {46}
    assert_rows_equal(
        minutes_df,
        [(date(2024, 1, 1), i, 0.0, 1.0, 0.0, 1.0, 0.0, 0.0) for i in range(300)],
    )


def test_entry_shares_scale_partitions_with_event_count(busy_day, capsys):
    shares_df = journeys.compute_entry_shares(busy_day)
    assert get_visit_shuffle_partition_counts(shares_df, capsys) == {46}
    assert_rows_equal(shares_df, [("fruit", 300, 1.0)])


def test_build_visits_returns_one_row_per_skewed_or_regular_visit(
    busy_day, monkeypatch
):
    monkeypatch.setattr(skew, "_PROBED_SHARE", 1.0)
    skewed_df = busy_day.selectExpr("ts", "0L AS customer_no", "aisle")
    visits_df = journeys.build_visits(busy_day.union(skewed_df))
    assert_rows_equal(
        visits_df.select("customer_no", "duration_seconds"),
        [(i, 120) for i in range(300)],
    )


def test_transitions_scale_partitions_with_event_count(busy_day, capsys):
    transitions_df = journeys.estimate_transition_probabilities(busy_day)
    assert get_visit_shuffle_partition_counts(transitions_df, capsys) == {46}
    state_pairs = [("fruit", "dairy"), ("dairy", "checkout"), ("checkout", "checkout")]
    assert_rows_equal(transitions_df, [(*pair, 300, 1.0) for pair in state_pairs])


def test_traffic_scales_partitions_with_event_count(busy_day, capsys):
    traffic_df = journeys.aggregate_traffic(busy_day)
    assert get_visit_shuffle_partition_counts(traffic_df, capsys) == {46}
    assert_rows_equal(
        traffic_df.where("aisle IS NULL"),
        [("weekday_hour", None, "Monday", 8, 900, 300)],
    )
