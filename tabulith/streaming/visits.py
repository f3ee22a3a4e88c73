"""Incremental updates of the shop visits table from a stream of event files.

Events can arrive arbitrarily late, so no watermark could safely evict streaming state. State is kept
in the stored tables instead. Each batch only appends partial visits to ``visit_updates``, and
``read_visits`` merges them with ``visits`` on read. The updates are periodically compacted into the
affected date partitions of ``visits``. The merge uses min/max aggregates, so it is idempotent: a partial
visit written twice after a restart does not change the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.streaming import StreamingQuery

from tabulith.operators.reshape import literal_table, union_by_name
from tabulith.plans.shop.events import (
    EVENT_FILE_GLOB,
    EVENT_FILE_SCHEMA,
    REJECTED_EVENTS,
    validate_lines,
    filter_parsed_events,
    filter_malformed_lines,
)
from tabulith.plans.shop.journeys import merge_visits, single_event_visits
from tabulith.sources.records import LINE_READ_OPTIONS, add_file_metadata
from tabulith.sources.store import Store
from tabulith.sources.workspace import stage
from tabulith.streaming import build_file_stream_reader, with_checkpoint_and_trigger

VISITS_TABLE = "visits"
VISIT_UPDATES_TABLE = "visit_updates"
BATCHES_PER_COMPACTION = 16
# Rewrite partitions only once updates reach this fraction of their rows, so the amortised cost per update is constant.
MIN_COMPACTION_RATIO = 0.25


def read_visits(store: Store) -> DataFrame:
    """Return the visits as of the last completed batch."""
    empty_events = filter_parsed_events(
        literal_table(store.spark, [], EVENT_FILE_SCHEMA)
    )
    # Read the updates first, so that a concurrent compaction duplicates them rather than hiding them.
    stored_dfs = [
        store.read(name)
        for name in (VISIT_UPDATES_TABLE, VISITS_TABLE)
        if store.has(name)
    ]
    return merge_visits(union_by_name([single_event_visits(empty_events), *stored_dfs]))


def write_visit_batch(store: Store, lines: DataFrame, batch_id: int) -> None:
    """Append a batch's partial visits, and its rejected lines unless an earlier attempt already wrote them."""
    validated = stage(validate_lines(lines))
    batch_tag = f"batch{batch_id}"
    if (
        not store.has(REJECTED_EVENTS, batch_tag)
        and not filter_malformed_lines(validated).isEmpty()
    ):
        store.append(REJECTED_EVENTS, filter_malformed_lines(validated), batch_tag)
    store.append(
        VISIT_UPDATES_TABLE,
        merge_visits(single_event_visits(filter_parsed_events(validated))),
    )
    if len(store.folders(VISIT_UPDATES_TABLE)) > BATCHES_PER_COMPACTION:
        compact_visits(store)


def compact_visits(store: Store) -> None:
    """Compact the updates into one version, and merge them into ``visits`` if they reach ``MIN_COMPACTION_RATIO``."""
    updates = store.replace(
        VISIT_UPDATES_TABLE, merge_visits(store.read(VISIT_UPDATES_TABLE))
    )
    update_count, dates = updates.agg(count("*"), collect_set("visit_date")).first()
    affected_visits = (
        store.read(VISITS_TABLE).where(col("visit_date").isin(dates))
        if store.has(VISITS_TABLE)
        else updates.limit(0)
    )
    if update_count and update_count >= MIN_COMPACTION_RATIO * affected_visits.count():
        merged = merge_visits(updates.unionByName(affected_visits))
        store.replace_partitions(
            VISITS_TABLE, merged.hint("rebalance", "visit_date"), "visit_date"
        )
        store.replace(VISIT_UPDATES_TABLE, updates.limit(0))


def start_visit_updates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the visits and ``rejected_events`` from semicolon-separated event files."""
    store = Store(spark, output_dir)
    reader = build_file_stream_reader(spark, "value string", files_per_batch)
    lines = add_file_metadata(
        reader.text(input_dir, pathGlobFilter=EVENT_FILE_GLOB, **LINE_READ_OPTIONS)
    )
    writer = lines.writeStream.foreachBatch(
        lambda batch, batch_id: write_visit_batch(store, batch, batch_id)
    )
    return with_checkpoint_and_trigger(
        writer, output_dir, VISITS_TABLE, interval
    ).start()


def run_visit_updates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the visits from the event files that have arrived since the last run."""
    start_visit_updates(
        spark, input_dir, output_dir, files_per_batch
    ).awaitTermination()
    return read_visits(Store(spark, output_dir))
