"""Shop event ingestion. Each event records that a customer (``customer_no``) entered an ``aisle`` at ``ts``.

A *visit* is one customer on one calendar date. Customer numbers are reused across days, so the date
is part of the key.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, hour, isnotnull, isnull, minute, when
from pyspark.sql.types import StructType

from tabulith.functions.times import parse_timestamp, weekday_name
from tabulith.operators.constraints import first_violated_rule
from tabulith.sources.files import (
    CSV_DIALECT,
    PRESERVE_EMPTY_STRING_OPTIONS,
    has_multiline_records,
    read_lines_with_metadata,
)
from tabulith.sources.folders import path_exists
from tabulith.sources.records import file_name, parse_records, split_records
from tabulith.sources.store import Store
from tabulith.sources.tables import read_table
from tabulith.sources.workspace import stage

VISIT_KEY = ["visit_date", "customer_no"]
REJECTED_EVENTS = "rejected_events"

EVENT_FILE_GLOB = "*.csv"

# Read the timestamp as a string so that a single format can be enforced.
_EVENT_FIELDS = "ts string, customer_no bigint, aisle string"
_EVENT_CSV_OPTIONS = CSV_DIALECT | PRESERVE_EMPTY_STRING_OPTIONS | {"sep": ";"}

# ``bad_line`` is the corrupt record column, for lines that do not match the schema.
EVENT_FILE_SCHEMA = f"{_EVENT_FIELDS}, bad_line string"


def filter_parsed_events(lines_df: DataFrame) -> DataFrame:
    """Return the events from lines that match the schema. Unparseable timestamps become null."""
    return lines_df.where(isnull("bad_line")).select(
        parse_timestamp("ts").alias("ts"), "customer_no", "aisle"
    )


def _line_rejection_reason() -> Column:
    """Return the reason a line is rejected, or null if it is a valid, complete event."""
    return first_violated_rule(
        {
            "unreadable_line": isnotnull("bad_line"),
            "missing_time": isnull("ts"),
            "unreadable_time": isnull(parse_timestamp("ts")),
            "missing_customer": isnull("customer_no"),
            "missing_aisle": isnull("aisle") | (col("aisle") == ""),
        }
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse event file lines from ``add_file_metadata``, adding ``file_name`` and a rejection ``reason``.

    A quoted aisle may contain line breaks. An unclosed quote marks only its own line as malformed.
    """
    records_df = split_records(lines_df, _EVENT_CSV_OPTIONS["sep"]).rows.where(
        "NOT is_header"
    )
    bad_line = when(isnotnull("defect"), col("record"))
    parsed_df = parse_records(
        records_df, StructType.fromDDL(_EVENT_FIELDS), _EVENT_CSV_OPTIONS
    )
    return _with_rejection_reason(
        parsed_df.select("row.*", bad_line.alias("bad_line"), "file_path")
    )


def _with_rejection_reason(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumns(
        {"file_name": file_name("file_path"), "reason": _line_rejection_reason()}
    ).drop("file_path")


def filter_malformed_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines rejected for a parse error rather than a missing value."""
    return validated_df.where(col("reason").startswith("unreadable"))


def read_event_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and validate a directory of semicolon-delimited CSV files, staging the result to avoid reparsing."""
    if has_multiline_records(spark, input_dir, EVENT_FILE_GLOB):
        return stage(
            validate_lines(read_lines_with_metadata(spark, input_dir, EVENT_FILE_GLOB))
        )
    options = _EVENT_CSV_OPTIONS | {
        "pathGlobFilter": EVENT_FILE_GLOB,
        "columnNameOfCorruptRecord": "bad_line",
    }
    parsed_df = spark.read.schema(EVENT_FILE_SCHEMA).options(**options).csv(input_dir)
    return stage(_with_rejection_reason(parsed_df.select("*", "_metadata.file_path")))


def visit_events(events_df: DataFrame) -> DataFrame:
    """Drop incomplete events and add the visit key, returning ``(visit_date, customer_no, ts, aisle)``."""
    complete_df = events_df.where(
        isnotnull("ts") & isnotnull("customer_no") & isnotnull("aisle")
    )
    return complete_df.select(
        col("ts").cast("date").alias("visit_date"), "customer_no", "ts", "aisle"
    )


def read_events(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Read events from ``shop_events.parquet``, falling back to the daily CSV files in ``data_dir``.

    Malformed lines are counted in a warning and, if ``store`` is given, published as ``rejected_events``.
    """
    if path_exists(spark, f"{data_dir}/shop_events.parquet"):
        return read_table(spark, data_dir, "shop_events")
    validated_df = read_event_files(spark, data_dir)
    rejected_df = (
        store.replace(REJECTED_EVENTS, filter_malformed_lines(validated_df))
        if store
        else filter_malformed_lines(validated_df)
    )
    if rejected_count := rejected_df.count():
        logging.getLogger(__name__).warning(
            "Left out %d unreadable lines of the event files in %s.",
            rejected_count,
            data_dir,
        )
    return filter_parsed_events(validated_df)


def run_event_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Ingest a directory of daily event files into one typed table with visit keys and time parts.

    Publishes ``shop_events``, and ``rejected_events`` with the source file and reason for each rejected line.
    """
    validated_df = read_event_files(spark, input_dir)
    events_df = visit_events(
        filter_parsed_events(validated_df.where(isnull("reason")))
    ).withColumns(
        {
            "hour_of_day": hour("ts"),
            "minute_of_hour": minute("ts"),
            "weekday_name": weekday_name("ts"),
        }
    )
    rejected_df = validated_df.where(isnotnull("reason"))
    return Store(spark, output_dir).replace_all(
        {"shop_events": events_df, REJECTED_EVENTS: rejected_df}
    )["shop_events"]
