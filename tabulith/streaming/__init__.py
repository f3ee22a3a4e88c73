"""Structured Streaming jobs that ingest files as they arrive in a directory.

A ``start_...`` function starts a query and returns it. Without an ``interval``, the query processes
all available files and stops; with one, such as ``"1 minute"``, it keeps running.
A ``run_...`` function processes the available files and returns the stored table. Checkpoints are kept
under the output directory, so restarting with the same directories resumes where the last query stopped.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter


def build_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Build a file stream reader with the given schema and an optional limit on files per micro-batch."""
    reader = spark.readStream.schema(schema)
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def with_checkpoint_and_trigger(
    writer: DataStreamWriter, output_dir: str, table_name: str, interval: str | None
) -> DataStreamWriter:
    """Set the writer's trigger and a checkpoint location alongside its output table."""
    trigger_options = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.option(
        "checkpointLocation", f"{output_dir}/_progress/{table_name}"
    ).trigger(**trigger_options)
