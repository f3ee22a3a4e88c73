"""Checkpointing and staging of intermediate results so that they survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``. The setting is
optional only in local mode, where all tasks share one disk.
"""

import functools
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that lasts for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="tabulith-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which is accessible to all executors."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach."
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str = "output") -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage, preserving partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a Parquet staging table and read it back.

    Unlike a checkpoint, this allows downstream column pruning and gives Spark accurate size
    statistics for broadcast join decisions.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
