"""Readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tabulith.session import run_concurrently
from tabulith.sources.files import read_csv, read_json
from tabulith.sources.folders import path_exists
from tabulith.sources.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, ``<name>.csv`` or ``<name>.json``, each of which may be a file or a directory.

    CSV and JSON are read with the table's declared schema.
    """
    base_path = f"{data_dir}/{name}"
    if path_exists(spark, f"{base_path}.parquet"):
        return spark.read.parquet(f"{base_path}.parquet")
    if path_exists(spark, f"{base_path}.csv"):
        return read_csv(spark, f"{base_path}.csv", INPUT_SCHEMAS[name])
    if path_exists(spark, f"{base_path}.json"):
        return read_json(spark, f"{base_path}.json", INPUT_SCHEMAS[name])
    raise FileNotFoundError(
        f"{data_dir} holds no {name}.parquet, {name}.csv or {name}.json."
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, listing their files concurrently."""
    return run_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def spread(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A few highly compressed row groups would leave most cores idle. A scan that already has more
    partitions than cores is returned unchanged, so large inputs are not shuffled.
    Hash partitioning on a unique key avoids the sort that round-robin partitioning requires.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= num_cores or df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores, *unique_key)
