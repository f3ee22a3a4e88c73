"""Shared fixtures: a Spark session, the sample tables, and factories for small test tables."""

import os
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabulith.session import build_session
from tabulith.sources.schemas import INPUT_SCHEMAS
from tabulith.sources.store import Store
from tests.comparing import records
from tests.odd_rows import EDGE_CASE_ROWS

# The tests run many short queries on small data, which do not benefit from a large heap.
JVM_OPTIONS = "-XX:+UseParallelGC -Xmn256m -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving to expose results that wrongly depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_root, tmp_path_factory) -> str:
    """Return a directory of the smallest sample tables with the edge-case rows appended."""
    directory = tmp_path_factory.mktemp("tables")
    for name, edge_case_rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(sample_root / "sf0.001" / f"{name}.parquet")
        combined = pa.concat_tables(
            [sample, pa.Table.from_pylist(edge_case_rows, sample.schema)]
        )
        pq.write_table(combined, directory / f"{name}.parquet")
    return str(directory)


@pytest.fixture(scope="session")
def larger_dir(sample_root) -> str:
    """Return a directory of sample tables that are large enough to train models on."""
    return str(sample_root / "sf0.01")


def _to_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from dicts or from tuples of the leading columns. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and a DDL schema."""
    return lambda rows, schema: spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


@pytest.fixture(scope="session")
def folder_of(spark, tmp_path_factory):
    """Return a function that writes input tables, given as rows by table name, to a new data directory."""

    def write_tables(**tables: list) -> str:
        directory = tmp_path_factory.mktemp("input")
        for name, rows in tables.items():
            pq.write_table(
                _to_arrow_table(rows, INPUT_SCHEMAS[name]),
                directory / f"{name}.parquet",
            )
        return str(directory)

    return write_tables


@pytest.fixture
def settings(spark):
    """Return a function that sets Spark configs for one test. Teardown unsets them rather than restoring old values."""
    changed_keys = []

    def set_conf(name: str, value: str) -> None:
        changed_keys.append(name)
        spark.conf.set(name, value)

    yield set_conf
    for name in changed_keys:
        spark.conf.unset(name)


@pytest.fixture
def store(spark, tmp_path_factory) -> Store:
    return Store(spark, str(tmp_path_factory.mktemp("output")))


@pytest.fixture(scope="session")
def lexicon(data_dir) -> dict[str, dict]:
    return {entry["word"]: entry for entry in records(data_dir, "lexicon")}
