"""Versioned Parquet table storage for job outputs.

Overwriting a directory in place loses the old table if the job fails midway. Instead, every write goes
to a new directory, ``<root>/<table>/version=<number>-<kind>[-<tag>]``, which is committed only once Spark
writes its ``_SUCCESS`` marker. Readers therefore see either the old table or the new one, a job can replace
a table it is reading, and nothing is ever deleted. Each table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabulith.session import run_concurrently
from tabulith.sources.folders import list_folders, path_exists

# Set explicitly because some clusters disable the _SUCCESS marker.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

_VERSION_PATTERN = re.compile(
    r"version=(?P<number>\d+)-(?P<kind>full|append|patch)(?:-(?P<tag>[\w.-]+))?"
)


@dataclass(frozen=True)
class Store:
    """Named tables under one root directory, with atomic writes per table."""

    spark: SparkSession
    root: str

    def has(self, name: str, tag: str | None = None) -> bool:
        """Return whether the table exists or, given a tag, whether a write with that tag was committed."""
        return any(self._finished(name, tag))

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot."""
        reader = self.spark.read.option("basePath", f"{self.root}/{name}")
        return reader.parquet(*self.folders(name)).drop("version")

    def read_tagged(self, name: str, tag: str) -> DataFrame:
        """Read the latest committed write with the given tag, even if newer versions exist."""
        if (version := next(self._finished(name, tag), None)) is None:
            raise FileNotFoundError(
                f"No write of {name!r} in {self.root} has the tag {tag!r}."
            )
        return self.spark.read.parquet(self._folder(name, version))

    def read_together(self, names: Sequence[str]) -> list[DataFrame]:
        """Read the tables from the latest ``replace_together`` call that committed all of them."""
        for candidate in self._finished(names[0]):
            versions = [
                next(self._finished(name, candidate["tag"]), None) for name in names
            ]
            if candidate["tag"] and all(versions):
                return [
                    self.spark.read.parquet(self._folder(*table_version))
                    for table_version in zip(names, versions)
                ]
        raise FileNotFoundError(
            f"There is no complete set of {', '.join(names)} in {self.root}."
        )

    def folders(self, name: str) -> list[str]:
        """Return the directories that make up the table's current snapshot, oldest first."""
        snapshot_paths: dict[str, str] = {}
        for version in self._finished(name):
            version_dir = self._folder(name, version)
            if version["kind"] == "patch":
                snapshot_paths = {
                    partition: f"{version_dir}/{partition}"
                    for partition in list_folders(self.spark, version_dir)
                } | snapshot_paths
            else:
                snapshot_paths = {version_dir: version_dir} | snapshot_paths
            if version["kind"] == "full":
                break
        if not snapshot_paths:
            raise FileNotFoundError(f"There is no table {name!r} in {self.root}.")
        return list(snapshot_paths.values())

    def replace(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        version_dir = self._next_folder(name, "full", tag)
        df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def replace_all(
        self, tables: Mapping[str, DataFrame], tag: str | None = None
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return them read back from storage."""
        stored_dfs = run_concurrently(
            self.spark, lambda name: self.replace(name, tables[name], tag), tables
        )
        return dict(zip(tables, stored_dfs))

    def replace_together(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite tables that must stay mutually consistent, such as a model's components; see ``read_together``."""
        return self.replace_all(tables, tag=uuid.uuid4().hex)

    def append(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``df`` to the table and return the appended rows read back from storage."""
        version_dir = self._next_folder(name, "append", tag)
        df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_column: str
    ) -> None:
        """Overwrite the partitions present in ``df``. The table must be written only through this method."""
        df.write.options(**_SUCCESS_MARKER_OPTIONS).partitionBy(
            partition_column
        ).parquet(self._next_folder(name, "patch"))

    def export(self, name: str, df: DataFrame, write_fn: Callable[..., None]) -> None:
        """Write ``df`` in another file format using a writer from ``files``; ``folders`` returns the output path."""
        write_fn(df, self._next_folder(name, "full"), **_SUCCESS_MARKER_OPTIONS)

    def _versions(self, name: str) -> list[re.Match]:
        matches = map(
            _VERSION_PATTERN.fullmatch, list_folders(self.spark, f"{self.root}/{name}")
        )
        return sorted(filter(None, matches), key=lambda version: int(version["number"]))

    def _folder(self, name: str, version: re.Match) -> str:
        return f"{self.root}/{name}/{version.string}"

    def _finished(self, name: str, tag: str | None = None) -> Iterator[re.Match]:
        """Yield committed versions, newest first, checking each ``_SUCCESS`` marker lazily."""
        for version in reversed(self._versions(name)):
            if tag in (None, version["tag"]) and path_exists(
                self.spark, f"{self._folder(name, version)}/_SUCCESS"
            ):
                yield version

    def _next_folder(self, name: str, kind: str, tag: str | None = None) -> str:
        next_number = 1 + max(
            (int(version["number"]) for version in self._versions(name)), default=0
        )
        version = f"version={next_number:06d}-{kind}" + (f"-{tag}" if tag else "")
        if not _VERSION_PATTERN.fullmatch(version):
            raise ValueError(
                f"A tag holds only letters, digits, '_', '.' and '-', not {tag!r}."
            )
        return f"{self.root}/{name}/{version}"
