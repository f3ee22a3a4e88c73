"""A sorted, block-compressed index of captures, with a sparse block directory.

Each line is a key and a JSON object separated by a tab. Spark range-partitions and sorts the lines, and
each task writes one shard file: gzip members of ``block_lines`` lines, followed by a directory with the
first key and byte range of every block. A lookup binary-searches the directory and reads only the
candidate blocks.
"""

import bisect
import functools
import itertools
import json
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    substr,
    when,
)

from tabulith.functions import ColumnOrName, as_column
from tabulith.llm.frames import let
from tabulith.llm.warc_records import SharedFiles, compress

BLOCK_LINES = 256
# Longer keys are truncated and suffixed with a hash of the full key, to bound the directory size per block.
MAX_KEY_CHARS = 512

_SHARD_SCHEMA = "first_key string, file string, offset bigint, length bigint"
_URL_PATTERN = (
    r"(?s)^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?(?:[^/?#@]*@)?"
    r"(\[[^\]]*\]|[^/?#:]*)(?::(?:80|443)(?!\d))?([^/?#]*)([^?#]*)\??([^#]*)"
)

# The file name, offset and length of a gzip member.
ByteRange = tuple[str, int, int]


def url_key(url: ColumnOrName) -> Column:
    """Build a SURT-style key, such as ``org,example,docs)/a?x=1``, so that a domain's pages sort together.

    The scheme, user info, a leading ``www``, default ports and the fragment are dropped. The host is
    lowercased and its labels reversed, and the query parameters are sorted.
    """

    def to_surt(url: Column) -> Column:
        host, port, path, query = (
            regexp_extract(url, _URL_PATTERN, group) for group in range(1, 5)
        )
        host_labels = reverse(
            split(regexp_replace(lower(host), r"^www\d*\.|\.$", ""), r"\.")
        )
        sorted_query = nullif(array_join(sort_array(split(query, "&")), "&"), lit(""))
        path_and_query = concat_ws("?", substr(path, lit(2)), sorted_query)
        return concat(array_join(host_labels, ","), port, lit(")/"), path_and_query)

    def truncate_key(key: Column) -> Column:
        truncated = concat(left(key, lit(MAX_KEY_CHARS)), md5(key))
        return when(F.length(key) > MAX_KEY_CHARS, truncated).otherwise(key)

    return let(let(as_column(url), to_surt), truncate_key)


def write_index(
    entries_df: DataFrame, folder_uri: str, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Write index shards from the ``key`` and ``entry`` columns, returning one row per shard.

    The write is lazy and runs when the result is evaluated. Each task attempt writes a uniquely named
    file, so only the files listed in the rows that Spark commits belong to the index.
    """

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["key"].to_pylist(), batch["entry"].to_pylist())
        )
        blocks = iter(lambda: list(itertools.islice(rows, block_lines)), [])
        if not (first_block := next(blocks, None)):
            return
        file_name = f"index/{uuid.uuid4().hex}.cdx.gz"
        directory = []
        with SharedFiles(folder_uri).create(file_name) as file:
            for block in itertools.chain([first_block], blocks):
                content = "".join(f"{key}\t{entry}\n" for key, entry in block)
                directory.append(
                    (block[0][0], file.tell(), file.write(compress(content.encode())))
                )
            offset = file.tell()
            length = file.write(compress(json.dumps(directory).encode()))
        yield pa.record_batch(
            {
                "first_key": [first_block[0][0]],
                "file": [file_name],
                "offset": [offset],
                "length": [length],
            }
        )

    # Use the entry as a tiebreaker, so that the captures of one key can span shards.
    sorted_df = entries_df.repartitionByRange("key", "entry").sortWithinPartitions(
        "key", "entry"
    )
    return sorted_df.mapInArrow(write_shard, _SHARD_SCHEMA)


class IndexReader:
    """Binary-search an index from inside a task, given the rows returned by ``write_index`` in shard order."""

    def __init__(
        self, files: SharedFiles, shards: Sequence[tuple[str, str, int, int]]
    ) -> None:
        self._files, self._shards = files, shards
        self._directory = functools.lru_cache(4)(self._read_directory)
        self._block = functools.lru_cache(64)(self._read_block)

    def blocks(self, prefix: str) -> Iterator[ByteRange]:
        """Yield the byte ranges of the blocks that may contain a key with this prefix."""
        for _, file_name, offset, length in _entries_covering_prefix(
            self._shards, prefix
        ):
            for _, block_offset, block_length in _entries_covering_prefix(
                self._directory(file_name, offset, length), prefix
            ):
                yield file_name, block_offset, block_length

    def entries(self, block: ByteRange, prefix: str) -> Iterator[dict]:
        """Yield the entries in one block whose key starts with this prefix."""
        return (
            json.loads(entry)
            for key, entry in _entries_covering_prefix(self._block(*block), prefix)
            if key.startswith(prefix)
        )

    def _read_directory(self, file_name: str, offset: int, length: int) -> list[list]:
        return json.loads(self._files.read_member(file_name, offset, length))

    def _read_block(self, file_name: str, offset: int, length: int) -> list[list[str]]:
        lines = self._files.read_member(file_name, offset, length).decode().split("\n")
        return [line.split("\t", 1) for line in lines[:-1]]


def _entries_covering_prefix(
    entries: Sequence[Sequence], prefix: str
) -> Sequence[Sequence]:
    """Return the entries whose first field starts with the prefix, plus the preceding entry.

    ``entries`` must be sorted by the first field.
    """

    def get_key_prefix(entry: Sequence) -> str:
        return entry[0][: len(prefix)]

    start = max(bisect.bisect_left(entries, prefix, key=get_key_prefix) - 1, 0)
    return entries[
        start : bisect.bisect_right(entries, prefix, start, key=get_key_prefix)
    ]
