"""Sharded search of a full corpus, where neither the corpus nor the queries need to fit on one machine."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from tabulith.functions.draws import random_bucket
from tabulith.llm.arrays import slice_by_size, run_offsets
from tabulith.operators.batches import repartition_for_compute
from tabulith.operators.broadcasts import (
    MAX_BROADCAST_BYTES,
    estimate_table_size,
    estimate_row_bytes,
)

SearchFn = Callable[[pa.Table, Iterable[pa.Table]], Iterable[pa.RecordBatch]]


def search_shards(
    corpus: DataFrame,
    queries: DataFrame,
    search_fn: SearchFn,
    schema: StructType | str,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Call ``search_fn`` once per corpus shard, passing all queries in blocks, and return its output.

    Any index that ``search_fn`` builds for a shard is therefore built once, regardless of the number of blocks.
    Shards and blocks are roughly ``shard_bytes`` and ``block_bytes`` in size, or a single oversized row. Queries
    whose estimated size fits the broadcast limit are broadcast, which avoids shuffling the corpus. Otherwise
    the corpus is shuffled once, and the queries are replicated and streamed to each shard.
    """
    packed_corpus = _pack_with_size(corpus, "row")
    packed_queries = _pack_with_size(queries, "query")
    if estimate_table_size(packed_queries).bytes <= MAX_BROADCAST_BYTES:
        broadcast_queries = corpus.sparkSession.sparkContext.broadcast(
            packed_queries.toArrow()
        )

        def search_with_broadcast(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _rebatch_by_bytes(batches, "row", shard_bytes):
                yield from search_fn(
                    shard,
                    _rebatch_by_bytes(
                        broadcast_queries.value.to_batches(), "query", block_bytes
                    ),
                )

        return packed_corpus.mapInArrow(search_with_broadcast, schema)

    def search_with_shuffle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard = None
        for (_, is_query), group_batches in _iter_groups(batches, "shard", "is_query"):
            if not is_query:
                shard = _unpack_batches(list(group_batches), "row")
            elif shard is not None:
                yield from search_fn(
                    shard, _rebatch_by_bytes(group_batches, "query", block_bytes)
                )
                shard = None

    num_shards = max(1, math.ceil(estimate_table_size(corpus).bytes / shard_bytes))
    sharded_corpus = packed_corpus.withColumn(
        "shard", random_bucket(["row", spark_partition_id()], num_shards)
    )
    replicated_queries = repartition_for_compute(packed_queries, "query").withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    combined = sharded_corpus.unionByName(
        replicated_queries, allowMissingColumns=True
    ).withColumn("is_query", isnotnull("query"))
    return (
        repartition_for_compute(combined, "shard")
        .sortWithinPartitions("shard", "is_query")
        .mapInArrow(search_with_shuffle, schema)
    )


def _pack_with_size(rows: DataFrame, struct_col: str) -> DataFrame:
    return rows.select(
        struct("*").alias(struct_col),
        lit(estimate_row_bytes(rows.schema)).cast("bigint").alias("bytes"),
    )


def _unpack_batches(batches: list[pa.RecordBatch], struct_col: str) -> pa.Table:
    return pa.Table.from_batches(
        [pa.RecordBatch.from_struct_array(batch[struct_col]) for batch in batches]
    )


def _rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], struct_col: str, max_bytes: int
) -> Iterator[pa.Table]:
    """Regroup packed rows into unpacked tables of at most ``max_bytes`` bytes, or of a single oversized row."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        *full_slices, remainder = slice_by_size(table["bytes"].to_numpy(), max_bytes)
        yield from (
            _unpack_batches(table[row_slice].to_batches(), struct_col)
            for row_slice in full_slices
        )
        pending = table[remainder].to_batches()
    if pending:
        yield _unpack_batches(pending, struct_col)


def _iter_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Lazily group batches into ``(key values, batch iterator)`` pairs. The input must be sorted by ``keys``."""
    runs = (
        batch[start:end]
        for batch in filter(len, batches)
        for start, end in itertools.pairwise(
            run_offsets(*[batch[key].to_numpy(zero_copy_only=False) for key in keys])
        )
    )
    return itertools.groupby(
        runs, lambda run: tuple(run[key][0].as_py() for key in keys)
    )
