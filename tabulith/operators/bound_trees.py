"""Exact branch-and-bound tree search, in which one bound check prunes a whole group of candidates.

Candidates are ordered so that similar ones are adjacent, and each node covers a contiguous range. On Spark
the candidates are split into task-sized partitions, identified by ``part``. A *partition index* with one
summary row per partition forms the top of the tree and routes each query only to the partitions that
cannot be pruned. The traversal then continues within each partition.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

from tabulith.operators.batches import unchunk
from tabulith.operators.broadcasts import (
    MAX_BROADCAST_BYTES,
    estimate_table_size,
    shared,
)
from tabulith.operators.reshape import union_by_name
from tabulith.sources.workspace import checkpoint

BRANCHING_FACTOR = 4

_PAIR_BATCH_SIZE = 2**15

# Parallel arrays of query indices and node indices.
Pairs = tuple[np.ndarray, np.ndarray]
PartitionRouter = Callable[[pa.RecordBatch], Iterable[Pairs]]


def level_widths(count: int) -> list[int]:
    """Return the number of candidates per node at each level, from root to leaves, for ``count`` candidates."""
    widths = [1]
    while widths[-1] < count:
        widths.append(widths[-1] * BRANCHING_FACTOR)
    return widths[::-1]


def descend(
    count: int,
    queries: np.ndarray,
    should_expand: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[Pairs]:
    """Traverse the tree and yield, in bounded batches, the (query, candidate) pairs not pruned at any ancestor node.

    ``should_expand`` takes a level and parallel arrays of queries and nodes, and selects the pairs to expand.
    """
    widths = level_widths(count)
    stack = [(0, queries, np.zeros_like(queries))]
    while stack:
        level, queries, nodes = stack.pop()
        if len(queries) > _PAIR_BATCH_SIZE:
            stack += [
                (level, *half)
                for half in zip(np.array_split(queries, 2), np.array_split(nodes, 2))
            ]
        elif widths[level] == 1:
            yield queries, nodes
        else:
            expand_mask = should_expand(level, queries, nodes)
            children = (
                BRANCHING_FACTOR * nodes[expand_mask, None]
                + np.arange(BRANCHING_FACTOR)
            ).ravel()
            in_range = children * widths[level + 1] < count
            stack.append(
                (
                    level + 1,
                    np.repeat(queries[expand_mask], BRANCHING_FACTOR)[in_range],
                    children[in_range],
                )
            )


def top_k_per_query(
    found: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int
) -> tuple[np.ndarray, ...]:
    """Reduce batches of (queries, candidates, scores) to each query's ``k`` highest scores, with 1-based ranks.

    Ties are broken by the lower candidate. Batches are reduced incrementally, so there can be any number of them.
    """

    def select_top_k(batches: list[tuple]) -> tuple[np.ndarray, ...]:
        queries, candidates, scores = (
            np.concatenate([batch[i] for batch in batches]) for i in range(3)
        )
        order = np.lexsort((candidates, -scores, queries))
        ranks = (
            1 + np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        )
        top_idx = order[ranks <= k]
        return (
            queries[top_idx],
            candidates[top_idx],
            scores[top_idx],
            ranks[ranks <= k].astype(np.int32),
        )

    buffer = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    num_pending = 0
    for batch in found:
        buffer.append(batch)
        if (num_pending := num_pending + len(batch[0])) > _PAIR_BATCH_SIZE + len(
            buffer[0][0]
        ):
            buffer, num_pending = [select_top_k(buffer)], 0
    return select_top_k(buffer)


def route_to_partitions(
    query_df: DataFrame,
    index_df: DataFrame,
    make_router: Callable[[pa.Table], PartitionRouter],
) -> DataFrame:
    """Replicate each query once per ``part`` that the router selects for it, and checkpoint the result.

    ``index_df`` is the materialized partition index, with one row per ``part``, numbered from 0. It is
    broadcast, in several chunks if its estimated size exceeds the broadcast limit.
    """
    index_size = estimate_table_size(index_df)
    routed_dfs = []
    num_chunks = max(1, math.ceil(index_size.bytes / MAX_BROADCAST_BYTES))
    for chunk_id in range(num_chunks):
        chunk_df = index_df.where(
            floor(col("part") * num_chunks / max(index_size.rows, 1)) == chunk_id
        )
        with shared(chunk_df, lambda table: table.sort_by("part")) as index_bc:

            def route_queries(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                router = (
                    make_router(index_bc.value)
                    if len(index_bc.value)
                    else lambda batch: []
                )
                for batch in batches:
                    for query_idx, part_idx in router(batch):
                        yield batch.take(query_idx).append_column(
                            "part", unchunk(index_bc.value["part"].take(part_idx))
                        )

            schema = StructType(
                [*query_df.schema, index_df.schema["part"]]
            ).toNullable()
            routed_dfs.append(checkpoint(query_df.mapInArrow(route_queries, schema)))
    return union_by_name(routed_dfs)
