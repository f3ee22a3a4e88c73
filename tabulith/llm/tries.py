"""Assign node IDs in a trie whose keys are distributed across partitions.

In sorted order, any node a key shares is also shared with an adjacent key, so each task assigns IDs
for its own key range. A node shared by two ranges lies on the path of a boundary key (*landmark*), the
first key of a range. IDs on those paths are therefore assigned up front and reused by every task.
"""

import bisect
import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from tabulith.llm.arrays import sizes_to_offsets, concat_ranges
from tabulith.llm.frames import materialize
from tabulith.llm.texts import slice_by_bytes
from tabulith.operators.broadcasts import shared
from tabulith.sources.workspace import checkpoint

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33
_NODE_BITS = 40
_PORTION_BYTES = 2**20


class Trie(NamedTuple):
    """An array-backed trie.

    The path from the root to key ``i`` is ``nodes[bounds[i]:bounds[i + 1]]``. Its first ``n_shared[i]``
    nodes are shared with another key.
    """

    nodes: np.ndarray
    bounds: np.ndarray
    n_shared: np.ndarray

    @classmethod
    def of(cls, keys: Sequence[str]) -> "Trie":
        """Build a trie from sorted keys, assigning node IDs in breadth-first order from 0."""
        sizes = np.array([len(key) + 1 for key in keys], dtype=np.int64)
        # Prefix each key with a sentinel character that represents the root.
        code_points = np.frombuffer(
            "".join(f"^{key}" for key in keys).encode("utf-32-le"), np.uint32
        )
        bounds = sizes_to_offsets(sizes)
        depths = concat_ranges(0, sizes)
        previous_sizes = np.repeat(np.append(0, sizes)[:-1], sizes)
        matches_previous = (depths < previous_sizes) & (
            code_points == code_points[np.arange(len(code_points)) - previous_sizes]
        )
        lcp_lengths = np.minimum.reduceat(
            np.where(matches_previous, np.repeat(sizes, sizes), depths), bounds[:-1]
        )

        is_new_node = depths >= np.repeat(lcp_lengths, sizes)
        level_order = np.argsort(depths, kind="stable")
        nodes = np.empty_like(depths)
        nodes[level_order] = np.cumsum(is_new_node[level_order]) - 1
        return cls(
            nodes, bounds, np.maximum(lcp_lengths, np.append(lcp_lengths, 0)[1:])
        )

    def path(self, number: int) -> np.ndarray:
        """Return the node IDs on the path of the key at index ``number``."""
        return self.nodes[self.bounds[number] : self.bounds[number + 1]]


def compute_trie_paths(keys: DataFrame) -> DataFrame:
    """Build a trie from distinct ``(id, key)`` rows and return the ``path`` of node IDs for each ``id``.

    ``path[d]`` is the node for the key's first ``d`` code points, so two keys have the same ID there if and
    only if they share that prefix. A path may be truncated once no other key shares its prefix.
    """
    partitioned = (
        keys.select("id", "key").repartitionByRange("key").sortWithinPartitions("key")
    )
    indexed = checkpoint(partitioned.withColumn("place", monotonically_increasing_id()))
    with shared(
        indexed.where(col("place") % 2**_ROW_BITS == 0).select("key"),
        _number_boundary_keys,
    ) as landmarks:

        def assign_node_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parts = (
                batch[chunk]
                for batch in batches
                for chunk in slice_by_bytes(batch["key"], _PORTION_BYTES)
            )
            return _number_key_range(parts, landmarks.value)

        return materialize(
            indexed.mapInArrow(assign_node_ids, "id bigint, path array<bigint>")
        )


def _number_boundary_keys(landmarks: pa.Table) -> list[tuple[str, np.ndarray]]:
    keys = sorted(landmarks["key"].to_pylist())
    trie = Trie.of(keys)
    return [(key, trie.path(i)) for i, key in enumerate(keys)]


def _number_key_range(
    parts: Iterator[pa.RecordBatch], landmarks: list[tuple[str, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Assign node IDs batch by batch, reusing the IDs already assigned to the previous key and the next boundary key."""
    if (first_batch := next(parts, None)) is None:
        return
    range_index = bisect.bisect_left(
        landmarks, first_batch["key"][0].as_py(), key=lambda landmark: landmark[0]
    )
    previous, *following = landmarks[range_index : range_index + 2]
    next_id = (1 + (first_batch["place"][0].as_py() >> _ROW_BITS)) << _NODE_BITS
    for batch in itertools.chain([first_batch], parts):
        keys = batch["key"].to_pylist()
        trie = Trie.of([previous[0], *keys, *[key for key, _ in following]])
        node_ids = next_id + np.arange(trie.nodes.max() + 1)
        next_id += len(node_ids)
        for key_index, (_, path) in zip((0, len(keys) + 1), (previous, *following)):
            node_ids[trie.path(key_index)] = path
        previous = keys[-1], node_ids[trie.path(len(keys))]

        # Keep the full path of the last key, because the next key is not known yet.
        starts = trie.bounds[1 : len(keys) + 1]
        sizes = np.append(trie.n_shared[1 : len(keys)], len(keys[-1]) + 1)
        paths = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes).astype(np.int32),
            node_ids[trie.nodes[concat_ranges(starts, sizes)]],
        )
        yield pa.record_batch({"id": batch["id"], "path": paths})
