"""Approximate nearest neighbour search using a forest of random-projection trees.

The forest is fitted on a bounded sample and broadcast, then every row is assigned to one leaf per
tree. Each query selects leaves to probe from a single priority queue across all trees and is routed
only to those. The queries probing a leaf are reranked against its rows in one batch by exact
distance, and Spark merges the top-k results.

Leaves are packed into work *units* of roughly equal size, so a skewed leaf is split across many
tasks and many small leaves share one task.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    size,
    xxhash64,
)

from tabulith.functions.draws import random_bucket
from tabulith.functions.numeric import is_finite
from tabulith.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets
from tabulith.llm.frames import materialize
from tabulith.llm.projection_forest import Forest
from tabulith.llm.shortlists import TopKNeighbours
from tabulith.operators.batches import (
    apply_cogrouped_salted,
    repartition_for_compute,
    flatten_lists,
    from_matrix,
    to_matrix,
    unchunk,
)
from tabulith.operators.broadcasts import MAX_BROADCAST_BYTES, shared
from tabulith.operators.ordering import top_k_per_group
from tabulith.operators.reshape import literal_table

DEFAULT_TOP_K = 10

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_PROBE_SCHEMA = "unit bigint, query_id bigint, vector {vector}, leaves array<int>"
_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class ForestSettings:
    """Parameters for building and searching the forest.

    The forest is fitted on at most ``sample_rows`` rows (fewer if they would exceed the broadcast limit),
    with about ``leaf_rows`` sampled rows per leaf. The number of leaves searched per query is calibrated
    on ``probes`` queries to reach the target ``recall`` on that sample, plus a margin for sampling error
    that depends on the query count. The last three settings limit task size and the disk usage of each
    pass over the index; they do not affect the result.
    """

    trees: int = 9
    recall: float = 0.95
    sample_rows: int = 16_384
    leaf_rows: int = 16
    probes: int = 200
    seed: int = 0
    rows_per_unit: int = 16_384
    queries_per_task: int = 4096
    trees_per_pass: int = 3


def find_nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_TOP_K,
    settings: ForestSettings = ForestSettings(),
    compared: Accumulator | None = None,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest ``vectors`` as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding`` columns. ``score`` is the exact Euclidean distance in double
    precision; ties are broken by the smaller id. Rows with the query's own id are excluded, and a query
    returns ``k`` rows whenever that many other rows exist. ``compared`` counts query-to-row comparisons.

    Rows with a null id are dropped, as are vectors that are null, empty, all zeros or have a null or
    non-finite component. Shorter vectors are zero-padded to the longest. Rows that share an id are
    deduplicated, keeping the minimum distance. Among identical vectors only the ``k + 1`` smallest ids can
    appear in a result, so further duplicates add no search cost. Other columns are ignored, and the result
    is empty if either input is empty.
    """
    corpus_df = materialize(
        top_k_per_group(
            _filter_valid_vectors(vectors), ["vector"], ["vec_id"], k + 1
        ).drop("place")
    )
    query_df = materialize(_filter_valid_vectors(queries))
    top_k_df = literal_table(vectors.sparkSession, [], f"{_RESULT_SCHEMA}, rank int")
    dims = [df.agg(F.max(size("vector"))).first()[0] for df in (corpus_df, query_df)]
    if all(dims):
        index_df, probes_df = _assign_leaves_and_probes(
            _pad_vectors(corpus_df, max(dims)),
            _pad_vectors(query_df, max(dims)),
            max(dims),
            k,
            settings,
        )
        for first_tree in range(0, settings.trees, settings.trees_per_pass):
            leaf_rows_df = index_df.withColumn(
                "leaf",
                explode(F.slice("leaves", first_tree + 1, settings.trees_per_pass)),
            )
            candidates_df = _search(leaf_rows_df, probes_df, k, settings, compared)
            grouped_pairs = (
                candidates_df.union(top_k_df.drop("rank"))
                .repartition("query_id")
                .groupBy("query_id", "vec_id")
            )
            merged_df = grouped_pairs.agg(F.min("score").alias("score"))
            top_k_df = materialize(
                top_k_per_group(merged_df, ["query_id"], ["score", "vec_id"], k, "rank")
            )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = forall(
        "embedding", lambda value: coalesce(is_finite(value), lit(False))
    )
    valid_df = vectors.where(
        isnotnull("vec_id") & all_finite & exists("embedding", lambda value: value != 0)
    )
    return valid_df.select(
        col("vec_id").cast("bigint"), col("embedding").alias("vector")
    ).distinct()


def _pad_vectors(df: DataFrame, dim: int) -> DataFrame:
    zeros = array_repeat(lit(0), dim - size("vector")).cast(
        df.schema["vector"].dataType
    )
    return df.withColumn("vector", concat("vector", zeros))


def _to_float64_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_matrix(table["vector"]).astype(np.float64)


def _assign_leaves_and_probes(
    corpus_df: DataFrame,
    query_df: DataFrame,
    dim: int,
    k: int,
    settings: ForestSettings,
) -> tuple[DataFrame, DataFrame]:
    """Fit the forest, then add ``leaves`` to each row and a ``visits`` bitmask of leaves to probe to each query."""

    def sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
        max_broadcast_rows = max(
            MAX_BROADCAST_BYTES
            // (8 * dim * (1 + settings.trees // settings.leaf_rows)),
            1,
        )
        row_hash = xxhash64(lit(settings.seed), "vec_id", "vector")
        cutoff_df = (
            df.select(row_hash.alias("ticket"))
            .orderBy("ticket")
            .limit(min(sample_size, max_broadcast_rows))
            .agg(F.max("ticket"))
        )
        return df.where(row_hash <= cutoff_df.scalar()).select(
            row_hash.alias("ticket"), "vector"
        )

    recall_margin = 2 * math.sqrt(
        settings.recall * (1 - settings.recall) / (k * query_df.count())
    )

    def fit_forest(sample_table: pa.Table) -> tuple[tuple, int]:
        sample = _to_float64_matrix(sample_table.sort_by("ticket"))
        forest = Forest.fit(sample, settings.trees, settings.leaf_rows, settings.seed)
        # Top up with sampled rows when there are too few queries to estimate recall.
        calibration_queries = np.concatenate(
            [
                _to_float64_matrix(sample_by_hash(query_df, settings.probes).toArrow()),
                sample,
            ]
        )[: settings.probes]
        return tuple(forest), forest.budget_for(
            min(settings.recall + recall_margin, 1), sample, calibration_queries, k
        )

    with shared(
        sample_by_hash(corpus_df, settings.sample_rows), fit_forest
    ) as model_bc:

        @arrow_udf("array<int>")
        def assign_leaves(vectors: pa.Array) -> pa.Array:
            return from_matrix(
                Forest(*model_bc.value[0]).homes(to_matrix(vectors).astype(np.float64))
            )

        @arrow_udf("binary")
        def build_probe_masks(vectors: pa.Array) -> pa.Array:
            forest = Forest(*model_bc.value[0])
            budget = model_bc.value[1]
            masks = (
                forest.visits(query, budget, k + 1)
                for query in to_matrix(vectors).astype(np.float64)
            )
            return pa.array(
                [np.packbits(mask).tobytes() for mask in masks], pa.binary()
            )

        index_df = materialize(corpus_df.withColumn("leaves", assign_leaves("vector")))
        return index_df, materialize(
            repartition_for_compute(query_df, "vec_id").withColumn(
                "visits", build_probe_masks("vector")
            )
        )


def _search(
    leaf_rows_df: DataFrame,
    probes_df: DataFrame,
    k: int,
    settings: ForestSettings,
    compared: Accumulator | None,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours within every unit that overlaps its probed leaves.

    Leaves are mapped to units by cumulative row count. The forest bounds the number of leaves.
    """
    leaf_counts = leaf_rows_df.groupBy("leaf").count().toArrow().sort_by("leaf")
    leaves = leaf_counts["leaf"].to_numpy()
    offsets = sizes_to_offsets(leaf_counts["count"].to_numpy())
    first_units = offsets[:-1] // settings.rows_per_unit
    spans = (offsets[1:] - 1) // settings.rows_per_unit - first_units + 1
    layout_df = leaf_rows_df.sparkSession.createDataFrame(
        pa.table({"leaf": leaves, "first_unit": first_units, "span": spans})
    )
    unit = col("first_unit") + random_bucket(["vec_id", "vector"], col("span"))
    unit_rows_df = leaf_rows_df.join(broadcast(layout_df), "leaf").select(
        unit.alias("unit"), "leaf", "vec_id", "vector"
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                yield _group_probes_by_unit(
                    batch.slice(start, _QUERY_BATCH_SIZE), leaves, first_units, spans
                )

    unit_queries_df = materialize(
        probes_df.mapInArrow(
            route_queries, _PROBE_SCHEMA.format(**dict(probes_df.dtypes))
        )
    )
    rerank = functools.partial(_rerank, k, compared)
    return apply_cogrouped_salted(
        unit_queries_df,
        unit_rows_df,
        "unit",
        settings.queries_per_task,
        rerank,
        _RESULT_SCHEMA,
    )


def _group_probes_by_unit(
    queries: pa.RecordBatch,
    leaves: np.ndarray,
    first_units: np.ndarray,
    spans: np.ndarray,
) -> pa.RecordBatch:
    """Return one row per (query, unit) pair, listing the probed ``leaves`` that overlap that unit."""
    query_idx, leaf_idx = np.nonzero(
        [_unpack_probe_mask(packed_mask)[leaves] for packed_mask in queries["visits"]]
    )
    query_idx = np.repeat(query_idx, spans[leaf_idx])
    units = concat_ranges(first_units[leaf_idx], spans[leaf_idx])
    offsets = run_offsets(query_idx, units)
    probed_leaves = pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.repeat(leaves[leaf_idx], spans[leaf_idx])
    )
    unit_queries = (
        queries.select(["vec_id", "vector"])
        .rename_columns(["query_id", "vector"])
        .take(query_idx[offsets[:-1]])
    )
    return unit_queries.add_column(0, "unit", units[offsets[:-1]]).append_column(
        "leaves", probed_leaves
    )


def _unpack_probe_mask(packed_mask: pa.BinaryScalar) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed_mask.as_buffer(), np.uint8)).view(bool)


def _rerank(
    k: int, compared: Accumulator | None, visitors: pa.Table, members: pa.Table
) -> pa.Table:
    """Return the ``k`` nearest ``members`` by exact distance for each query in ``visitors``, within its probed leaves."""
    result_columns = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    if len(visitors) and len(members):
        top_k = TopKNeighbours(
            visitors["query_id"].to_numpy(),
            _to_float64_matrix(visitors),
            members["vec_id"].to_numpy(),
            _to_float64_matrix(members),
            k,
        )
        probe_to_query = unchunk(visitors["leaves"]).value_parent_indices().to_numpy()
        probes_by_leaf = _group_indices_by_leaf(flatten_lists(visitors["leaves"]))
        rows_by_leaf = _group_indices_by_leaf(members["leaf"].to_numpy())
        for leaf in probes_by_leaf.keys() & rows_by_leaf.keys():
            top_k.offer(probe_to_query[probes_by_leaf[leaf]], rows_by_leaf[leaf])
            if compared is not None:
                compared.add(len(probes_by_leaf[leaf]) * len(rows_by_leaf[leaf]))
        result_columns = top_k.listed()
    return pa.table(list(result_columns), ["query_id", "vec_id", "score"])


def _group_indices_by_leaf(leaves: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(leaves, kind="stable")
    starts = run_offsets(leaves[order])[:-1]
    return dict(zip(leaves[order[starts]].tolist(), np.split(order, starts[1:])))
