"""Exact top-k recommendation of unseen items from a factor model, without scoring most of the items.

Items are indexed in a cone tree (see ``cones``) by the direction and norm of their factors. Each user
is first scored against a few likely candidates. The k-th best score becomes the user's threshold
(``floor``), and every cone whose upper bound is below it is pruned.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    broadcast,
    col,
    collect_set,
    desc,
    flatten,
    floor,
    lit,
    sequence,
    sqrt,
    transform,
    try_divide,
)

from tabulith.operators.batches import (
    apply_cogrouped_salted,
    to_matrix,
    unchunk,
    group_for_compute,
)
from tabulith.operators.bound_trees import (
    PartitionRouter,
    Pairs,
    top_k_per_query,
    route_to_partitions,
)
from tabulith.operators.broadcasts import shared
from tabulith.operators.cones import CONE_SCHEMA, Cones, ConeTree, order_by_direction
from tabulith.operators.joins import fits_broadcast, skew_aware_join
from tabulith.operators.ordering import add_global_row_number, top_k_per_group
from tabulith.sources.workspace import checkpoint

ITEMS_PER_PARTITION = 65_536
USERS_PER_TASK = 20_000

_CANDIDATES_PER_RESULT = 2
_USER_BATCH_SIZE = 2048
_GRID_BITS = 12


def recommend(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    k: int,
    items_per_part: int = ITEMS_PER_PARTITION,
    work: Accumulator | None = None,
) -> DataFrame:
    """Return each user's top ``k`` unseen items by dot product of ``factors``: ``(user, item, score, place)``.

    Ties are broken by lowest item id. A catalogue that is measured to be small is broadcast. A larger
    one is partitioned by direction: each user gets a score threshold from their most promising partition,
    and is then routed only to the partitions whose upper bound reaches it. ``work`` accumulates the
    number of item scores and bounds computed.
    """
    dtypes = dict(users.dtypes + items.dtypes)
    schema = f"user {dtypes['user']}, item {dtypes['item']}, score double, place int, rank bigint"
    queries = users.select(
        "user",
        "factors",
        lit(-np.inf).alias("floor"),
        lit(0).cast("bigint").alias("rank"),
    )
    ranked_items, item_count = add_global_row_number(
        items.select("item", "factors"), ["item"], "rank"
    )
    if item_count <= items_per_part and fits_broadcast(ranked_items, item_count):
        return _search_broadcast(queries, ranked_items, seen, k, schema, work).drop(
            "rank"
        )

    z_ordered, _ = add_global_row_number(
        ranked_items.withColumn("cell", _z_order_key(ranked_items)),
        ["cell", "rank"],
        "position",
    )
    catalogue = z_ordered.select(
        "item",
        "factors",
        "rank",
        floor((col("position") - 1) / items_per_part).alias("part"),
    )
    directory = checkpoint(
        group_for_compute(catalogue, "part").applyInArrow(
            _summarise_partition, f"{CONE_SCHEMA}, part bigint"
        )
    )
    seen_ranks = skew_aware_join(
        seen.select("user", "item"),
        catalogue.drop("factors"),
        ["item"],
        row_count=item_count,
    )
    seen_by_partition = checkpoint(
        seen_ranks.groupBy("user", "part").agg(collect_set("rank").alias("seen"))
    )

    def search_partition(partition_queries: pa.Table, part: pa.Table) -> pa.Table:
        return _ItemIndex(part, work).best_unseen(partition_queries, k)

    def search_and_merge(routes: DataFrame, *previous_results: DataFrame) -> DataFrame:
        routed_queries = checkpoint(
            routes.join(seen_by_partition, ["user", "part"], "left")
        )
        results = apply_cogrouped_salted(
            routed_queries, catalogue, "part", USERS_PER_TASK, search_partition, schema
        )
        return top_k_per_group(
            functools.reduce(DataFrame.union, previous_results, results),
            ["user"],
            [desc("score"), "rank"],
            k,
        )

    initial_routes = route_to_partitions(queries, directory, _best_partition_router)
    initial_top_k = checkpoint(search_and_merge(initial_routes))
    thresholds = initial_top_k.where(col("place") == k).select(
        "user", col("score").alias("floor"), "rank"
    )
    bounded_queries = (
        users.select("user", "factors")
        .join(thresholds, "user", "left")
        .fillna({"floor": -np.inf, "rank": 0})
    )
    remaining_routes = route_to_partitions(
        bounded_queries, directory, _candidate_partitions_router
    ).join(initial_routes, ["user", "part"], "left_anti")
    return search_and_merge(remaining_routes, initial_top_k).drop("rank")


def _search_broadcast(
    queries: DataFrame,
    ranked_items: DataFrame,
    seen: DataFrame,
    k: int,
    schema: str,
    work: Accumulator | None,
) -> DataFrame:
    seen_ranks = seen.select("user", "item").join(
        broadcast(ranked_items.drop("factors")), "item"
    )
    queries_with_seen = queries.join(
        seen_ranks.groupBy("user").agg(collect_set("rank").alias("seen")),
        "user",
        "left",
    )
    with shared(ranked_items) as broadcast_items:

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = (
                _ItemIndex(broadcast_items.value, work)
                if len(broadcast_items.value)
                else None
            )
            for batch in batches:
                if index:
                    yield from index.best_unseen(pa.table(batch), k).to_batches()

        return checkpoint(queries_with_seen.mapInArrow(search, schema))


def _z_order_key(items: DataFrame) -> Column:
    """Build a Z-order sort key from the direction and relative norm of each item's factors."""
    norm = sqrt(
        aggregate("factors", lit(0.0), lambda acc, factor: acc + factor * factor)
    )
    unit_vector = transform("factors", lambda factor: try_divide(factor, norm))
    point = array_append(
        unit_vector, try_divide(norm, lit(items.agg(F.max(norm)).first()[0]))
    )

    def quantise(level: Column) -> Column:
        return transform(
            point, lambda coordinate: floor(coordinate * 2**level).cast("smallint")
        )

    return flatten(transform(sequence(lit(1), lit(_GRID_BITS)), quantise))


def _build_cones(table: pa.Table | pa.RecordBatch) -> Cones:
    return Cones.of_vectors(to_matrix(table["factors"]), table["rank"].to_numpy())


def _summarise_partition(part: pa.Table) -> pa.Table:
    return (
        _build_cones(part)
        .merged(len(part))
        .to_table()
        .append_column("part", part["part"][:1])
    )


def _best_partition_router(directory: pa.Table) -> PartitionRouter:
    tree = ConeTree(Cones.of_table(directory))
    return lambda users: [tree.promising(_build_cones(users), 1)]


def _candidate_partitions_router(directory: pa.Table) -> PartitionRouter:
    tree = ConeTree(Cones.of_table(directory))

    def route(users: pa.RecordBatch) -> Iterator[Pairs]:
        query_cones = _build_cones(users)
        thresholds = users["floor"].to_numpy()
        for rows, partitions in tree.candidates(query_cones, thresholds):
            is_candidate = tree.may_win(query_cones, thresholds, rows, partitions)
            yield rows[is_candidate], partitions[is_candidate]

    return route


class _ItemIndex:
    """An in-memory cone tree index over the items of one task."""

    def __init__(self, items: pa.Table, work: Accumulator | None) -> None:
        self._by_rank = items.sort_by("rank")
        self._work = work
        by_direction = self._by_rank.take(
            order_by_direction(to_matrix(self._by_rank["factors"]))
        )
        self._factors = to_matrix(by_direction["factors"])
        self._ranks = by_direction["rank"].to_numpy()
        self._tree = ConeTree(_build_cones(by_direction))

    def best_unseen(self, queries: pa.Table, k: int) -> pa.Table:
        """Return each user's top ``k`` items that are not in ``seen`` and score at least their ``floor``."""
        offsets = range(0, len(queries), _USER_BATCH_SIZE)
        result_batches = (
            batch for offset in offsets for batch in self._search(queries, offset, k)
        )
        rows, ranks, scores, places = top_k_per_query(result_batches, k)
        items = self._by_rank["item"].take(
            np.searchsorted(self._by_rank["rank"].to_numpy(), ranks)
        )
        columns = {
            "user": queries["user"].take(rows),
            "item": items,
            "score": scores,
            "place": places,
            "rank": ranks,
        }
        return pa.table(columns)

    def _search(
        self, queries: pa.Table, offset: int, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        users = queries.slice(offset, _USER_BATCH_SIZE)
        factors = to_matrix(users["factors"])
        query_cones = _build_cones(users)
        thresholds = users["floor"].to_numpy().copy()
        query_cones = query_cones._replace(least=query_cones.least.copy())
        seen_lists = unchunk(users["seen"])
        seen_keys = np.sort(
            np.append(
                seen_lists.flatten().to_numpy() * len(users)
                + pc.list_parent_indices(seen_lists),
                -1,
            )
        )

        def score_pairs(
            rows: np.ndarray, item_indices: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            self._tree.tested += len(rows)
            # Unlike a BLAS product, this sums every score in the same order, so equal factors tie exactly.
            scores = (factors[rows] * self._factors[item_indices]).sum(axis=1)
            qualifying = np.flatnonzero(scores >= thresholds[rows])
            pair_keys = (
                self._ranks[item_indices[qualifying]] * len(users) + rows[qualifying]
            )
            unseen = qualifying[
                seen_keys.take(seen_keys.searchsorted(pair_keys), mode="clip")
                != pair_keys
            ]
            return rows[unseen], self._ranks[item_indices[unseen]], scores[unseen]

        if np.isinf(thresholds).any():
            seed_pairs = self._tree.promising(query_cones, _CANDIDATES_PER_RESULT * k)
            rows, ranks, scores, places = top_k_per_query([score_pairs(*seed_pairs)], k)
            thresholds[rows[places == k]], query_cones.least[rows[places == k]] = (
                scores[places == k],
                ranks[places == k],
            )
        for pairs in self._tree.candidates(query_cones, thresholds):
            rows, ranks, scores = score_pairs(*pairs)
            yield rows + offset, ranks, scores
        if self._work is not None:
            self._work.add(self._tree.tested)
            self._tree.tested = 0
