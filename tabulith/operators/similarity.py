"""Cosine similarity between the users of a sparse ``(user, item, rating)`` table.

A self-join would shuffle one row for every pair of raters of every item. Instead, users are grouped
into blocks of bounded size, each block receives the data it needs about its candidate neighbours,
and dot products are computed and ranked within the task. Only the results are emitted.

Ratings must be non-negative. A similarity is the cosine rounded to nine decimals and then to two
(half to even), so that it does not depend on the order of summation.
"""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    map_from_arrays,
    map_values,
    map_zip_with,
    max_by,
    md5,
    rint,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)

from tabulith.functions.draws import random_bucket, random_uniform
from tabulith.operators import cosines
from tabulith.operators.batches import (
    apply_cogrouped_salted,
    apply_cogrouped,
    group_for_compute,
)
from tabulith.operators.bound_trees import PartitionRouter, Pairs, route_to_partitions
from tabulith.operators.boxes import BOX_SCHEMA, Boxes, BoxTree, QueryVectors
from tabulith.operators.joins import skew_aware_join, join_lookups
from tabulith.operators.ordering import (
    add_global_row_number,
    running_totals,
    top_k_per_group,
)
from tabulith.operators.reshape import explode_variants, literal_table
from tabulith.session import run_concurrently
from tabulith.sources.workspace import checkpoint

# An item with more raters than this is *popular*; all other items are *rare*.
MAX_RATERS_OF_RARE_ITEM = 500
MAX_ITEMS_PER_USER = 10_000
PRODUCTS_PER_BLOCK = 5_000_000
NUM_SKETCHES = 8
USERS_PER_SKETCH_WINDOW = 512

# Each task compares this many users against the same number of candidates.
USERS_PER_BLOCK = 8192
# Each all-pairs task holds two ranges of users, each with up to about this many ratings.
CELLS_PER_RANGE = 2_000_000

_TILES_PER_CORE = 4
_NEIGHBOUR_SCHEMA = "user bigint, neighbour bigint, similarity double"
_PAIR_SCHEMA = "user_a bigint, user_b bigint, shared_items bigint, similarity double"
_VECTOR_COLUMNS = ["user", "items", "weights"]


class SearchMetrics(NamedTuple):
    """Accumulators for the number of pairs ``compared`` and bounds ``tested`` during a search."""

    compared: Accumulator
    tested: Accumulator


def nearest_neighbours(
    cells: DataFrame, k: int, metrics: SearchMetrics | None = None
) -> DataFrame:
    """Return each user's exact ``k`` nearest neighbours: ``(user, neighbour, similarity, place)``.

    Ties are broken by lowest id. The first phase compares users who share a rare item, in linear time,
    and takes each user's k-th best similarity as a threshold. The second phase covers pairs that share
    only popular items, using a bounding box tree to prune groups of users whose popular items cannot
    reach the threshold. No other candidates are pruned. ``metrics`` records the work of the second phase.
    """
    cells, wide_user_pairs = _split_wide_users(cells)
    profiles = _build_user_profiles(cells)
    candidates = _search_rare_items(profiles, k)
    popular_vectors = profiles.where(col("popular") > 0).withColumns(
        {name: F.slice(name, 1, col("popular")) for name in ("items", "weights")}
    )
    if popular_vectors.isEmpty():
        return _merge_top_k(_with_similarity(candidates), wide_user_pairs, k)

    initial_top_k = checkpoint(
        _merge_top_k(
            _with_similarity(_add_dot_product(candidates, popular_vectors)),
            wide_user_pairs,
            k,
        )
    )
    thresholds = initial_top_k.where(col("place") == k).select(
        "user", (col("similarity") - cosines.ROUNDING_TOLERANCE).alias("floor")
    )
    queries = popular_vectors.join(thresholds, "user", "left").fillna(
        {"floor": 0.01 - cosines.ROUNDING_TOLERANCE}
    )
    popular_matches = _search_popular_items(
        queries.where(col("slack") > col("floor")), popular_vectors, k, metrics
    )
    # A pair found in both phases also shares rare items, so its first-phase similarity is the complete one.
    grouped_pairs = (
        popular_matches.unionByName(initial_top_k.drop("place"))
        .repartition("user")
        .groupBy("user", "neighbour")
    )
    return _merge_top_k(
        grouped_pairs.agg(F.max("similarity").alias("similarity")),
        wide_user_pairs.limit(0),
        k,
    )


def approximate_neighbours(cells: DataFrame, k: int) -> DataFrame:
    """Return each user's approximate ``k`` nearest neighbours, with exact similarities.

    Each of several MinHash-style sketches samples one item per user, so that similar users tend to
    collide. Users are sorted by their sampled item and compared within fixed-size windows. This takes
    linear time, except for the few users with very many items, who are compared with all other users.
    """
    cells, wide_user_pairs = _split_wide_users(cells)
    vectors = _build_user_profiles(cells).select(*_VECTOR_COLUMNS)

    def sample_item(seed: int) -> Column:
        # Weighted sampling with exponential keys: an item's probability is proportional to its squared weight.
        return max_by(
            "items", col("weights") ** 2 / -log(random_uniform(["items"], seed))
        )

    sketch = col("sketch")
    signatures = (
        vectors.select("user", inline(arrays_zip("items", "weights")))
        .groupBy("user")
        .agg(array(*map(sample_item, range(NUM_SKETCHES + 1))).alias("picks"))
        .withColumn("sketch", explode(sequence(lit(0), lit(NUM_SKETCHES - 1))))
        .select(
            "user",
            sketch,
            col("picks")[sketch].alias("pick"),
            col("picks")[sketch + 1].alias("next_pick"),
        )
    )
    ordered, _ = add_global_row_number(
        signatures, ["sketch", "pick", "next_pick", "user"], "position"
    )
    windows = ordered.select(
        "user", sketch, floor(col("position") / USERS_PER_SKETCH_WINDOW).alias("window")
    )

    def search_window(users: pa.Table) -> pa.Table:
        return cosines.find_top_k(users, users, k)

    matches = group_for_compute(
        windows.join(vectors, "user"), "sketch", "window"
    ).applyInArrow(search_window, _NEIGHBOUR_SCHEMA)
    return _merge_top_k(matches.repartition("user").distinct(), wide_user_pairs, k)


def similar_pairs(cells: DataFrame) -> DataFrame:
    """Return every user pair with a positive similarity once: ``(user_a, user_b, shared_items, similarity)``.

    The output is quadratic in the number of raters per item, so prefer ``nearest_neighbours``.
    Tasks stream their output, which lets each hold many users and keeps replication in the shuffle low.
    """
    cells, wide_user_pairs = _split_wide_users(cells)

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tile := list(batches):
            users = pa.Table.from_batches(tile)
            range_ids = users["range"].to_numpy()
            split = np.searchsorted(range_ids, range_ids[-1])
            yield from (
                cosines.iter_similar_pairs(users[:split], users[split:])
                if split
                else cosines.pairs_within(users)
            )

    locality_keys = F.slice("items", 1, greatest("popular", lit(1))), get("weights", 0)
    tiles = _partition_into_tiles(
        _build_user_profiles(cells)
        .where(isnotnull("user"))
        .select(*_VECTOR_COLUMNS, "popular")
    )
    return (
        tiles.sortWithinPartitions("range", *locality_keys)
        .mapInArrow(compare_tile, _PAIR_SCHEMA)
        .unionByName(wide_user_pairs)
    )


def _with_similarity(pairs: DataFrame) -> DataFrame:
    """Replace ``cosine`` with the rounded ``similarity``, and keep the pairs where it is positive."""
    rounded = pairs.withColumn(
        "similarity", rint(rint(col("cosine") * 1e9) / 1e7) / 100
    )
    return rounded.where(col("similarity") > 0).drop("cosine")


def _merge_top_k(found: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """Merge the neighbours in ``found`` with both directions of ``pairs``, and keep each user's top ``k``."""
    directions = itertools.permutations([col("user_a"), col("user_b")])
    directed_pairs = pairs.select(
        explode_variants({"user": src, "neighbour": dst} for src, dst in directions),
        "similarity",
    )
    return top_k_per_group(
        found.unionByName(directed_pairs),
        ["user"],
        [desc("similarity"), "neighbour"],
        k,
    )


def _split_wide_users(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ratings of regular users, and the similar pairs that involve a wide user.

    Wide users have too many items to fit in one row. There are few of them, so they are compared with
    all other users by a join on item, which distributes the work across their items.
    """
    norm = sqrt(F.sum(col("rating") * col("rating"))).alias("length")
    user_stats = cells.groupBy("user").agg(
        (count("*") > MAX_ITEMS_PER_USER).alias("wide"), norm
    )
    if user_stats.where("wide").isEmpty():
        return cells, literal_table(cells.sparkSession, [], _PAIR_SCHEMA).limit(0)

    with_stats = checkpoint(
        join_lookups(cells, {"user": user_stats.where(col("length") > 0)}, "inner")
    )
    normalised = with_stats.select(
        "item", "user", "wide", (col("rating") / col("length")).alias("weight")
    )
    wide_ratings = normalised.where("wide").select(
        "item", col("user").alias("wide_user"), col("weight").alias("wide_weight")
    )
    wide_user = col("wide_user")
    other_user = col("user")
    pairs = (
        skew_aware_join(normalised, wide_ratings, ["item"])
        .where(~col("wide") | (wide_user < other_user))
        .groupBy(
            least(wide_user, other_user).alias("user_a"),
            greatest(wide_user, other_user).alias("user_b"),
        )
        .agg(
            count("*").alias("shared_items"),
            F.sum(col("wide_weight") * col("weight")).alias("cosine"),
        )
    )
    return with_stats.where("NOT wide").select(*cells.columns), _with_similarity(pairs)


def _build_user_profiles(cells: DataFrame) -> DataFrame:
    """Build one checkpointed row per user who can have neighbours, with parallel arrays over their items.

    ``items`` are numbered by descending ``raters``, and ``weights`` are the L2-normalised ratings.
    ``popular`` is the number of leading items that are popular, and ``slack`` is the norm of their weights.
    An item with a single rater counts towards normalisation but is left out of the arrays, as it
    cannot contribute to any pair.
    """
    rater_counts = (
        cells.groupBy("item").agg(count("*").alias("raters")).where(col("raters") > 1)
    )
    shared_items, item_count = add_global_row_number(
        rater_counts, [desc("raters"), "item"], "item_no"
    )

    popularity_window = Window.partitionBy("user").orderBy(asc_nulls_last("item_no"))
    sum_of_squares = F.sum(col("rating") * col("rating"))
    norm = sqrt(
        sum_of_squares.over(
            popularity_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
    )
    prefix_norm = sqrt(
        sum_of_squares.over(popularity_window.rowsBetween(Window.unboundedPreceding, 0))
    )
    is_popular = col("raters") > MAX_RATERS_OF_RARE_ITEM
    array_fields = {"items": "item_no", "weights": "weight", "raters": "raters"}
    return checkpoint(
        skew_aware_join(cells, shared_items, ["item"], "left", item_count)
        .withColumns(
            {
                "weight": try_divide("rating", norm),
                "reach": try_divide(prefix_norm, norm),
            }
        )
        .where(isnotnull("item_no") & isnotnull("weight"))
        .groupBy("user")
        .agg(
            count_if(is_popular).cast("int").alias("popular"),
            F.max(when(is_popular, col("reach")).otherwise(0.0)).alias("slack"),
            sort_array(collect_list(struct(*array_fields.values()))).alias("entries"),
        )
        .withColumns(
            {name: col("entries")[field] for name, field in array_fields.items()}
        )
        .drop("entries")
    )


def _first_rare_item() -> Column:
    """Return the user's first rare item, a useful blocking key as users who share it tend to share candidates."""
    return get("items", col("popular"))


def _search_rare_items(profiles: DataFrame, k: int) -> DataFrame:
    """Return the top-k candidates among pairs that share a rare item, with their ``cosine`` over rare items."""
    rare_vectors = profiles.where(size("items") > col("popular")).select(
        "user",
        "slack",
        _first_rare_item().alias("home"),
        *[
            F.slice(name, col("popular") + 1, size(name)).alias(name)
            for name in ("items", "weights", "raters")
        ],
    )
    n_products = (
        rare_vectors.select(explode("raters")).agg(F.sum("col")).first()[0] or 0
    )
    n_blocks = max(
        2 * profiles.sparkSession.sparkContext.defaultParallelism,
        n_products // PRODUCTS_PER_BLOCK,
    )
    queries = rare_vectors.select(
        random_bucket(["home"], n_blocks).alias("block"), *_VECTOR_COLUMNS, "slack"
    )

    entries = queries.select(
        "*", inline(arrays_zip("items", "weights")).alias("item", "weight")
    )
    inverted_index = (
        entries.groupBy("item")
        .agg(collect_list(struct("user", "weight", "slack")).alias("raters"))
        .selectExpr(
            "item",
            "raters.user AS users",
            "raters.weight AS weights",
            "raters.slack AS slacks",
        )
    )
    block_postings = (
        entries.select("block", "item").distinct().join(inverted_index, "item")
    )

    def find_candidates(queries: pa.Table, postings: pa.Table) -> pa.Table:
        return cosines.find_candidate_neighbours(queries, postings, k)

    return apply_cogrouped(
        queries,
        block_postings,
        ["block"],
        find_candidates,
        "user bigint, neighbour bigint, cosine double",
    )


def _search_popular_items(
    queries: DataFrame,
    popular_vectors: DataFrame,
    k: int,
    metrics: SearchMetrics | None,
) -> DataFrame:
    """Return each query user's best neighbours over popular items only, among those that reach its ``floor``.

    Identical vectors are deduplicated: one representative is searched on behalf of all, and only their
    lowest ids are kept as candidates. Vectors are sorted by their highest-weighted items, so adjacent
    vectors are similar. This lets adjacent queries tighten each other's thresholds, and gives runs of
    candidates tight bounding boxes (see ``boxes``).
    """
    vector_cols = ["items", "weights"]
    k_with_self = k + 1
    by_weight = sort_array(arrays_zip("weights", "items"), asc=False)
    locality_key = struct(by_weight["items"], by_weight["weights"])
    unique_queries = queries.groupBy(*vector_cols).agg(
        F.min("user").alias("user"), F.min("floor").alias("floor")
    )
    candidates = top_k_per_group(
        popular_vectors.select(*_VECTOR_COLUMNS), vector_cols, ["user"], k_with_self
    ).drop("place")
    unique_queries, candidates = run_concurrently(
        queries.sparkSession,
        lambda users: _assign_blocks(users, locality_key, USERS_PER_BLOCK),
        [unique_queries, candidates],
    )
    candidates = candidates.withColumnRenamed("block", "part")

    def tighten_block_thresholds(block: pa.Table) -> pa.Table:
        return cosines.tighten_thresholds(block.sort_by("position"), k)

    def summarise_partition(partition: pa.Table) -> pa.Table:
        return (
            Boxes.of_vectors(partition)
            .summary()
            .append_column("part", partition["part"][:1])
        )

    def build_router(directory: pa.Table) -> PartitionRouter:
        tree = BoxTree(Boxes.of_table(directory))

        def route(users: pa.RecordBatch) -> Iterator[Pairs]:
            tested_before = tree.tested
            yield from tree.within_reach(QueryVectors(users))
            if metrics is not None:
                metrics.tested.add(tree.tested - tested_before)

        return route

    def search_partition(partition_queries: pa.Table, partition: pa.Table) -> pa.Table:
        matches, tree = cosines.find_top_k_above_thresholds(
            partition_queries, partition.sort_by("position"), k_with_self
        )
        if metrics is not None:
            metrics.tested.add(tree.tested)
            metrics.compared.add(tree.compared)
        return matches

    directory = checkpoint(
        group_for_compute(candidates, "part").applyInArrow(
            summarise_partition, f"{BOX_SCHEMA}, part bigint"
        )
    )
    tightened_queries = group_for_compute(unique_queries, "block").applyInArrow(
        tighten_block_thresholds, unique_queries.schema.toNullable()
    )
    routed_queries = route_to_partitions(
        tightened_queries.select(*_VECTOR_COLUMNS, "floor"), directory, build_router
    )
    matches = apply_cogrouped_salted(
        routed_queries,
        candidates,
        "part",
        USERS_PER_BLOCK,
        search_partition,
        _NEIGHBOUR_SCHEMA,
    )
    top_matches = top_k_per_group(
        matches, ["user"], [desc("similarity"), "neighbour"], k_with_self
    )
    neighbour_lists = top_matches.groupBy("user").agg(
        collect_list(struct("neighbour", "similarity")).alias("found")
    )
    digest = md5(to_json(struct(*vector_cols))).alias("digest")
    results_by_digest = unique_queries.join(neighbour_lists, "user").select(
        digest, "found"
    )
    results_by_user = skew_aware_join(
        queries.select("user", digest), results_by_digest, ["digest"]
    )
    return results_by_user.select("user", inline("found")).where(
        col("user") != col("neighbour")
    )


def _add_dot_product(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the dot product of the two users' vectors to each pair's ``cosine``, where both have a vector."""
    weight_maps = vectors.select("user", map_from_arrays("items", "weights"))
    products = map_values(
        map_zip_with("own", "theirs", lambda _, a, b: coalesce(a * b, lit(0.0)))
    )
    dot_product = aggregate(products, lit(0.0), lambda acc, product: acc + product)
    return (
        join_lookups(
            checkpoint(pairs),
            {"neighbour": weight_maps.toDF("neighbour", "theirs")},
            "left",
        )
        .join(weight_maps.toDF("user", "own"), "user", "left")
        .select(
            "user",
            "neighbour",
            (col("cosine") + coalesce(dot_product, lit(0.0))).alias("cosine"),
        )
    )


def _assign_blocks(users: DataFrame, sort_key: Column, max_size: int) -> DataFrame:
    """Add each user's ``position`` in sort order and a ``block`` id, aiming for at least one block per core."""
    ordered, user_count = add_global_row_number(users, [sort_key, "user"], "position")
    block_size = min(
        max_size, 1 + user_count // users.sparkSession.sparkContext.defaultParallelism
    )
    return ordered.withColumn("block", floor((col("position") - 1) / block_size))


def _partition_into_tiles(users: DataFrame) -> DataFrame:
    """Assign each user to an id ``range``, and create one partition per pair of ranges, including self-pairs.

    Each user is replicated once per range, so use only enough ranges to bound task size and keep the cores busy.
    """
    n_ratings = users.agg(F.sum(size("items"))).first()[0] or 1
    n_cores = users.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(
        math.ceil(n_ratings / CELLS_PER_RANGE),
        math.isqrt(2 * _TILES_PER_CORE * n_cores),
    )
    range_id = floor((col("cells") - 1) / math.ceil(n_ratings / n_ranges))
    low = least("range", "other")
    high = greatest("range", "other")
    return (
        running_totals(users, [], ["user"], {"cells": size("items")})
        .select(*users.columns, range_id.alias("range"))
        .withColumn("other", explode(sequence(lit(0), lit(n_ranges - 1))))
        .repartitionById(
            n_ranges * (n_ranges + 1) // 2, (high * (high + 1) / 2 + low).cast("int")
        )
        .drop("other")
    )
