"""Detect near-duplicate documents with a self-join on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are collapsed into one *node*, identified by their minimum id.
2. Nodes that match in an LSH band of their MinHash signatures are candidates. Tasks compare their
   signatures incrementally and prune a pair once it is very unlikely to reach the threshold.
   Nodes are grouped by their minimum candidate id (``home``), which puts nearly all of a dense cluster
   in one *group*. They are compared once within that group, rather than in every band they share.
3. Groups are split into *blocks* of bounded size. A node's text is sent once to each block in which
   it still has a candidate, and the remaining pairs are verified exactly there.

Pairs are generated only inside tasks, in bounded batches: a large bucket or group is split into
parts, and each *tile* (a pair of parts) is a unit of work. A tile outputs only counts and spanning edges.

Clustering alone does not need every edge. In that case, the members of a large group are first compared
only with its first part, and those in the largest resulting component (``joined``) skip further
comparisons with each other.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tabulith.functions.draws import random_bucket
from tabulith.llm.arrays import (
    distinct,
    build_list_array,
    slice_by_size,
    concat_ranges,
    run_offsets,
    build_struct_array,
    rebatch_by_group,
)
from tabulith.llm.components import connected_components
from tabulith.llm.frames import array_range, join_lookup, null_to_empty, materialize
from tabulith.llm.minhash import (
    MinHashFilter,
    pairwise_intersection_sizes,
    hash_shingles,
)
from tabulith.llm.texts import TokenizedTexts, slice_by_bytes
from tabulith.operators.batches import repartition_for_compute

SHINGLE_WORDS = 5
PART_SIZE = 256

# When sizing blocks, a text counts as one extra member for each multiple of this many shingles.
_SHINGLES_PER_MEMBER = 2048
_SCAN_BYTES = 2**18
_PAIR_BATCH_SIZE = 2**14
_REQUEST_COLUMNS = ("node", "variant", "copies", "block")

Batches = Iterator[pa.RecordBatch]


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    test: MinHashFilter = MinHashFilter(),
    part_size: int = PART_SIZE,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) by linking pairs with similarity of at least ``test.threshold``.

    Returns one row per id: ``doc_id``; ``class_id``, the minimum id in its connected component;
    ``n_links``, the number of other documents linked to it, including exact duplicates; and ``n_rows``,
    the number of input rows with that id. Every link is verified, and a pair exactly at the threshold is
    missed with probability on the order of ``test.tolerance``. ``part_size`` only bounds task memory.
    If ``count_links`` is false, ``n_links`` is omitted. The clusters are the same, but a dense cluster
    of near duplicates then takes linear rather than quadratic time.

    ASCII case and punctuation are ignored. A text with fewer than ``shingle_words`` words is a single
    shingle. A text without words is linked only to identical texts, with null treated as empty. Rows that
    share an id are one document, represented by the text with the minimum hash. Rows with a null id
    cannot be linked and are dropped, and empty input returns no rows. Long texts are shingled in full,
    and other columns are ignored.
    """
    texts = documents.where(isnotnull("doc_id")).select(
        col("doc_id").cast("bigint"),
        null_to_empty("text").alias("text"),
        _text_variant_key().alias("variant"),
    )
    sketch = struct(
        "variant", _compute_sketch(col("text"), shingle_words, test).alias("sketch")
    )
    sketches = materialize(
        texts.select("doc_id", sketch.alias("own"))
        .groupBy("doc_id")
        .agg(F.min("own").alias("own"), count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "own.variant", "own.sketch.*")
    )
    representative = F.min(
        struct(col("doc_id").alias("node"), "variant", "n_shingles", "signature")
    )
    deduplicated = sketches.groupBy("digest").agg(
        representative.alias("least"), count("*").alias("copies")
    )
    nodes = materialize(deduplicated.select("least.*", "digest", "copies"))

    edges = _find_similarity_edges(
        nodes,
        partial(_verify_candidate_edges, texts, shingle_words, test),
        test,
        part_size,
        count_links,
    )
    clusters = (
        nodes.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges), "node", "left")
        .select(
            "digest",
            coalesce("root", "node").alias("class_id"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
    )
    linked_nodes = materialize(clusters.where(col("n_links") > 0))
    result = join_lookup(
        sketches.select("doc_id", "n_rows", "digest"), linked_nodes, "left"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "n_rows",
    )
    return result if count_links else result.drop("n_links")


def deduplicate_by_cluster(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one row of the minimum-id document in each cluster, plus all rows with a null id.

    ``clusters`` is the output of ``cluster_near_duplicates``. Among rows that share an id, the one
    whose text was compared is kept.
    """
    is_representative = col("doc_id") == col("class_id")
    duplicate_ids = materialize(
        clusters.where(~is_representative | (col("n_rows") > 1)).select(
            "doc_id", is_representative.alias("leads")
        )
    )
    rows = documents.select(
        "doc_id", _text_variant_key().alias("variant"), struct("*").alias("row")
    )
    flagged = join_lookup(rows, duplicate_ids, "left")
    deduplicated = flagged.where(isnull("leads")).select("row")
    if not duplicate_ids.where("leads").isEmpty():
        deduplicated = deduplicated.union(
            flagged.where("leads")
            .groupBy("doc_id")
            .agg(min_by("row", "variant"))
            .drop("doc_id")
        )
    return deduplicated.select("row.*")


def _text_variant_key() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return xxhash64(null_to_empty("text"))


def _compute_sketch(text: Column, shingle_words: int, test: MinHashFilter) -> Column:
    @arrow_udf("struct<digest: binary, n_shingles: bigint, signature: binary>")
    def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts, _SCAN_BYTES):
                shingle_sets = list(
                    hash_shingles(TokenizedTexts(texts[chunk]), shingle_words)
                )
                contents = [
                    shingles if len(shingles) else raw.as_buffer()
                    for shingles, raw in zip(shingle_sets, texts[chunk])
                ]
                yield build_struct_array(
                    digest=pa.array(
                        [
                            hashlib.blake2b(content, digest_size=16).digest()
                            for content in contents
                        ]
                    ),
                    n_shingles=np.array([len(shingles) for shingles in shingle_sets]),
                    signature=pa.array(
                        [
                            test.signature(shingles).tobytes() if len(shingles) else b""
                            for shingles in shingle_sets
                        ]
                    ),
                )

    return sketch_texts(text)


def _find_similarity_edges(
    nodes: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    test: MinHashFilter,
    part_size: int,
    find_all_edges: bool,
) -> DataFrame:
    """Return verified edges between nodes: either all of them, or enough to form the same clusters."""
    bucket_members = _find_shared_buckets(nodes, test)
    grouped_nodes = materialize(
        bucket_members.select("node", "home")
        .distinct()
        .join(nodes.drop("digest"), "node")
    )
    candidates = _split_into_parts(
        grouped_nodes.withColumn("joined", lit(False)), part_size
    )
    large_group_nodes = candidates.where(col("parts") > 1)
    if find_all_edges or large_group_nodes.isEmpty():
        return verify(
            _find_candidate_blocks(bucket_members, candidates, test, part_size)
        )

    partner_parts = sequence(
        lit(0), when(col("part") == 0, col("parts") - 1).otherwise(0)
    )
    initial_edges = verify(
        materialize(
            large_group_nodes.select(
                *_REQUEST_COLUMNS, transform(partner_parts, _block).alias("partners")
            )
        )
    )
    components = connected_components(initial_edges)
    component_sizes = (
        components.join(grouped_nodes.select("node", "home"), "node")
        .groupBy("home", "root")
        .count()
    )
    largest_roots = materialize(
        component_sizes.groupBy("home")
        .agg(max_by("root", struct("count", "root")).alias("root"))
        .drop("home")
    )
    connected_nodes = (
        join_lookup(components, largest_roots)
        .select("node")
        .union(largest_roots)
        .withColumn("joined", lit(True))
    )
    candidates = _split_into_parts(
        materialize(
            grouped_nodes.join(connected_nodes, "node", "left").fillna(
                {"joined": False}
            )
        ),
        part_size,
    )
    return initial_edges.union(
        verify(_find_candidate_blocks(bucket_members, candidates, test, part_size))
    )


def _split_into_parts(grouped_nodes: DataFrame, part_size: int) -> DataFrame:
    """Split each group into ``parts``, with ``joined`` nodes in separate ``joined_parts`` numbered down from -1."""
    is_joined = col("joined")
    weight = 1 + floor(col("n_shingles") / _SHINGLES_PER_MEMBER)
    part_counts = [
        ceil(F.sum(weight * condition.cast("int")) / part_size)
        for condition in (~is_joined, is_joined)
    ]
    parts = col("parts")
    joined_parts = col("joined_parts")
    groups = (
        grouped_nodes.groupBy("home")
        .agg(*part_counts)
        .toDF("home", "parts", "joined_parts")
    )
    part = when(is_joined, -1 - random_bucket(["node"], joined_parts)).otherwise(
        random_bucket(["node"], parts)
    )
    return (
        join_lookup(
            grouped_nodes,
            materialize(groups.where((parts > 1) | (joined_parts > 0))),
            "left",
        )
        .fillna({"parts": 1, "joined_parts": 0})
        .withColumn("part", part)
        .withColumn("block", _block(col("part")))
    )


def _block(part: Column) -> Column:
    return xxhash64("home", part.cast("int"))


def _find_candidate_blocks(
    bucket_members: DataFrame,
    candidates: DataFrame,
    test: MinHashFilter,
    part_size: int,
) -> DataFrame:
    """Return each node with unpruned candidates, its ``block``, and those candidates' blocks as ``partners``."""
    first_part = when(col("joined"), 0).otherwise(-col("joined_parts"))
    all_parts = explode(array_range(first_part, col("parts"))).alias("other")
    within_group = candidates.select(
        "node",
        "block",
        "signature",
        xxhash64("home").alias("bucket"),
        "part",
        all_parts,
    )
    cross_group = _pair_parts_across_groups(bucket_members, part_size).join(
        candidates.select("node", "block", "signature"), "node"
    )
    tiled = _assign_tiles(
        within_group.unionByName(cross_group.withColumn("other", explode("other"))),
        "bucket",
    )
    filtered = tiled.mapInArrow(
        partial(_prune_tiles, test=test), "node bigint, partners array<bigint>"
    )
    partners = filtered.groupBy("node").agg(
        array_distinct(flatten(collect_set("partners"))).alias("partners")
    )
    return materialize(partners.join(candidates.select(*_REQUEST_COLUMNS), "node"))


def _find_shared_buckets(nodes: DataFrame, test: MinHashFilter) -> DataFrame:
    """Return each LSH ``bucket`` that a ``node`` shares with others, and its minimum candidate id as ``home``."""
    band_bytes = 2 * test.band_size
    band_hashes = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(test.n_values // test.band_size)
    ]
    entries = nodes.where(col("n_shingles") > 0).select(
        "node", explode(array(*band_hashes)).alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    bucket_members = join_lookup(
        entries, materialize(buckets.where(col("size") > 1).drop("size"))
    )
    return materialize(
        bucket_members.select(
            "bucket",
            "node",
            F.min("least").over(Window.partitionBy("node")).alias("home"),
        )
    )


def _pair_parts_across_groups(bucket_members: DataFrame, part_size: int) -> DataFrame:
    """For buckets that span several groups, return each member's ``part`` and the ``other`` parts to compare with.

    The parts of a bucket's largest group (``host``) are numbered first. They are not paired with each
    other, because the within-group comparison already covers those pairs.
    """
    largest_size = col("largest.count")
    bucket_size = col("size")
    layouts = (
        bucket_members.groupBy("bucket", "home")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "home")).alias("largest"),
            F.sum("count").alias("size"),
        )
        .where(bucket_size > largest_size)
        .select(
            "bucket",
            "largest.home",
            ceil(largest_size / part_size),
            ceil((bucket_size - largest_size) / part_size),
        )
        .toDF("bucket", "host", "host_parts", "guest_parts")
    )
    in_largest = col("home") == col("host")
    n_largest_parts = col("host_parts")
    n_remaining_parts = col("guest_parts")
    part = when(in_largest, random_bucket(["node"], n_largest_parts)).otherwise(
        n_largest_parts + random_bucket(["node"], n_remaining_parts)
    )
    partner_parts = sequence(
        when(in_largest, n_largest_parts).otherwise(0),
        n_largest_parts + n_remaining_parts - 1,
    )
    return join_lookup(bucket_members, materialize(layouts)).select(
        "node", "bucket", part.alias("part"), partner_parts.alias("other")
    )


def _verify_candidate_edges(
    texts: DataFrame, shingle_words: int, test: MinHashFilter, requests: DataFrame
) -> DataFrame:
    """Verify candidates exactly, returning per node and tile its ``links`` count and minimum connected node id."""
    candidate_texts = join_lookup(texts.toDF("node", "text", "own_variant"), requests)
    tiled = candidate_texts.where(col("own_variant") == col("variant")).select(
        "node", "text", "copies", col("block").alias("part"), "partners"
    )
    tiled = tiled.distinct().withColumn("other", explode("partners")).drop("partners")
    verify = partial(_verify_tiles, shingle_words=shingle_words, test=test)
    return materialize(
        _assign_tiles(tiled).mapInArrow(
            verify, "node bigint, links bigint, root bigint"
        )
    )


def _assign_tiles(df: DataFrame, *group_columns: str) -> DataFrame:
    """Repartition and sort rows by tile, the unordered pair of ``part`` and ``other``."""
    tiled = df.withColumns(
        {"low": least("part", "other"), "high": greatest("part", "other")}
    ).drop("other")
    return repartition_for_compute(
        tiled, *group_columns, "low", "high"
    ).sortWithinPartitions(*group_columns, "low", "high", "part")


def _generate_candidate_pairs(
    tiles: pa.RecordBatch,
    tile_offsets: np.ndarray,
    signatures: np.ndarray,
    test: MinHashFilter,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs that pass pruning, within each tile's single part or across its two parts."""
    tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
    part_offsets = run_offsets(tile_ends, tiles["part"].to_numpy())
    rows = np.arange(len(tiles))
    is_single_part = tiles["low"].to_numpy() == tiles["high"].to_numpy()
    partner_starts = np.where(
        is_single_part, rows + 1, np.repeat(part_offsets[1:], np.diff(part_offsets))
    )
    counts = tile_ends - partner_starts
    for chunk in slice_by_size(counts, _PAIR_BATCH_SIZE):
        yield test.prune(
            signatures,
            np.repeat(rows[chunk], counts[chunk]),
            concat_ranges(partner_starts[chunk], counts[chunk]),
        )


def _prune_tiles(batches: Batches, test: MinHashFilter) -> Batches:
    for tiles, tile_offsets in rebatch_by_group(batches, ["bucket", "low", "high"]):
        signatures = np.frombuffer(b"".join(tiles["signature"].to_pylist()), "<u2")
        nodes, node_codes = np.unique(tiles["node"].to_numpy(), return_inverse=True)
        blocks, block_codes = np.unique(tiles["block"].to_numpy(), return_inverse=True)
        encoded_pairs = [
            distinct(
                node_codes[np.r_[left, right]] * len(blocks)
                + block_codes[np.r_[right, left]]
            )
            for left, right in _generate_candidate_pairs(
                tiles, tile_offsets, signatures, test
            )
        ]
        node_indices, block_indices = np.divmod(
            distinct(np.concatenate(encoded_pairs)), len(blocks)
        )
        partners = build_list_array(
            node_indices, pa.array(blocks[block_indices]), len(nodes)
        )
        yield pa.record_batch({"node": nodes, "partners": partners}).take(
            distinct(node_indices)
        )


def _verify_tiles(batches: Batches, shingle_words: int, test: MinHashFilter) -> Batches:
    for tiles, tile_offsets in rebatch_by_group(batches, ["low", "high"]):
        yield pa.concat_batches(
            [
                _verify_tile(tiles[start:end], shingle_words, test)
                for start, end in pairwise(tile_offsets)
            ]
        )


def _verify_tile(
    tile: pa.RecordBatch, shingle_words: int, test: MinHashFilter
) -> pa.RecordBatch:
    shingle_sets = list(hash_shingles(TokenizedTexts(tile["text"]), shingle_words))
    signatures = np.stack([test.signature(shingles) for shingles in shingle_sets])
    left, right = np.hstack(
        list(
            _generate_candidate_pairs(tile, np.array([0, len(tile)]), signatures, test)
        )
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = pairwise_intersection_sizes(shingle_sets)[left, right]
    is_similar = (
        intersections / (sizes[left] + sizes[right] - intersections) >= test.threshold
    )
    src = np.r_[left[is_similar], right[is_similar]]
    dst = np.r_[right[is_similar], left[is_similar]]

    nodes = tile["node"].to_numpy()
    link_counts = np.bincount(
        src, tile["copies"].to_numpy()[dst], minlength=len(tile)
    ).astype(np.int64)
    roots = nodes.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return pa.record_batch({"node": nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )
