"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pytest

from tabulith.llm import queries
from tabulith.llm.components import connected_components
from tabulith.llm.minhash import STEP, MinHashFilter
from tabulith.llm.near_duplicates import cluster_near_duplicates, deduplicate_by_cluster
from tabulith.operators import joins
from tests.comparing import assert_rows_equal, records
from tests.llm.corpus import TEXT_SCHEMA, random_text, with_conflicting_columns


def brute_force(texts: dict):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        shingles[doc_id] = (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else {text or ""}
        )
    link_counts, clusters = dict.fromkeys(shingles, 0), {
        doc_id: {doc_id} for doc_id in shingles
    }
    for left, right in itertools.combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return [(doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in shingles]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}".replace(".", "")
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    chain = random_text("chain", 400).split()
    boundary = random_text("boundary", 104).split()
    texts = [
        *[apply_random_edits(random_text("group", 200), n % 7, n) for n in range(90)],
        *[" ".join(chain[start : start + 150]) for start in range(0, 250, 12)],
        *[" ".join(boundary[:count]) for count in (104, 84, 67)],
        *[random_text("footer", 40) + " " + random_text(n, 12) for n in range(30)],
        *[
            random_text("long", 40_000),
            apply_random_edits(random_text("long", 40_000), 300, 0),
        ],
        *["two words", "Two, WORDS!", "two words more", None, "", "?!", "?!", "--"],
    ]
    ids = random.Random(0).sample(range(-50, 2**40), len(texts))
    base_rows = list(zip(ids, texts))
    return [
        *base_rows,
        min(base_rows[:90]),
        max(base_rows[:90]),
        (None, texts[0]),
        (None, texts[0]),
    ]


@pytest.fixture(scope="module")
def classes(table, rows):
    return cluster_near_duplicates(
        with_conflicting_columns(table(rows, TEXT_SCHEMA)), part_size=16
    )


def test_link_counts_and_clusters_match_brute_force_across_tiles(classes, rows):
    assert_rows_equal(
        classes.drop("n_rows"),
        brute_force({doc_id: text for doc_id, text in rows if doc_id is not None}),
    )


def test_deduplication_keeps_one_row_per_cluster_and_all_null_ids(table, classes, rows):
    documents = with_conflicting_columns(table(rows, TEXT_SCHEMA))
    deduplicated_df = deduplicate_by_cluster(documents, classes)
    cluster_ids = {row.class_id for row in classes.collect()}
    assert deduplicated_df.columns == documents.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [*{row for row in rows if row[0] in cluster_ids}, *rows[-2:]],
    )


def test_disabling_link_counts_does_not_change_clusters(table, classes, rows):
    assert_rows_equal(
        cluster_near_duplicates(
            table(rows, TEXT_SCHEMA), part_size=8, count_links=False
        ),
        classes.drop("n_links").collect(),
    )


def test_dense_cluster_needs_linear_comparisons_without_link_counts(spark, table):
    comparisons = spark.sparkContext.accumulator(0)

    class CountingFilter(MinHashFilter):
        def prune(self, signatures, left, right):
            comparisons.add(len(left))
            return super().prune(signatures, left, right)

    documents = table(
        [
            (doc_id, apply_random_edits(random_text("tight", 300), 2, doc_id))
            for doc_id in range(2000)
        ],
        TEXT_SCHEMA,
    )
    clusters_df = cluster_near_duplicates(
        documents, test=CountingFilter(), part_size=16, count_links=False
    )
    assert_rows_equal(clusters_df.groupBy("class_id").count(), [(0, 2000)])
    assert comparisons.value < 2000 * 40


def test_duplicate_id_with_different_texts_keeps_one_row(table):
    documents = table(
        [(1, random_text("one", 30)), (1, random_text("other", 30))], TEXT_SCHEMA
    )
    assert [
        row.doc_id
        for row in deduplicate_by_cluster(
            documents, cluster_near_duplicates(documents)
        ).collect()
    ] == [1]


def test_empty_input_returns_no_rows(table):
    assert cluster_near_duplicates(table([], TEXT_SCHEMA)).collect() == []


def test_query_matches_brute_force_without_broadcast_joins(
    spark, sample_root, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    data_dir = str(sample_root / "sf0.001")
    expected = brute_force(
        {row["doc_id"]: row["text"] for row in records(data_dir, "documents")}
    )
    assert_rows_equal(queries.near_duplicate_classes(spark, data_dir), expected)


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for n_matches in (15, 22, 30):
        density = grid**n_matches * (1 - grid) ** (STEP - n_matches)
        assert MinHashFilter().posteriors(STEP)[n_matches] == pytest.approx(
            density[grid >= 0.8].sum() / density.sum(), 1e-4
        )


@pytest.mark.parametrize(("shared", "survivors"), [(160, 300), (80, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    minhash_filter = MinHashFilter()
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**64, (300, 200), np.uint64)
    n_exclusive = (200 - shared) // 2
    signatures = np.stack(
        [
            minhash_filter.signature(subset)
            for union in unions
            for subset in (union[n_exclusive:], union[:-n_exclusive])
        ]
    )
    assert (
        len(
            minhash_filter.prune(
                signatures, np.arange(0, 600, 2), np.arange(1, 600, 2)
            )[0]
        )
        == survivors
    )


def test_connected_components_reroots_star_at_minimum_node(table):
    edges = [(9, leaf) for leaf in range(1, 9)] + [(21, 20), (21, 20), (30, 30)]
    expected = [(node, 1) for node in range(2, 10)] + [(21, 20)]
    assert_rows_equal(
        connected_components(table(edges, "node bigint, root bigint")), expected
    )
