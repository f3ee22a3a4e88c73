"""Tests for ranked lexical search against reference SQL and brute-force scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulith.llm import queries, shards
from tabulith.llm.ball_tree import Ball, Vectors
from tabulith.llm.lexical_search import rank_documents
from tests.comparing import assert_query_matches_its_sql, assert_rows_equal
from tests.llm.corpus import TEXT_SCHEMA, random_text, with_conflicting_columns

ITEM_SCHEMA = "item_id string, text string"

DOCUMENTS = [
    *[(i, random_text(i, 5 + i % 40, vocabulary=60)) for i in range(300)],
    *[(1000 - i, "A tie, a TIE!") for i in range(30)],
    *[(7, "twice over")] * 2,
    (None, "twice over"),
    (2000, None),
    (2001, ""),
    (2002, "É é 😀"),
    (2003, random_text("long", 100_000, vocabulary=60)),
]
QUESTIONS = [
    *[(f"q{i}", random_text(f"q{i}", 6, vocabulary=80)) for i in range(25)],
    *[("tie", "tie tie unknown")] * 2,
    ("two texts", "É"),
    ("two texts", "over"),
    (None, "twice"),
    ("null", None),
    ("nothing", "?!"),
    ("unknown", "unknown"),
]


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force(
    documents: list[tuple], questions: list[tuple], k: int = 20
) -> list[tuple]:
    doc_terms = [
        (doc_id, terms) for doc_id, text in documents if (terms := count_terms(text))
    ]
    n_docs = len(doc_terms)
    total_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freq = Counter(term for _, terms in doc_terms for term in terms)

    def bm25_score(query_terms: Counter, terms: Counter) -> int:
        length_norm = 75 + 25 * terms.total() * n_docs // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[t] * (10**9 * terms[t] // (1000 * terms[t] + 12 * length_norm))
            for t in query_terms.elements()
        )

    rows = []
    for item_id in {item_id for item_id, _ in questions}:
        query_terms = sum(
            (
                count_terms(text)
                for other_id, text in set(questions)
                if other_id == item_id
            ),
            Counter(),
        )
        hits = [
            (doc_id, score)
            for doc_id, terms in doc_terms
            if (score := bm25_score(query_terms, terms))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        rows += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:k], start=1)]
    return rows


def build_ball_tree(matrix: np.ndarray, leaf_rows: int) -> Ball:
    rows, terms = np.nonzero(matrix)
    return Ball(
        Vectors(
            *np.unique(rows, return_counts=True),
            terms,
            matrix[rows, terms].astype(np.int32),
        ),
        leaf_rows,
    )


def test_benchmark_search_matches_reference_sql(spark, larger_dir):
    assert_query_matches_its_sql(spark, queries.benchmark_search, larger_dir)


@pytest.mark.parametrize(
    ("sizes", "broadcast_bytes"),
    [
        ({}, 2**25),
        ({"shard_bytes": 5000, "block_bytes": 2000}, 2**25),
        ({"shard_bytes": 2**16, "block_bytes": 500}, 0),
    ],
    ids=["whole", "in blocks", "shuffled"],
)
def test_edge_cases_match_brute_force(table, sizes, broadcast_bytes, monkeypatch):
    monkeypatch.setattr(shards, "MAX_BROADCAST_BYTES", broadcast_bytes)
    tables = (
        with_conflicting_columns(table(*args))
        for args in ((DOCUMENTS, f"{TEXT_SCHEMA}, score int"), (QUESTIONS, ITEM_SCHEMA))
    )
    assert_rows_equal(
        rank_documents(*tables, **sizes), brute_force(DOCUMENTS, QUESTIONS)
    )


def test_prunes_most_off_topic_documents(spark, table):
    rng = random.Random(1)

    def make_text(topic: int, n_pairs: int) -> str:
        return " ".join(
            f"common{rng.randrange(20)} s{topic}x{rng.randrange(50)}"
            for _ in range(n_pairs)
        )

    documents = [(i, make_text(i % 40, 30)) for i in range(4000)]
    questions = [(str(i), make_text(i, 3)) for i in range(40)]
    n_scored = spark.sparkContext.accumulator(0)
    actual = rank_documents(
        table(documents, TEXT_SCHEMA).coalesce(1),
        table(questions, ITEM_SCHEMA),
        k=5,
        scored=n_scored,
    )
    assert_rows_equal(actual, brute_force(documents, questions, k=5))
    assert 0 < n_scored.value < len(documents) * len(questions) / 10


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2**32),
    st.sampled_from([2, 10**6]),
    st.sampled_from([3, 10**11]),
    st.integers(1, 6),
)
def test_ball_tree_upper_bound_holds_and_search_is_exact(
    seed, max_value, max_weight, k
):
    rng = np.random.default_rng(seed)
    matrix = (max_value - rng.integers(0, 2, (60, 8))) * (
        rng.random((60, 8)) < rng.random()
    )
    matrix[0, 0] = 1
    terms = rng.permutation(9)[:5]
    weights = rng.integers(0, max_weight, 5)
    scores = np.pad(matrix, [(0, 0), (0, 1)])[:, terms] @ weights
    tree = build_ball_tree(matrix, leaf_rows=3)
    assert tree.bound(terms, weights)[0] >= scores.max()
    expected = [
        (row, scores[row])
        for row in np.argsort(-scores, kind="stable")[:k]
        if scores[row]
    ]
    assert tree.search(terms, weights, k)[0] == expected


def test_radius_bound_prunes_ball_containing_all_query_terms():
    matrix = np.vstack([1000 * np.eye(64, dtype=int), np.full((16, 64), 200)])
    top_hits, n_scored = build_ball_tree(matrix, leaf_rows=64).search(
        np.arange(64), np.ones(64, int), 1
    )
    assert top_hits == [(64, 64 * 200)] and n_scored < len(matrix)


@pytest.mark.parametrize(
    ("documents", "questions"),
    [([], QUESTIONS), (DOCUMENTS[:9], []), ([(1, None)], QUESTIONS)],
)
def test_empty_or_null_input_returns_no_rows(table, documents, questions):
    assert (
        rank_documents(
            table(documents, TEXT_SCHEMA), table(questions, ITEM_SCHEMA)
        ).collect()
        == []
    )
