"""Tests for blockwise top-k reranking, checked against a full sort of all pairwise distances."""

import numpy as np
import pytest

from tabulith.llm.shortlists import TopKNeighbours


def brute_force_top_k(query_ids, queries, ids, vectors, k) -> list[tuple]:
    neighbours = []
    for query_id, query in zip(query_ids, queries):
        min_distances = {}
        for distance, vec_id in sorted(
            zip(np.sqrt(np.square(vectors - query).sum(axis=1)), ids)
        ):
            if vec_id != query_id:
                min_distances.setdefault(vec_id, distance)
        neighbours += [
            (query_id, *neighbour) for neighbour in list(min_distances.items())[:k]
        ]
    return neighbours


VECTOR_GENERATORS = {
    "spread": lambda rng: rng.normal(size=(900, 16)),
    "tied": lambda rng: rng.integers(1, 4, (900, 3)).astype(float),
    "long and close together": lambda rng: 1e8 + 1e-3 * rng.normal(size=(900, 16)),
    "squares that overflow": lambda rng: 1e160 + 1e150 * rng.normal(size=(900, 4)),
    "squares that underflow": lambda rng: 1e-161 * rng.normal(size=(900, 4)),
}


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_top_k_is_exact_with_shuffled_and_repeated_candidates(shape):
    rng = np.random.default_rng(0)
    vectors = VECTOR_GENERATORS[shape](rng)
    ids = rng.integers(0, 700, 900)
    top_k = TopKNeighbours(ids[:300], vectors[:300], ids, vectors, 10)
    for candidates in [
        *np.array_split(rng.permutation(900), 3),
        rng.permutation(900)[:100],
    ]:
        top_k.offer(rng.permutation(300), candidates)
    assert list(zip(*top_k.listed())) == brute_force_top_k(
        ids[:300], vectors[:300], ids, vectors, 10
    )


def test_distance_bound_prunes_nearly_all_pairs():
    vectors = np.random.default_rng(1).normal(size=(16_000, 64))
    ids = np.arange(16_000)
    top_k = TopKNeighbours(ids[:100], vectors[:100], ids, vectors, 10)
    top_k.offer(ids[:100], ids)
    assert top_k.measured < 0.03 * 100 * 16_000


def test_query_with_only_self_match_or_no_candidates_has_no_neighbours():
    vectors, ids = np.eye(2), np.arange(2)
    top_k = TopKNeighbours(ids, vectors, ids, vectors, 10)
    top_k.offer(ids[:1], ids[:1])
    assert list(zip(*top_k.listed())) == []
