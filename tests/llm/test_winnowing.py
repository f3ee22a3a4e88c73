"""Tests for winnowing, using a brute-force reference that hashes every k-gram and scans every window."""

import functools
import operator
import random

import pytest
from pyspark.sql.functions import lit, split, transform, trim, xxhash64

from tabulith.llm.winnowing import (
    GRAM_TOKENS,
    WINDOW_GRAMS,
    compute_fingerprints,
    jaccard_similarity,
    matching_positions,
)
from tests.llm.corpus import random_text, with_conflicting_columns

PAIR_SCHEMA = "one string, other string"


def brute_force(token_hashes: list[int], k: int, w: int) -> list[tuple[int, int]]:
    def rotate_left(value, bits):
        return (value % 2**64 << bits | value % 2**64 >> 64 - bits) % 2**64

    hashes = []
    for start in range(max(len(token_hashes) - k + 1, min(len(token_hashes), 1))):
        terms = [
            rotate_left(value, k - 1 - offset)
            for offset, value in enumerate(token_hashes[start : start + k])
        ]
        hashes.append((functools.reduce(operator.xor, terms) + 2**63) % 2**64 - 2**63)
    windows = [
        range(len(hashes))[start : start + w]
        for start in range(max(len(hashes) - w + 1, min(len(hashes), 1)))
    ]
    return [
        (pos, hashes[pos])
        for pos in sorted(
            {min(window, key=lambda pos: (hashes[pos], -pos)) for window in windows}
        )
    ]


@pytest.mark.parametrize(("k", "w"), [(GRAM_TOKENS, WINDOW_GRAMS), (1, 1), (20, 3)])
def test_fingerprints_match_brute_force(table, k, w):
    texts = [
        "a " * 40,
        "a b " * 30,
        random_text("long", 20_000),
        *[random_text(n, n, vocabulary=1) for n in range(1, 50)],
    ]
    hashes_col = transform(split(trim("one"), " "), lambda token: xxhash64(token))
    for token_hashes, fingerprints in (
        table([(text,) for text in texts], PAIR_SCHEMA)
        .select(hashes_col, compute_fingerprints("one", k, w))
        .collect()
    ):
        assert [tuple(fingerprint) for fingerprint in fingerprints] == brute_force(
            token_hashes, k, w
        )


def test_shared_passage_of_guaranteed_length_is_matched_at_correct_offsets(table):
    rng = random.Random(0)
    length = GRAM_TOKENS + WINDOW_GRAMS - 1
    starts = [(rng.randrange(30), rng.randrange(30)) for _ in range(200)]
    pairs = [
        tuple(
            f"{random_text((n, side), offset)} {random_text(n, length)} {random_text((side, n, 0), 9)}"
            for side, offset in enumerate(offsets)
        )
        for n, offsets in enumerate(starts)
    ]
    results = (
        table(pairs, PAIR_SCHEMA)
        .select(
            matching_positions(
                compute_fingerprints("one"), compute_fingerprints("other")
            )
        )
        .collect()
    )
    for (left, right), (matches,) in zip(starts, results):
        assert matches and all(
            match.left - left == match.right - right < length for match in matches
        )


def test_jaccard_similarity_edge_cases(table):
    cases = {
        (None, ""): 1,
        (None, "word"): 0,
        ("Hello,   WORLD!", "hello world"): 1,
        (random_text(1, 200), random_text(2, 200)): 0,
        (random_text(1, 200), random_text(1, 200)): 1,
    }
    results = (
        table(list(cases), PAIR_SCHEMA)
        .select(
            jaccard_similarity(
                compute_fingerprints("one"), compute_fingerprints("other")
            )
        )
        .collect()
    )
    assert [row[0] for row in results] == list(cases.values())


def test_text_without_spaces_is_tokenized_by_character(table):
    text = "".join(
        chr(0x4E00 + code) for code in random.Random(0).sample(range(9000), 400)
    )
    similarity = (
        table([(text, text[:300])], PAIR_SCHEMA)
        .select(
            jaccard_similarity(
                compute_fingerprints("one"), compute_fingerprints("other")
            )
        )
        .first()[0]
    )
    assert 0.65 < similarity < 0.85


def test_fingerprints_are_independent_of_other_rows_and_columns(table):
    df = with_conflicting_columns(
        table([(random_text(1, 30),)] * 2, PAIR_SCHEMA)
    ).withColumn("hash", lit("extra"))
    first, second = df.select(compute_fingerprints("one")).collect()
    assert first == second and first[0]
    assert df.limit(0).select(compute_fingerprints("one")).collect() == []
