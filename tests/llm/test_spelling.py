"""Tests for spelling variant grouping, checked against a brute-force comparison of all word pairs."""

import random
from collections import Counter

import pytest

from tabulith.llm import spelling, tries
from tabulith.operators import joins
from tests.comparing import assert_rows_equal
from tests.llm.corpus import TEXT_SCHEMA, with_conflicting_columns


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        left != right
        and longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def brute_force(counts: Counter, min_length: int = 7) -> list[tuple]:
    words = {
        word: n for word, n in counts.items() if len(word) >= min_length and n >= 2
    }
    neighbours = {
        word: [other for other in words if is_one_edit_apart(word, other)]
        for word in words
    }
    most_frequent = {
        word: min(others, key=lambda other: (-words[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in most_frequent.items()
        if words[candidate] >= 10 * words[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            words.get(corrections.get(w)),
        )
        for w, n in words.items()
    ]


def make_dense_vocabulary() -> Counter:
    """Generate short words over a small alphabet, so most have neighbours of every edit type and many counts tie."""
    rng = random.Random(7)
    words = [
        "".join(rng.choices("abé😀", [4, 4, 1, 1], k=rng.randrange(8)))
        for _ in range(1500)
    ]
    return Counter({word: rng.choice([1, 2, 2, 3, 20, 30, 200]) for word in words})


@pytest.fixture
def many_small_tasks(settings, monkeypatch):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(tries, "_PORTION_BYTES", 100)


def test_trie_nodes_map_one_to_one_to_prefixes(table, many_small_tasks):
    keys = list(make_dense_vocabulary())
    paths = dict(
        tries.compute_trie_paths(
            table(list(enumerate(keys)), "id bigint, key string")
        ).collect()
    )
    prefix_nodes = {
        (keys[key_id][:depth], node)
        for key_id, path in paths.items()
        for depth, node in enumerate(path)
    }
    assert (
        len(prefix_nodes)
        == len({prefix for prefix, _ in prefix_nodes})
        == len({node for _, node in prefix_nodes})
    )
    prefix_counts = Counter(
        key[:depth] for key in keys for depth in range(len(key) + 1)
    )
    assert all(
        len(paths[key_id]) > len(key) or prefix_counts[key[: len(paths[key_id])]] == 1
        for key_id, key in enumerate(keys)
    )


def test_dense_vocabulary_matches_brute_force_across_tasks_without_broadcast_joins(
    table, many_small_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    counts = make_dense_vocabulary()
    occurrences = with_conflicting_columns(
        table([(word,) for word in [*counts.elements(), None]], "word string")
    )
    assert_rows_equal(
        spelling.group_variants(occurrences, min_length=0),
        brute_force(counts, min_length=0),
    )


def test_handles_edge_cases_chained_corrections_and_very_long_words(table):
    # The misspellings below are intentional.
    long_word = "a" * 200_000
    rows = [
        (1, "Spelling, " * 200),
        *[(2, "speling2" * 10)] * 2,
        (None, "spelinj SPELINJ Éclairs Éclairs éclairs éclairs once only short short"),
        (3, None),
        (4, ""),
        (
            5,
            f"{long_word} " * 20
            + f"{long_word}a {long_word}a {long_word}bb {long_word}bb",
        ),
    ]
    variants_df = spelling.group_variants(
        spelling.extract_words(
            with_conflicting_columns(table(rows, f"{TEXT_SCHEMA}, word int"))
        )
    )
    expected = [
        ("spelling", None, "spelling", 200, 1, None),
        ("speling", "spelling", "spelling", 20, 2, 200),
        ("spelinj", "speling", "spelling", 2, 1, 20),
        ("Éclairs", None, "Éclairs", 2, 1, None),
        ("éclairs", None, "éclairs", 2, 1, None),
        (long_word, None, long_word, 20, 1, None),
        (f"{long_word}a", long_word, long_word, 2, 1, 20),
        (f"{long_word}bb", None, f"{long_word}bb", 2, 0, None),
    ]
    assert_rows_equal(variants_df, expected)


def test_empty_input_returns_no_rows(table):
    assert (
        spelling.group_variants(
            spelling.extract_words(table([], TEXT_SCHEMA))
        ).collect()
        == []
    )


def test_rejects_dominance_that_allows_cycles(table):
    with pytest.raises(ValueError, match="dominance"):
        spelling.group_variants(table([], "word string"), dominance=1)
