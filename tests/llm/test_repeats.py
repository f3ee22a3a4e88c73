"""Tests for repeated substring removal, checked against a brute-force sliding window count."""

import hashlib
import re
from collections import Counter

import pytest

from tabulith.llm import queries
from tabulith.llm.repeats import remove_repeated_substrings
from tests.comparing import assert_rows_equal, records
from tests.llm.corpus import TEXT_SCHEMA, random_text, with_conflicting_columns


def brute_force(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[start : start + window]
        for _, data in texts
        for start in range(len(data) - window + 1)
    )
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def test_edge_cases_match_brute_force(table):
    at_threshold, below_threshold = (
        random_text(size, 60).replace("é", "")[:size] for size in (200, 199)
    )
    text_to_split = random_text("halves", 34)
    rows = [
        (1, f"<{at_threshold}>"),
        (2, f"[{at_threshold}]"),
        (3, f"<{below_threshold}>"),
        (4, f"[{below_threshold}]"),
        (5, text_to_split[:120]),
        (6, text_to_split[120:]),
        (7, text_to_split),
        (8, "a" * 201),
        (9, "b" * 200),
        (10, "ab" * 150 + random_text(10, 50)),
        (11, random_text("twice", 50) + " and " + random_text("twice", 50)),
        (12, None),
        (13, ""),
        (14, "\0" * 300 + "日本語" * 30),
        (15, random_text(15, 60)),
        (15, random_text(15, 60)),
        (16, random_text("one", 60)),
        (16, random_text("other", 60)),
        (None, random_text("nameless", 70) + random_text("twice", 50)),
        (None, random_text("nameless too", 70)),
        (
            17,
            random_text("long", 30_000)
            + random_text("twice", 50)
            + random_text("longer", 30_000),
        ),
    ]
    assert_rows_equal(
        remove_repeated_substrings(with_conflicting_columns(table(rows, TEXT_SCHEMA))),
        brute_force(rows, 200),
    )


def test_splitting_skewed_buckets_does_not_change_results(table):
    passage = random_text("hot", 12)
    rows = [
        (n, random_text(n % 70, 9, 3) + passage[: 20 + n % 60] + random_text(-n, 9, 3))
        for n in range(200)
    ]
    assert_rows_equal(
        remove_repeated_substrings(
            table(rows, TEXT_SCHEMA), min_bytes=48, max_bucket_bytes=300
        ),
        brute_force(rows, 48),
    )


def test_empty_input_returns_no_rows(table):
    assert remove_repeated_substrings(table([], TEXT_SCHEMA)).collect() == []


def test_rejects_min_bytes_below_ngram_size(table):
    with pytest.raises(ValueError):
        remove_repeated_substrings(table([], TEXT_SCHEMA), min_bytes=7)


def test_query_returns_hash_of_retained_bytes(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in records(data_dir, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force(rows, 200)
    ]
    assert_rows_equal(queries.repeat_removal(spark, data_dir), expected)
