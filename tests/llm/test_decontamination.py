"""Tests for benchmark decontamination against a brute-force search for every n-gram at every position."""

import hashlib
import re
from collections import defaultdict

import pytest

from tabulith.llm import decontamination, queries, shards
from tabulith.llm.decontamination import remove_contamination, find_contamination
from tests.comparing import assert_rows_equal, records
from tests.llm.corpus import TEXT_SCHEMA, random_text, with_conflicting_columns

ITEM_SCHEMA = "item_id bigint, text string"
# The benchmark questions are synthetic.
QUESTION = "Which river flows through the old town and past the mill into the sea?"
BENCHMARK = [
    (2, QUESTION),
    (10, f"Say: {QUESTION}"),
    (3, "Été à Paris"),
    (3, "Été à Paris"),
    (3, random_text("second text", 15)),
    (4, None),
    (5, "?!"),
    (None, "an item without id"),
    (6, "la la la"),
]
DOCUMENTS = [
    (1, f"Start. {QUESTION.upper()} End"),
    (2, "which river flows through the old town and past"),
    (3, "the mill into the sea"),
    (4, "été à paris; Été à PARIS, Été à Paris!"),
    (5, None),
    (6, ""),
    (7, "la " * 5000),
    (7, "la " * 5000),
    (None, "here is an item, without id"),
    (8, f"{random_text('long', 60_000)} {random_text('second text', 15)}"),
]


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(documents, benchmark):
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        tokens = words(text)
        for start in range(max(len(tokens) - 9, min(len(tokens), 1))):
            items_by_ngram[tuple(tokens[start : start + 10])].add(item_id)
    lengths = {len(ngram) for ngram in items_by_ngram}
    for doc_id, text in documents:
        tokens, hit_positions, items = words(text), set(), set()
        for start in range(len(tokens)):
            for ngram in {
                tuple(tokens[start : start + length]) for length in lengths
            } & items_by_ngram.keys():
                hit_positions.update(range(start, start + len(ngram)))
                items |= items_by_ngram[ngram]
        n_spans = sum(position - 1 not in hit_positions for position in hit_positions)
        yield doc_id, len(tokens), len(hit_positions), n_spans, sorted(
            str(item) for item in items - {None}
        )


@pytest.mark.parametrize("broadcast_bytes", [2**25, 0], ids=["broadcast", "shuffled"])
@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 4000, "block_bytes": 120}], ids=["whole", "in blocks"]
)
def test_edge_cases_match_brute_force(table, sizes, broadcast_bytes, monkeypatch):
    monkeypatch.setattr(shards, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(decontamination, "_INDEX_BYTES", 40 if sizes else 2**20)
    result = find_contamination(
        with_conflicting_columns(table(DOCUMENTS, TEXT_SCHEMA)),
        table(BENCHMARK, ITEM_SCHEMA),
        **sizes,
    )
    summary = result.select("doc_id", "contamination.*").selectExpr(
        "doc_id", "n_words", "n_hit", "size(spans)", "items"
    )
    assert_rows_equal(summary, brute_force(DOCUMENTS, BENCHMARK))


def test_each_word_is_indexed_once_regardless_of_benchmark_block_count(
    spark, table, monkeypatch
):
    n_indexed = spark.sparkContext.accumulator(0)
    build_index = decontamination.FMIndex
    monkeypatch.setattr(
        decontamination,
        "FMIndex",
        lambda symbols: n_indexed.add(len(symbols)) or build_index(symbols),
    )
    result = find_contamination(
        table(DOCUMENTS, TEXT_SCHEMA), table(BENCHMARK, ITEM_SCHEMA), block_bytes=1
    ).collect()
    assert n_indexed.value == sum(row.contamination.n_words + 1 for row in result)


def test_removes_contaminated_spans_and_preserves_clean_texts(table):
    result = find_contamination(
        table(DOCUMENTS[:6], TEXT_SCHEMA), table(BENCHMARK, ITEM_SCHEMA)
    )
    expected = [
        (1, "Start. ? End"),
        *DOCUMENTS[1:3],
        (4, "été à paris; !"),
        *DOCUMENTS[4:6],
    ]
    assert_rows_equal(remove_contamination(result), expected)


def test_handles_empty_inputs(table):
    assert (
        find_contamination(
            table([], TEXT_SCHEMA), table(BENCHMARK, ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert_rows_equal(
        remove_contamination(
            find_contamination(table(DOCUMENTS, TEXT_SCHEMA), table([], ITEM_SCHEMA))
        ),
        DOCUMENTS,
    )


def test_benchmark_overlap_matches_brute_force_with_hashed_item_ids(spark, larger_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in records(larger_dir, "documents")
    ]
    benchmark = [
        (row["item_id"], row["text"]) for row in records(larger_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(items),
            hashlib.sha256(",".join(items).encode()).hexdigest(),
            n_hit > 0,
            n_spans,
        )
        for doc_id, n_words, n_hit, n_spans, items in brute_force(documents, benchmark)
    ]
    assert any(row[5] for row in expected)
    assert_rows_equal(queries.benchmark_overlap(spark, larger_dir), expected)
