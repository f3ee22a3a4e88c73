"""Tests for data mixing: per-source targets, block scheduling and text extraction."""

import math
from collections import Counter, defaultdict

import pytest

from tabulith.llm import mixing, queries
from tests.comparing import assert_rows_equal
from tests.llm.corpus import random_text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"
WEIGHT_SCHEMA = "source string, weight double"
BLOCK_SIZE = 20
ROWS = [
    *[(i, "hot", random_text(i, 10 + i % 30)) for i in range(200)],
    *[(i, "even", random_text(i, 25)) for i in range(200, 260)],
    (300, "tiny", " two\twords\x0b and more\n"),
    (300, "tiny", " two\twords\x0b and more\n"),
    (301, None, random_text("long", 5000)),
    (None, None, "no id"),
    (302, "blank", None),
    (303, "blank", " "),
    (304, "unweighted", random_text(304, 50)),
]


def compute_redistributed_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes.keys() - capped.keys()
        )
        targets = {
            source: capped.get(source, remaining * weights[source] / uncapped_weight)
            for source in sizes
        }
        if not (
            newly_capped := {
                source: 3.0 * size
                for source, size in sizes.items()
                if targets[source] > 3 * size
            }
        ):
            return targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(table):
    documents = with_conflicting_columns(table(ROWS, DOCUMENT_SCHEMA))
    sizes = mixing.compute_document_sizes(documents)
    weights = table(
        [("hot", 1), ("even", 3), ("even", 2), ("tiny", 4), (None, 2), ("blank", 9)],
        WEIGHT_SCHEMA,
    )
    targets = mixing.compute_source_targets(sizes, weights)
    chunks = mixing.extract_mixed_texts(
        documents, mixing.schedule_mix(sizes, targets, BLOCK_SIZE)
    )
    return {row.source: row for row in targets.collect()}, chunks.orderBy(
        "slot", "offset"
    ).collect()


def test_redistributes_excess_from_capped_sources(mix):
    targets, _ = mix
    sizes = {
        "hot": 4800,
        "even": 1500,
        "tiny": 4,
        None: 5002,
        "blank": 0,
        "unweighted": 50,
    }
    expected = compute_redistributed_targets(
        sizes, {"hot": 1, "even": 5, "tiny": 4, None: 2, "blank": 9, "unweighted": 0}
    )
    assert expected["even"] == 4500
    assert_rows_equal(
        targets.values(),
        [(source, sizes[source], expected[source]) for source in sizes],
    )


def test_each_slot_holds_one_block_of_one_source_and_targets_are_met(mix):
    targets, chunks = mix
    slot_words, source_words = Counter(), Counter()
    for chunk in chunks:
        assert (
            chunk.offset == slot_words[chunk.slot, chunk.source]
            and len(chunk.text.encode().split()) == chunk.n_words
        )
        slot_words[chunk.slot, chunk.source] += chunk.n_words
        source_words[chunk.source] += chunk.n_words
    assert len(slot_words) == len({slot for slot, _ in slot_words})
    assert sum(n_words != BLOCK_SIZE for n_words in slot_words.values()) <= len(
        source_words
    )
    assert all(
        source_words[source] == pytest.approx(row.target, abs=0.5)
        for source, row in targets.items()
    )


def test_every_prefix_approximates_source_proportions(mix):
    slot_sources = list({chunk.slot: chunk.source for chunk in mix[1]}.values())
    totals = Counter(slot_sources)
    prefix_counts = Counter()
    for length, source in enumerate(slot_sources, start=1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[name] - length * total / len(slot_sources)) < 4
            for name, total in totals.items()
        )


def test_slots_follow_bit_reversal_order(mix):
    targets, chunks = mix
    sources = sorted(targets, key=lambda source: source or "")
    block_sources = [
        source
        for source in sources
        for _ in range(math.ceil(round(targets[source].target) / BLOCK_SIZE))
    ]
    n_bits = (len(block_sources) - 1).bit_length()
    block_indices = [int(f"{slot:0{n_bits}b}"[::-1], 2) for slot in range(2**n_bits)]
    expected = {
        slot: block_sources[index]
        for slot, index in enumerate(block_indices)
        if index < len(block_sources)
    }
    assert {chunk.slot: chunk.source for chunk in chunks} == expected


def test_empty_input_returns_empty_mix(spark, table, tmp_path):
    table([], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.source_mix(spark, str(tmp_path)).collect() == []


def test_chunks_reassemble_into_texts_and_each_epoch_is_reshuffled(mix):
    reassembled = defaultdict(str)
    for chunk in mix[1]:
        reassembled[chunk.source, chunk.epoch, chunk.doc_id] += chunk.text
    texts = {doc_id: text for doc_id, _, text in ROWS}
    assert all(
        texts[doc_id].startswith(text) and epoch < 3
        for (_, epoch, doc_id), text in reassembled.items()
    )
    assert (
        sum(texts[doc_id] != text for (_, _, doc_id), text in reassembled.items()) <= 2
    )
    epoch_orders = [
        tuple(key[2] for key in reassembled if key[:2] == ("even", epoch))
        for epoch in range(3)
    ]
    assert len(set(epoch_orders)) == 3 and all(
        sorted(order) == list(range(200, 260)) for order in epoch_orders
    )


def test_source_mix_cycles_weights_and_ignores_row_order(spark, table, tmp_path):
    results = []
    for i, rows in enumerate((ROWS, ROWS[::-1])):
        table(rows, DOCUMENT_SCHEMA).repartition(i + 1).write.parquet(
            f"{tmp_path}/{i}/documents.parquet"
        )
        results.append(queries.source_mix(spark, f"{tmp_path}/{i}").collect())
    assert_rows_equal(*results)
    sizes = {row.source: row.source_size for row in results[0]}
    expected = compute_redistributed_targets(
        sizes, {"blank": 5, "even": 2, "hot": 1, "tiny": 5, "unweighted": 2, None: 1}
    )
    assert len(results[0]) == len(set(ROWS))
    for source, target in expected.items():
        source_rows = [row for row in results[0] if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 3 * row.size
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.5)
