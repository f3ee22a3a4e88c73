"""Detect and remove corpus passages that also appear in a benchmark.

The corpus is split into shards, and each shard is tokenized and FM-indexed once. Benchmark phrases
are matched block by block using backward search, located through the sampled suffix array and
merged into spans. The corpus is therefore read only once, regardless of the benchmark size.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import DataType, StructType

from tabulith.llm.arrays import (
    distinct,
    build_list_array,
    merge_spans,
    slice_by_size,
    concat_ranges,
    build_struct_array,
)
from tabulith.llm.fm_index import PADDING, FMIndex
from tabulith.llm.frames import null_to_empty
from tabulith.llm.shards import search_shards
from tabulith.llm.texts import TokenizedTexts, slice_by_bytes
from tabulith.operators.batches import unchunk

WINDOW_WORDS = 10
SHARD_BYTES = 2**25
BLOCK_BYTES = 2**21

_SPANS_SCHEMA = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_CONTAMINATION_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, spans: {_SPANS_SCHEMA}, items: array<string>, rest: string>"
_END_OF_TEXT_ID = 1
_FIRST_WORD_ID = 2
_UNKNOWN_WORD_ID = 0
_PAIR_BATCH_SIZE = 2**20
# Suffix sorting needs far more memory than the finished index, so each shard is indexed in chunks.
_INDEX_BYTES = 2**20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``contamination`` struct by matching each document's ``text`` against benchmark ``(item_id, text)`` rows.

    A phrase is an n-gram of ``window`` words from an item, or the entire item if it is shorter. ASCII case
    and punctuation are ignored. The struct contains ``n_words``; ``n_hit``, the number of words covered
    by any match; the merged, half-open ``spans``, as word and UTF-8 byte offsets; the IDs of the matched
    ``items``, as sorted strings; and ``rest``, the text with the spans removed, or null if nothing matched.

    A task holds about ``shard_bytes`` of the corpus and ``block_bytes`` of the benchmark at a time.
    Neither size affects the result.

    Null texts in either input are treated as empty. Each row is searched independently and in full. Item
    IDs are deduplicated; items with a null ID still match but are not listed. An empty benchmark matches
    nothing, and an empty corpus produces no rows. Other columns pass through, but an existing
    ``contamination`` column is replaced.
    """

    def search_shard(
        shard: pa.Table, blocks: Iterable[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        indexes = [
            _IndexedShard(shard[chunk])
            for chunk in slice_by_bytes(shard["text"], _INDEX_BYTES)
        ]
        for block in blocks:
            phrases = _Phrases.of(block, window)
            for index in indexes:
                index.search(phrases)
        return (
            batch for index in indexes for batch in index.with_findings().to_batches()
        )

    corpus_df = documents.drop("contamination")
    items_df = benchmark.select(
        col("item_id").cast("string"), null_to_empty("text").alias("text")
    ).distinct()
    schema = (
        StructType(list(corpus_df.schema))
        .toNullable()
        .add("contamination", DataType.fromDDL(_CONTAMINATION_SCHEMA))
    )
    return search_shards(
        corpus_df, items_df, search_shard, schema, shard_bytes, block_bytes
    )


def remove_contamination(annotated_df: DataFrame) -> DataFrame:
    """Remove the contaminated spans from each ``text`` in the output of ``find_contamination``."""
    return annotated_df.withColumn("text", coalesce("contamination.rest", "text")).drop(
        "contamination"
    )


@dataclass(frozen=True)
class _Phrases:
    """Distinct phrases as rows of word IDs; phrase ``p`` occurs in items ``holders[bounds[p]:bounds[p + 1]]``."""

    vocabulary: pa.Array
    words: np.ndarray
    holders: np.ndarray
    bounds: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        tokens = TokenizedTexts(unchunk(items["text"]))
        word_ids, vocabulary = tokens.encode()
        lengths = np.minimum(tokens.counts, window)
        ngram_counts = np.where(lengths > 0, tokens.counts - lengths + 1, 0)
        item_indices = np.repeat(np.arange(len(items)), ngram_counts)
        positions = concat_ranges(tokens.bounds[:-1] + lengths, ngram_counts)[
            :, None
        ] + np.arange(-window, 0)
        ngrams = np.where(
            positions >= tokens.bounds[item_indices, None],
            word_ids.take(positions, mode="clip"),
            PADDING,
        )
        ngrams, phrase_ids = np.unique(ngrams, axis=0, return_inverse=True)
        order = np.argsort(phrase_ids)
        bounds = np.searchsorted(phrase_ids[order], np.arange(len(ngrams) + 1))
        return cls(
            vocabulary, ngrams, item_indices[order], bounds, unchunk(items["item_id"])
        )

    def spelt_with(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs of the phrases with no out-of-vocabulary words, and those phrases encoded as index symbols."""
        word_ids = pc.add(
            pc.index_in(self.vocabulary, value_set=vocabulary), _FIRST_WORD_ID
        ).fill_null(_UNKNOWN_WORD_ID)
        symbols = np.append(word_ids.to_numpy(), PADDING).astype(np.int32)
        candidate_ids = np.arange(len(self.words))
        for column in self.words.T:
            candidate_ids = candidate_ids[
                symbols[column[candidate_ids]] != _UNKNOWN_WORD_ID
            ]
        return candidate_ids, symbols[self.words[candidate_ids]]

    def items_of(self, phrase_ids: np.ndarray) -> set[str]:
        """Return the non-null IDs of the items that contain any of the given phrases."""
        starts = self.bounds[phrase_ids]
        counts = self.bounds[phrase_ids + 1] - self.bounds[phrase_ids]
        item_ids = set()
        for batch in slice_by_size(counts, _PAIR_BATCH_SIZE):
            item_ids.update(
                self.item_ids.take(
                    distinct(self.holders[concat_ranges(starts[batch], counts[batch])])
                ).to_pylist()
            )
        return item_ids - {None}


class _IndexedShard:
    """A chunk of rows, the FM-index of their texts, and the matches accumulated so far."""

    def __init__(self, rows: pa.Table) -> None:
        tokens = TokenizedTexts(unchunk(rows["text"]))
        word_ids, self._vocabulary = tokens.encode()
        self._index = FMIndex(
            np.insert(word_ids + _FIRST_WORD_ID, tokens.bounds[1:], _END_OF_TEXT_ID)
        )
        self._rows = rows
        self._counts = tokens.counts
        self._origins = tokens.bounds[:-1] + np.arange(len(rows))
        self._starts = self._ends = np.zeros(0, np.int64)
        self._items = defaultdict(set)

    def search(self, phrases: _Phrases) -> None:
        """Find all occurrences of the phrases and merge them into the accumulated matches."""
        candidate_ids, encoded_phrases = phrases.spelt_with(self._vocabulary)
        matches, starts = self._index.find(encoded_phrases)
        ends = starts + (encoded_phrases != PADDING).sum(axis=1)[matches]
        self._starts, self._ends = merge_spans(
            np.append(self._starts, starts), np.append(self._ends, ends)
        )
        order = np.argsort(starts)
        for row, row_matches in enumerate(
            np.split(matches[order], np.searchsorted(starts[order], self._origins[1:]))
        ):
            if len(row_matches):
                self._items[row] |= phrases.items_of(
                    candidate_ids[distinct(row_matches)]
                )

    def with_findings(self) -> pa.Table:
        """Return the rows with a ``contamination`` column. Only texts with matches are re-tokenized."""
        n_rows = len(self._rows)
        span_rows = np.searchsorted(self._origins, self._starts, side="right") - 1
        first_words = self._starts - self._origins[span_rows]
        end_words = self._ends - self._origins[span_rows]
        matched_rows, text_indices = np.unique(span_rows, return_inverse=True)
        tokens = TokenizedTexts(unchunk(self._rows["text"].take(matched_rows)))
        word_offsets = tokens.bounds[text_indices]
        byte_offsets = tokens.texts.starts[text_indices]
        starts = tokens.starts[word_offsets + first_words]
        ends = tokens.ends[word_offsets + end_words - 1]
        spans = build_struct_array(
            first_word=first_words,
            end_word=end_words,
            start=starts - byte_offsets,
            end=ends - byte_offsets,
        )

        n_hit = np.bincount(
            span_rows, end_words - first_words, minlength=n_rows
        ).astype(np.int64)
        cleaned_texts = tokens.texts.without(starts, ends).take(
            pa.array(np.cumsum(n_hit > 0) - 1, mask=n_hit == 0)
        )
        contamination = build_struct_array(
            n_words=self._counts,
            n_hit=n_hit,
            spans=build_list_array(span_rows, spans, n_rows),
            items=pa.array(
                [sorted(self._items[row]) for row in range(n_rows)],
                pa.list_(pa.string()),
            ),
            rest=cleaned_texts.view(pa.string()),
        )
        return self._rows.append_column("contamination", contamination)
