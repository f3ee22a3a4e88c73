"""Rank documents for a set of queries using an integer variant of BM25.

A score is the inner product of two sparse vectors: a query's term weights, and a document's
*impacts*, which are its saturated, length-normalized term frequencies. The first pass computes
corpus-wide statistics. In the second, each shard indexes its impacts in a ball tree, and each
query prunes the nodes that cannot contain one of its top-k documents. Spark then merges the
per-shard results. Scoring uses integer arithmetic, so ranks do not depend on the sharding.
"""

import functools
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    regexp_extract_all,
    struct,
    translate,
)
from pyspark.sql.types import StructType

from tabulith.llm.arrays import run_offsets
from tabulith.llm.ball_tree import Ball, Vectors
from tabulith.llm.frames import join_lookup, null_to_empty, materialize
from tabulith.llm.shards import search_shards
from tabulith.llm.texts import TokenizedTexts, slice_by_bytes
from tabulith.operators.batches import flatten_lists, unchunk
from tabulith.operators.ordering import top_k_per_group
from tabulith.operators.reshape import literal_table

DEFAULT_TOP_K = 20
SHARD_BYTES = 2**25
BLOCK_BYTES = 2**23

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sentinel for the corpus-wide totals. Real terms are never empty, so it cannot collide with one.
_ANY_TERM = ""
_PORTION_BYTES = 2**21


class _CorpusStats(NamedTuple):
    """The number of documents with at least one term, and the total number of term occurrences."""

    documents: int
    occurrences: int


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_TOP_K,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
    scored: Accumulator | None = None,
) -> DataFrame:
    """Return the top ``k`` documents ``(doc_id, text)`` per query ``(item_id, text)`` as ``(item_id, rank, doc_id, score)``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Given ``N`` documents
    with terms, a term with document frequency ``df`` has weight ``floor(1000 ln((2N + 2) / (2df + 1)))``. A term
    frequency ``tf`` has impact ``10**9 tf // (1000 tf + 12 m)``, where ``m = 75 + 25 n N // L`` for a document
    with ``n`` of the corpus's ``L`` terms. The score is the sum of weight times impact over the query's terms,
    including repeats. Only positive scores are returned; ties are broken by ascending ``doc_id``, nulls last.

    The result is exact regardless of ``shard_bytes`` and ``block_bytes``. ``scored`` counts the
    query-document pairs that the trees could not prune.

    Null and empty texts in either input have no terms, and long texts are not truncated. Rows of
    ``documents`` are not deduplicated. Distinct texts with the same ``item_id``, including null, are
    combined into one query. Other columns are ignored, and the result is empty if either input is.
    """
    texts_df = documents.select("doc_id", null_to_empty("text").alias("text"))
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    query_terms_df = materialize(
        queries.select("item_id", null_to_empty("text").alias("text"))
        .distinct()
        .select(
            "item_id",
            explode(regexp_extract_all(lowercased, lit(_TERM_PATTERN), 0)).alias(
                "term"
            ),
        )
        .groupBy("item_id", "term")
        .agg(count("*").alias("repeats"))
    )
    doc_freqs_df, corpus_stats = _compute_term_stats(
        texts_df, query_terms_df.select("term")
    )

    idf = floor(
        1000 * log(lit(2.0 * corpus_stats.documents + 2) / (2 * col("documents") + 1))
    )
    entries = collect_list(struct("term", (idf * col("repeats")).alias("weight")))
    entries_df = (
        join_lookup(query_terms_df, doc_freqs_df)
        .groupBy("item_id")
        .agg(entries.alias("entries"))
    )
    query_vectors_df = materialize(
        entries_df.selectExpr(
            "item_id", "entries.term AS terms", "entries.weight AS weights"
        )
    )

    schema = (
        StructType([query_terms_df.schema["item_id"], texts_df.schema["doc_id"]])
        .toNullable()
        .add("score", "long")
    )
    search_fn = functools.partial(
        _search_shard, corpus=corpus_stats, k=k, scored=scored
    )
    candidates_df = search_shards(
        texts_df, query_vectors_df, search_fn, schema, shard_bytes, block_bytes
    )
    top_k_df = top_k_per_group(
        candidates_df, ["item_id"], [desc("score"), asc_nulls_last("doc_id")], k, "rank"
    )
    return top_k_df.select("item_id", "rank", "doc_id", "score")


def _compute_term_stats(
    texts_df: DataFrame, terms_df: DataFrame
) -> tuple[DataFrame, _CorpusStats]:
    """Return the document frequency (``documents``) of each given term found in the corpus, and the corpus totals."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (postings.summary() for postings in _Postings.of(batch["text"]))

    lookup_df = materialize(
        terms_df.union(
            literal_table(texts_df.sparkSession, [[_ANY_TERM]], "term string")
        ).distinct()
    )
    partial_df = texts_df.select("text").mapInArrow(
        count_terms, "term string, documents bigint, occurrences bigint"
    )
    counts_df = materialize(
        join_lookup(partial_df, lookup_df)
        .groupBy("term")
        .agg(*[F.sum(c).alias(c) for c in _CorpusStats._fields])
    )
    totals = (
        counts_df.where(col("term") == _ANY_TERM).select(*_CorpusStats._fields).first()
    )
    return counts_df.select("term", "documents"), _CorpusStats(*(totals or (0, 0)))


class _Postings(NamedTuple):
    """Postings for a chunk of texts: text ``rows[i]`` contains ``vocabulary[terms[i]]`` with frequency ``counts[i]``."""

    vocabulary: pa.Array
    lengths: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Iterator["_Postings"]:
        """Yield the postings for each small chunk of the texts."""
        for chunk in slice_by_bytes(texts, _PORTION_BYTES):
            tokens = TokenizedTexts(unchunk(texts[chunk]))
            term_ids, vocabulary = tokens.encode()
            packed_keys = np.sort(tokens.owners() << 32 | term_ids)
            offsets = run_offsets(packed_keys)
            columns = (
                packed_keys[offsets[:-1]] >> 32,
                packed_keys[offsets[:-1]] & 0xFFFFFFFF,
                np.diff(offsets),
            )
            yield cls(
                vocabulary.view(pa.string()),
                tokens.counts,
                *[column.astype(np.int32) for column in columns]
            )

    def summary(self) -> pa.RecordBatch:
        """Return the document and occurrence counts of each term, with the totals under ``_ANY_TERM``."""
        columns = {
            "term": pa.concat_arrays([self.vocabulary, pa.array([_ANY_TERM])]),
            "documents": np.append(
                np.bincount(self.terms), np.count_nonzero(self.lengths)
            ),
            "occurrences": np.append(
                np.bincount(self.terms, self.counts), self.lengths.sum()
            ).astype(np.int64),
        }
        return pa.record_batch(columns)

    def impacts(
        self, query_terms: pa.Array, corpus: _CorpusStats
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the number of matching terms per text, their indices in ``query_terms``, and their impacts."""
        term_ids = (
            pc.index_in(self.vocabulary, value_set=query_terms)
            .fill_null(-1)
            .to_numpy()[self.terms]
        )
        rows = self.rows[term_ids >= 0]
        term_freqs = self.counts[term_ids >= 0].astype(np.int64)
        # Use Python integers, since text length times corpus size may overflow int64.
        norms = (
            75
            + 25 * self.lengths.astype(object) * corpus.documents // corpus.occurrences
        ).astype(np.int64)
        impacts = 10**9 * term_freqs // (1000 * term_freqs + 12 * norms[rows])
        return (
            np.bincount(rows, minlength=len(norms)),
            term_ids[term_ids >= 0],
            impacts.astype(np.int32),
        )


def _search_shard(
    shard: pa.Table,
    blocks: Iterable[pa.Table],
    corpus: _CorpusStats,
    k: int,
    scored: Accumulator | None,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k documents within one shard. Each block's tree indexes only that block's query terms."""
    postings = list(_Postings.of(shard["text"]))
    id_order = pc.sort_indices(shard["doc_id"]).to_numpy()
    sorted_ids = unchunk(shard["doc_id"].take(id_order))
    id_ranks = np.argsort(id_order)
    for block in blocks:
        term_lists = unchunk(block["terms"])
        query_terms = term_lists.flatten().dictionary_encode()
        sizes, term_ids, impacts = map(
            np.concatenate,
            zip(*[chunk.impacts(query_terms.dictionary, corpus) for chunk in postings]),
        )
        if not sizes.any():
            continue
        tree = Ball(Vectors(id_ranks[sizes > 0], sizes[sizes > 0], term_ids, impacts))

        offsets = np.cumsum(term_lists.value_lengths().to_numpy())[:-1]
        results = []
        queries = zip(
            np.split(query_terms.indices.to_numpy(), offsets),
            np.split(flatten_lists(block["weights"]), offsets),
        )
        for query_idx, query in enumerate(queries):
            top_hits, n_scored = tree.search(*query, k)
            results += [(query_idx, *hit) for hit in top_hits]
            if scored is not None:
                scored.add(n_scored)
        query_indices, doc_indices, scores = (
            np.array(results, np.int64).reshape(-1, 3).T.copy()
        )
        item_ids = unchunk(block["item_id"]).take(query_indices)
        yield pa.record_batch(
            {
                "item_id": item_ids,
                "doc_id": sorted_ids.take(doc_indices),
                "score": scores,
            }
        )
