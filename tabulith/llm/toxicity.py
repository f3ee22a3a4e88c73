"""Multi-label document scoring with a classifier chain, for related categories such as types of toxicity.

A text's terms are its words and their stems, which let the model generalize across word forms.
Spark counts the terms in the training sample and selects all discriminative ones. The chain is
fitted on those features and then scores the whole corpus in a single pass without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from tabulith.functions.draws import random_bucket, random_uniform
from tabulith.llm.arrays import build_list_array, run_offsets, build_struct_array
from tabulith.llm.chains import CooMatrix, fit_chain, predict_chain
from tabulith.llm.frames import null_to_empty, materialize
from tabulith.llm.texts import TokenizedTexts, slice_by_bytes
from tabulith.operators.batches import from_matrix, to_matrix, unchunk

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.5

_STEM_BYTES = (5, 7)
_SCAN_BYTES = 2**18
_COUNT_BYTES = 2**22


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted chain: ``categories`` in chain order, sorted hashes of the selected ``terms``, and per-link weights."""

    categories: tuple[str, ...]
    terms: np.ndarray
    links: list[np.ndarray]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_training_rows: int = MAX_TRAINING_ROWS,
    folds: int = 3,
    penalty: float = 0.01,
) -> ToxicityModel:
    """Fit a classifier chain on ``categories``, the 0/1 columns of ``labels``, joined to documents on ``doc_id``.

    Trains on the ``max_training_rows`` labeled IDs with the smallest hashes. Every term that is over- or
    underrepresented in a category by three standard deviations is selected, so no tie-breaking is needed.

    Texts are deduplicated so that a frequently repeated text cannot dominate training or leak across folds.
    For duplicate IDs the lexicographically smallest text is used, and conflicting labels for an ID or text
    resolve to 1. A null label is missing for that category only, a null text is treated as empty, and a
    null ID never matches. A category with no positive examples, as with empty input, always gets
    probability 0; one with only positive examples gets 1.
    """
    label_columns = [f"label{i}" for i in range(len(categories))]
    label_aggs = [F.max(name).alias(name) for name in label_columns]
    numeric_labels = labels.select(
        "doc_id", *[col(name).cast("double") for name in categories]
    ).toDF("doc_id", *label_columns)
    # Downsample first so that the single task applying the limit receives few rows.
    sample_key = random_uniform(["doc_id"], seed=0)
    n_ids = numeric_labels.agg(approx_count_distinct("doc_id")).first()[0]
    downsampled = (
        numeric_labels.where(sample_key * n_ids < 2 * max_training_rows + 100)
        .groupBy("doc_id")
        .agg(*label_aggs)
    )
    sampled_labels = downsampled.orderBy(sample_key, "doc_id").limit(max_training_rows)
    labeled_texts = documents.select(
        "doc_id", null_to_empty("text").alias("text")
    ).join(broadcast(sampled_labels), "doc_id")
    deduplicated = labeled_texts.groupBy("doc_id").agg(
        F.min("text").alias("text"), *label_aggs
    )
    sample = materialize(
        deduplicated.groupBy("text").agg(array(*label_aggs).alias("labels"))
    )

    terms, scales = _select_discriminative_terms(sample, len(categories))
    featurized = sample.select(
        xxhash64("text").alias("order"),
        random_bucket(["text"], folds).alias("fold"),
        "labels",
        _sparse_feature_column(col("text"), terms).alias("features"),
    )
    table = featurized.toArrow().sort_by("order")
    feature_lists = unchunk(table["features"])
    coo_arrays = [
        feature_lists.flatten().field(name).to_numpy() for name in ("term", "value")
    ]
    features = CooMatrix(
        feature_lists.value_parent_indices().to_numpy(),
        *coo_arrays,
        shape=(len(table), len(terms)),
    )
    targets = (
        unchunk(table["labels"])
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, len(categories))
    )
    return ToxicityModel(
        tuple(categories),
        terms,
        fit_chain(features, targets, scales, table["fold"].to_numpy(), penalty),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the ``text`` column and add a ``toxicity`` struct with one probability per category.

    Each row is scored independently on its full text, with null treated as empty. All rows and other
    columns pass through, an existing ``toxicity`` is overwritten, and empty input produces empty output.
    """

    @arrow_udf("array<double>")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts, _SCAN_BYTES):
                yield from_matrix(
                    predict_chain(
                        _extract_features(texts[chunk], model.terms), model.links
                    )
                )

    # Mark the UDF as nondeterministic so that a filter on the scores does not make Spark evaluate it twice.
    scored = documents.withColumn(
        "toxicity", score_texts.asNondeterministic()(null_to_empty("text"))
    )
    score_fields = [
        col("toxicity")[i].alias(name) for i, name in enumerate(model.categories)
    ]
    return scored.withColumn("toxicity", struct(*score_fields))


def _terms(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every term occurrence."""
    text_indices, sizes = tokens.owners(), tokens.ends - tokens.starts
    stems = [
        (text_indices[sizes > size], tokens.stem_hashes(size)[sizes > size])
        for size in _STEM_BYTES
    ]
    text_indices, hashes = map(
        np.concatenate, zip((text_indices, tokens.hashes()), *stems)
    )
    return text_indices, hashes.view(np.int64)


def _extract_features(texts: pa.Array, terms: np.ndarray) -> CooMatrix:
    """Build a sparse matrix of ``sqrt(term count / token count)``, which normalizes for text length."""
    tokens = TokenizedTexts(texts)
    text_indices, hashes = _terms(tokens)
    # Most terms are out of vocabulary, and a lookup table of low bits rejects them faster than binary search.
    is_candidate = np.isin(hashes & 0xFFFFF, terms & 0xFFFFF, kind="table")
    text_indices = text_indices[is_candidate]
    hashes = hashes[is_candidate]
    columns = np.searchsorted(terms, hashes)
    in_vocabulary = terms.take(columns, mode="clip") == hashes
    flat_indices, counts = np.unique(
        (text_indices * len(terms) + columns)[in_vocabulary], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, len(terms))
    return CooMatrix(
        rows, columns, np.sqrt(counts / tokens.counts[rows]), (len(texts), len(terms))
    )


def _sparse_feature_column(text: Column, terms: np.ndarray) -> Column:
    @arrow_udf("array<struct<term: bigint, value: double>>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts, _SCAN_BYTES):
                features = _extract_features(texts[chunk], terms)
                yield build_list_array(
                    features.rows,
                    build_struct_array(term=features.columns, value=features.values),
                    features.shape[0],
                )

    return featurize(text)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per class, with the negative classes before the positive ones."""
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _COUNT_BYTES):
            text_indices, hashes = _terms(TokenizedTexts(batch["text"][chunk]))
            encoded = pa.array(hashes).dictionary_encode()
            labels = to_matrix(batch["labels"][chunk])
            flat_indices = np.sort(
                encoded.indices.to_numpy().astype(np.int64) * len(labels) + text_indices
            )
            term_ids, rows = np.divmod(
                flat_indices[run_offsets(flat_indices)[:-1]], len(labels)
            )
            class_masks = np.concatenate([labels.T == 0, labels.T == 1])
            counts = [
                np.bincount(term_ids[mask[rows]], minlength=len(encoded.dictionary))
                for mask in class_masks
            ]
            yield pa.record_batch(
                {"term": encoded.dictionary}
                | {f"n{i}": count for i, count in enumerate(counts)}
            )


def _select_discriminative_terms(
    sample: DataFrame, n_categories: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms significantly associated with any category, and their absolute log-count ratios per category.

    The ratio is used as the prior scale of the term's weight (Wang and Manning, 2012).
    """
    count_columns = [f"n{i}" for i in range(2 * n_categories)]
    partial_counts = sample.mapInArrow(
        _count_terms, ", ".join(f"{name} bigint" for name in ["term", *count_columns])
    )
    sum_aggs = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns]
    counts = materialize(partial_counts.groupBy("term").agg(*sum_aggs))
    totals = np.array(counts.agg(*sum_aggs).first()) + 1.0

    selected = {}
    for negative, positive in zip(
        range(n_categories), range(n_categories, 2 * n_categories)
    ):
        base_rate = totals[positive] / (totals[positive] + totals[negative])
        doc_freq = col(count_columns[positive]) + col(count_columns[negative]) + 1
        z_score = (
            F.abs(col(count_columns[positive]) - doc_freq * base_rate) - 1
        ) / sqrt(doc_freq * base_rate * (1 - base_rate))
        selected |= {
            term: class_counts
            for term, *class_counts in counts.where(z_score > 3).collect()
        }
    terms = sorted(selected)
    negative, positive = np.split(
        np.array([selected[term] for term in terms]).reshape(-1, len(count_columns)).T,
        2,
    )
    prior_odds = (totals[n_categories:] / totals[:n_categories])[:, None]
    return np.array(terms, np.int64), np.abs(
        np.log((positive + prior_odds) / (negative + 1) / prior_odds)
    )
