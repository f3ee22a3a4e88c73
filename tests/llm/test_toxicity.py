"""Tests for the toxicity classifier chain, evaluated on held-out data. Insults and threats are made-up words."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tabulith.llm import chains, queries
from tabulith.llm.texts import TokenizedTexts
from tabulith.llm.toxicity import THRESHOLD, fit_toxicity_model, score_toxicity
from tabulith.sources.tables import read_tables
from tests.comparing import assert_rows_equal, records
from tests.llm.corpus import TEXT_SCHEMA, random_text, with_conflicting_columns

LABEL_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def sparse(matrix: np.ndarray) -> chains.CooMatrix:
    return chains.CooMatrix(*matrix.nonzero(), matrix[matrix.nonzero()], matrix.shape)


def test_classifier_without_features_learns_from_upstream_predictions():
    first_label = np.arange(200) % 2.0
    features = sparse(first_label[:, None])
    labels = np.column_stack([first_label, 1 - first_label])
    classifiers = chains.fit_chain(
        features, labels, np.array([[1.0], [0.0]]), np.arange(200) % 3, penalty=0.1
    )
    assert ((chains.predict_chain(features, classifiers) > 0.5) == labels).all()


def test_classifier_does_not_rely_on_overfitted_upstream_predictions():
    noise = np.random.default_rng(0).integers(0, 2, 300).astype(float)
    features = sparse(np.eye(300))
    scales = np.stack([np.full(300, 30.0), np.zeros(300)])
    classifiers = chains.fit_chain(
        features, np.column_stack([noise, noise]), scales, np.arange(300) % 3, penalty=1
    )
    overfitted_scores, downstream_scores = chains.predict_chain(features, classifiers).T
    assert ((overfitted_scores > 0.5) == noise).all() and np.abs(
        downstream_scores - 0.5
    ).max() < 0.25


def test_learns_three_categories_despite_null_and_duplicate_rows(table):
    rng = random.Random(0)
    documents = []
    ground_truth = {}
    for doc_id in range(900):
        insult = rng.random() < 0.2
        threat = rng.random() < 0.15
        toxic_words = ["snarfle", "Snarfled!"] * insult + [
            "grombix",
            "grombix",
        ] * threat
        documents.append(
            (doc_id, " ".join([random_text(doc_id, 40, vocabulary=200), *toxic_words]))
        )
        ground_truth[doc_id] = (insult, threat, insult or threat)
    documents += [
        documents[0],
        (900, None),
        (901, ""),
        (None, "w1"),
        (902, random_text("long", 100_000, vocabulary=200)),
    ]
    labels = [(doc_id, *map(int, ground_truth[doc_id])) for doc_id in range(600)]
    labels += [
        labels[0],
        (1, None, None, None),
        (None, 1, 1, 1),
        (900, 0, None, 0),
        (5000, 1, 1, 1),
    ]

    documents_df = with_conflicting_columns(table(documents, TEXT_SCHEMA))
    model = fit_toxicity_model(
        documents_df,
        table(labels, LABEL_SCHEMA),
        ["insult", "threat", "toxic"],
        max_training_rows=500,
    )
    scored = score_toxicity(
        documents_df.withColumn("toxicity", lit("old")), model
    ).collect()
    assert len(scored) == len(documents)
    for row in scored:
        assert tuple(score >= THRESHOLD for score in row.toxicity) == ground_truth.get(
            row.doc_id, (False,) * 3
        )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0, 0, 0)]], ids=["no labels", "no positives"]
)
def test_scores_are_zero_without_positive_examples(table, labels):
    documents = table([(1, "snarfle"), (2, None)], TEXT_SCHEMA)
    model = fit_toxicity_model(
        documents, table(labels, LABEL_SCHEMA), ["insult", "toxic"]
    )
    assert [
        tuple(row.toxicity) for row in score_toxicity(documents, model).collect()
    ] == [(0, 0)] * 2


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, sample_root
):
    documents, labels = read_tables(
        spark, str(sample_root / "sf0.1"), "documents", "labels"
    )
    held_out = col("doc_id") % 4 == 0
    model = queries.fit_toxicity_model_from_labels(documents, labels.where(~held_out))
    scored_df = score_toxicity(documents.join(labels.where(held_out), "doc_id"), model)
    y_true, y_pred = np.array(
        scored_df.select(
            col("toxic") == 1, col("toxicity.toxic") >= THRESHOLD
        ).collect()
    ).T
    assert y_pred[y_true].mean() > 0.93 and y_pred[~y_true].mean() < 0.005


def test_model_uses_all_equally_predictive_terms(table):
    documents = [
        (doc_id, " ".join(f"x{i}" for i in range(doc_id % 100, 3000, 100)))
        for doc_id in range(1000)
    ]
    documents = [
        (doc_id, f"{text} {random_text(doc_id, 5, vocabulary=50)}")
        for doc_id, text in documents
    ]
    documents += [
        (doc_id, random_text(doc_id, 60, vocabulary=50)) for doc_id in range(1000, 3000)
    ]
    labels = table(
        [(doc_id, None, None, int(doc_id < 1000)) for doc_id, _ in documents],
        LABEL_SCHEMA,
    )
    model = fit_toxicity_model(table(documents, TEXT_SCHEMA), labels, ["toxic"])
    assert (model.links[0][:-1] > 0).sum() >= 3000


def test_empty_corpus_fits_model_and_returns_no_scores(table):
    model = fit_toxicity_model(
        table([], TEXT_SCHEMA), table([(1, 1, 1, 1)], LABEL_SCHEMA), ["insult", "toxic"]
    )
    assert score_toxicity(table([], TEXT_SCHEMA), model).collect() == []


def test_query_scores_match_reference_classifier_chain(spark, larger_dir):
    model = queries.fit_toxicity_model_from_labels(
        *read_tables(spark, larger_dir, "documents", "labels")
    )
    expected = []
    for row in records(larger_dir, "documents"):
        words = TokenizedTexts(pa.array([row["text"]]))
        stems = [
            words.stem_hashes(size)[words.ends - words.starts > size] for size in (5, 7)
        ]
        counts = Counter(
            np.concatenate([words.hashes(), *stems]).view(np.int64).tolist()
        )
        inputs = [
            math.sqrt(counts[term] / max(len(words.starts), 1))
            for term in model.terms.tolist()
        ] + [1]
        for weights in model.links:
            inputs.append((1 + math.tanh(weights @ inputs / 2)) / 2)
        expected.append(
            (row["doc_id"], inputs[-1] >= THRESHOLD, inputs[-1], inputs[-2])
        )
    assert any(toxic for _, toxic, *_ in expected)
    assert_rows_equal(
        queries.toxicity_scores(spark, larger_dir), expected, tolerance=1e-6
    )
