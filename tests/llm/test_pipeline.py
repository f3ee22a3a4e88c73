"""Tests for the pipeline stages on a corpus with known edge cases. The insult, question and address are synthetic."""

import pytest

import corpus_pipeline
from tabulith.llm.frames import materialize
from tests.comparing import assert_rows_equal
from tests.llm.corpus import random_text, with_conflicting_columns

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
QUESTION = random_text("question", 14)
TEXTS = [
    *[
        (n, random_text(n, 60, vocabulary=300) + " snarfle snarfle" * (n % 5 == 0))
        for n in range(300)
    ],
    (400, random_text("original", 200)),
    (401, random_text("original", 200)),
    (402, random_text("original", 200) + " and more"),
    (403, f"{random_text(403, 50)} {QUESTION}"),
    (404, f"{random_text(404, 50)} Mr Berg, jo@mail.example.com"),
    (405, None),
    (406, ""),
    (407, random_text("long", 30_000)),
    (408, random_text("twice", 30)),
    (408, random_text("twice", 30)),
    (None, random_text("nameless", 30)),
]


def write_tables(table, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        table(tables.get(name, []), schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, table, tmp_path_factory):
    documents = [
        (doc_id, text, None, ["a", "b", None][i % 3], len(text or ""))
        for i, (doc_id, text) in enumerate(TEXTS)
    ]
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(200)]
    data_dir = write_tables(
        table,
        tmp_path_factory.mktemp("corpus"),
        documents=documents,
        labels=labels,
        benchmark=[(1, QUESTION)],
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        docs = materialize(apply_stage(spark, with_conflicting_columns(docs), data_dir))
        results[name] = docs
    return results


def test_all_stages_except_last_preserve_documents_schema(table, outputs):
    assert all(
        docs.dtypes == table([], SCHEMAS["documents"]).dtypes
        for docs in list(outputs.values())[:-1]
    )


def test_each_filter_drops_only_expected_rows(outputs):
    remaining_ids = [doc_id for doc_id, _ in TEXTS]
    dropped_ids_by_stage = {
        "toxicity": range(0, 300, 5),
        "near_duplicates": [401, 402, 406, 408],
        "decontamination": [403],
        "pii": [],
    }
    for name, ids in dropped_ids_by_stage.items():
        for doc_id in ids:
            remaining_ids.remove(doc_id)
        assert sorted(
            (row.doc_id for row in outputs[name].collect()), key=str
        ) == sorted(remaining_ids, key=str)


def test_pii_stage_only_changes_text_containing_pii(outputs):
    [changed] = [
        row for row in outputs["pii"].collect() if (row.doc_id, row.text) not in TEXTS
    ]
    assert changed.doc_id == 404 and changed.n_chars == len(changed.text)
    assert "Berg" not in changed.text and "example" not in changed.text


def test_mixing_preserves_total_word_count(outputs):
    text_by_id = {row.doc_id: row.text or "" for row in outputs["pii"].collect()}
    chunks = outputs["mixing"].collect()
    assert all(chunk.text in text_by_id[chunk.doc_id] for chunk in chunks)
    assert sum(chunk.n_words for chunk in chunks) == pytest.approx(
        len(" ".join(text_by_id.values()).split()), abs=2
    )


def test_empty_tables_pass_through_every_stage(spark, table, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(table, tmp_path)).collect() == []


def test_failed_run_resumes_from_its_own_checkpoint(
    spark, table, tmp_path, store, monkeypatch
):
    def make_offset_stage(divisor):
        return lambda spark, docs, sf_dir: docs.selectExpr(
            f"doc_id + {1000 // divisor} AS doc_id"
        )

    def run_pipeline(run_id, **divisors):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, make_offset_stage(divisor)) for name, divisor in divisors.items()],
        )
        return corpus_pipeline.run(spark, data_dir, store.root, run_id)

    data_dir = write_tables(table, tmp_path, documents=[(0,)])
    with pytest.raises(ZeroDivisionError):
        run_pipeline("monday", first=1, second=0)
    assert_rows_equal(run_pipeline("tuesday", first=10, second=100), [(110,)])
    assert_rows_equal(run_pipeline("monday", first=0, second=100), [(1010,)])


def test_cli_rejects_public_default_key(spark, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main(["input", "output"])
    assert "a key of your own" in capsys.readouterr().err
