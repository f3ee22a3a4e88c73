"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, pseudonymise and mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the ``labels``
and ``benchmark`` tables. All stages but the last return only the ``documents`` columns. Long texts are
never truncated, and empty input produces empty output. Null text is treated as empty: it contributes
nothing to the mix, and the earlier stages pass it through as null.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tabulith.llm import (
    decontamination,
    mixing,
    near_duplicates,
    queries,
    surrogates,
    toxicity,
)
from tabulith.llm.frames import releasing_shuffles
from tabulith.session import build_session
from tabulith.sources.store import Store
from tabulith.sources.tables import read_table
from tabulith.sources.workspace import new_scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the classifier chain scores at or above the toxicity threshold.

    The model is trained on the labelled documents; if there are none, all rows are kept.
    Rows are scored independently, so duplicates are either all kept or all dropped.
    """
    model = queries.fit_toxicity_model_from_labels(
        docs, read_table(spark, sf_dir, "labels")
    )
    scored_df = toxicity.score_toxicity(docs.select(*DOCUMENT_COLUMNS), model)
    return scored_df.where(col("toxicity.toxic") < toxicity.THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each cluster of exact and near duplicates to one row with the lowest id.

    Rows with a null id are always kept. Rows that share an id are treated as one document,
    represented by the text with the lowest hash.
    """
    clusters_df = near_duplicates.cluster_near_duplicates(docs, count_links=False)
    return near_duplicates.deduplicate_by_cluster(
        docs.select(*DOCUMENT_COLUMNS), clusters_df
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark passage, since the surrounding text often leaks the answer.

    Rows are checked independently, so duplicates are either all kept or all dropped.
    An empty benchmark drops nothing.
    """
    checked_df = decontamination.find_contamination(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return checked_df.where(col("contamination.n_hit") == 0).select(*DOCUMENT_COLUMNS)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for the modified texts.

    No rows are dropped, and duplicate rows remain identical. If two entities collide on a surrogate,
    the one that sorts first gets it.
    """
    pseudonymised_df = surrogates.replace_personal_data(
        docs.select(*DOCUMENT_COLUMNS), queries.get_surrogate_key(spark)
    )
    n_chars = when(col("n_replaced") > 0, length("text")).otherwise(col("n_chars"))
    return pseudonymised_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the document chunks that make up the training mix, to be read in ``slot`` and ``offset`` order.

    Rows are deduplicated on id, source and text, and a null source is treated as a source of its own.
    A long document may span many slots.
    """
    sizes_df = mixing.compute_document_sizes(docs)
    schedule_df = mixing.schedule_mix(
        sizes_df, queries.compute_cyclic_targets(sizes_df)
    )
    mixed_df = mixing.extract_mixed_texts(docs.select(*DOCUMENT_COLUMNS), schedule_df)
    result_df = mixed_df.withColumn("n_chars", length("text").cast("bigint"))
    return result_df.select(
        *DOCUMENT_COLUMNS, "slot", "offset", "epoch", "first_word", "n_words"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", pseudonymise),
    ("mixing", mix_sources),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each as a Parquet table named after the stage.

    Tables are written to ``output_dir``, or to a new scratch path in the shared directory. Reusing a
    ``run_id`` with the same output directory resumes that run after its last completed stage.
    """
    store = Store(spark, output_dir or new_scratch_path(spark, "pipeline"))
    run_id = run_id or uuid.uuid4().hex
    docs = read_table(spark, sf_dir, "documents")
    is_done = True
    for stage_name, apply_stage in STAGES:
        if not (is_done := is_done and store.has(stage_name, run_id)):
            result_df = apply_stage(spark, docs, sf_dir)
            with releasing_shuffles(spark):
                store.replace(stage_name, result_df, run_id)
        docs = store.read_tagged(stage_name, run_id)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a data folder. The table ``mixing`` of the output folder is the training mix."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--run-id", help="repeat an id to resume that run")
    args = parser.parse_args(argv)
    spark = build_session("corpus_pipeline")
    if queries.get_surrogate_key(spark) == queries.DEMO_KEY:
        parser.error(
            f"set {queries.SURROGATE_KEY_CONF} to a key of your own; the default one is public"
        )
    run(spark, args.input_dir, args.output_dir, args.run_id)


if __name__ == "__main__":
    main()
