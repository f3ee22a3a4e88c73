"""Queries that run the corpus operators on the full tables of a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    get,
    length,
    lit,
    sha2,
    size,
    struct,
)

from tabulith.llm import (
    decontamination,
    lexical_search,
    licenses,
    mixing,
    near_duplicates,
    repeats,
    surrogates,
    toxicity,
    vector_search,
    warc,
)
from tabulith.llm.frames import join_lookup, materialize
from tabulith.operators.ordering import add_global_row_number
from tabulith.sources.tables import read_table, read_tables
from tabulith.sources.workspace import new_scratch_path

# Spark redacts config values whose key contains "secret".
SURROGATE_KEY_CONF = "spark.tabulith.surrogates.secret"
# Makes demo runs reproducible. This key is public and provides no security.
DEMO_KEY = "trial"

# Weights assigned round-robin to the sources in name order.
WEIGHT_CYCLE = (5, 2, 1)

# Embeddings whose id is a multiple of this value are used as nearest-neighbour queries.
QUERY_ID_STEP = 100


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the surrogate generation key from the session config, defaulting to ``DEMO_KEY``."""
    return spark.conf.get(SURROGATE_KEY_CONF, DEMO_KEY)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with personal data replaced, and the replacement count."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(documents, get_surrogate_key(spark))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("n_rows")


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much repeated text is removed from each document, and a SHA-256 digest of the remainder."""
    return repeats.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def compute_cyclic_targets(sizes: DataFrame) -> DataFrame:
    """Compute per-source targets using the ``WEIGHT_CYCLE`` weights. The null source sorts last."""
    sources, _ = add_global_row_number(
        sizes.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = lit(list(WEIGHT_CYCLE))[(col("place") - 1) % len(WEIGHT_CYCLE)]
    return mixing.compute_source_targets(sizes, sources.withColumn("weight", weight))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    targets = compute_cyclic_targets(sizes)
    schedule = mixing.schedule_mix(sizes, targets)
    word_totals = schedule.groupBy("key").agg(
        F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
    )
    source_key = struct("source").alias("stream")
    enriched = join_lookup(
        sizes.select(source_key, "*"),
        materialize(targets.select(source_key, "source_size", "target")),
    )
    return enriched.join(word_totals, "key", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "source",
        "first_slot",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's first detected licence, if any, and all of its findings."""
    scanned = licenses.scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned.select(
        "doc_id",
        get("licenses", 0)["license"].alias("license"),
        _count("licenses").alias("n_findings"),
        col("licenses").alias("findings"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read each back via the capture index, and return the record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archive(pages, archive_dir)
    records = warc.read_archive(
        pages.select(warc.page_prefix("url", "page_id").alias("prefix")), archive_dir
    )
    payload_size = length("payload").cast("bigint")
    return records.select(
        "page_id",
        payload_size.alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def fit_toxicity_model_from_labels(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Fit a classifier chain on the ``labels`` table that predicts low quality first, then toxicity."""
    categories = labels.select(
        "doc_id", (1 - col("quality")).alias("low_quality"), "toxic"
    )
    return toxicity.fit_toxicity_model(documents, categories, ["low_quality", "toxic"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and the classifier chain's probabilities."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    scored = toxicity.score_toxicity(
        documents.select("doc_id", "text"),
        fit_toxicity_model_from_labels(documents, labels),
    )
    return scored.select(
        "doc_id",
        (col("toxicity.toxic") >= toxicity.THRESHOLD).alias("toxic"),
        col("toxicity.toxic").alias("toxic_score"),
        col("toxicity.low_quality").alias("low_quality_score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many of each document's words overlap the benchmark, with a summary of the matched items."""
    documents, benchmark = read_tables(spark, data_dir, "documents", "benchmark")
    contamination = decontamination.find_contamination(
        documents.select("doc_id", "text"), benchmark
    )
    return contamination.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        _count("contamination.items").alias("n_items"),
        sha2(array_join("contamination.items", ","), 256).alias("items_sha256"),
        (col("contamination.n_hit") > 0).alias("contaminated"),
        _count("contamination.spans").alias("n_spans"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item."""
    return lexical_search.rank_documents(
        *read_tables(spark, data_dir, "documents", "benchmark")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of each query embedding among all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return vector_search.find_nearest_vectors(
        embeddings, embeddings.where(col("vec_id") % QUERY_ID_STEP == 0)
    )


def _count(array_col: str) -> Column:
    return size(array_col).cast("bigint")
