"""Company report ingestion, company name matching and paragraph extraction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    transform,
    when,
)

from tabulith.functions import ColumnOrName
from tabulith.functions.text import clean_paragraph, keep_printable_ascii
from tabulith.operators.documents import number_in_reading_order, reflow
from tabulith.operators.lookup import resolve_patterns
from tabulith.sources.files import (
    PageExtractor,
    extract_pages,
    read_binary_files,
    read_csv,
)
from tabulith.sources.folders import path_exists
from tabulith.sources.schemas import INPUT_SCHEMAS
from tabulith.sources.store import Store
from tabulith.sources.tables import read_table, read_tables, spread
from tabulith.sources.workspace import checkpoint

MANIFEST_SCHEMA = INPUT_SCHEMAS["report_manifest"]


def read_report_files(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """The folder's PDF files and its ``manifest.csv`` or, without that, ``report_files`` and ``report_manifest``."""
    if not path_exists(spark, f"{data_dir}/manifest.csv"):
        return read_tables(spark, data_dir, "report_files", "report_manifest")
    return [
        read_binary_files(spark, data_dir, ".pdf"),
        read_csv(spark, f"{data_dir}/manifest.csv", MANIFEST_SCHEMA),
    ]


def run_pdf_intake(
    spark: SparkSession, input_dir: str, output_dir: str, extractor: PageExtractor
) -> DataFrame:
    """Extract pages from the input PDF files with ``extractor`` and join the company from the manifest.

    Publishes ``report_pages`` and ``intake_problems``. The latter lists every file that is
    unreadable, not in the manifest, or in the manifest but missing. If the manifest lists several
    companies for a file, the first in sort order is used.
    """
    raw_files, manifest = read_report_files(spark, input_dir)
    parsed_files = checkpoint(
        extract_pages(
            spread(raw_files.select("file_name", "content"), "file_name"), extractor
        )
    )
    file_companies = manifest.groupBy("file_name").agg(
        F.min("company").alias("company"), lit(True).alias("listed")
    )
    pages = (
        parsed_files.join(file_companies, "file_name", "left")
        .select("file_name", "company", posexplode("pages").alias("index", "page_text"))
        .select(
            "file_name", (col("index") + 1).alias("page_no"), "company", "page_text"
        )
    )
    error_reason = coalesce(
        "error",
        when(isnull("found"), "missing file").when(isnull("listed"), "not in manifest"),
    )
    errors = (
        parsed_files.select("file_name", "error", lit(True).alias("found"))
        .join(file_companies, "file_name", "full")
        .select("file_name", error_reason.alias("problem"))
        .where(isnotnull("problem"))
    )
    return Store(spark, output_dir).replace_all(
        {"report_pages": pages, "intake_problems": errors}
    )["report_pages"]


def match_reports_to_companies(pages: DataFrame, companies: DataFrame) -> DataFrame:
    """Match each report's manually entered ``company`` against the known company names.

    Returns the first matching ``ticker`` in sort order and the number of ``matches``.
    """
    reports = pages.groupBy("file_name").agg(F.min("company").alias("pattern"))
    company_names = companies.select(
        col("ticker").alias("key"), col("company_name").alias("name")
    )
    return reports.join(
        resolve_patterns(reports, company_names), "pattern", "left"
    ).select(
        "file_name",
        col("pattern").alias("company"),
        col("key").alias("ticker"),
        coalesce("matches", lit(0)).alias("matches"),
    )


def clean_paragraphs(paragraphs: ColumnOrName) -> Column:
    """Clean each paragraph in an array and drop any that end up empty."""
    return array_remove(transform(paragraphs, clean_paragraph), "")


def extract_paragraph_chunks(pages: DataFrame) -> DataFrame:
    """Extract cleaned ASCII paragraphs from report pages, in chunks: ``(file_name, run, paragraphs)``."""
    text = keep_printable_ascii(coalesce("page_text", lit("")))
    chunks = reflow(
        pages.select("file_name", "page_no", text.alias("text")), "file_name"
    )
    return chunks.withColumn("paragraphs", clean_paragraphs("paragraphs"))


def company_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each report file to its company."""
    return match_reports_to_companies(
        *read_tables(spark, data_dir, "report_pages", "companies")
    )


def report_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every report's paragraphs, merged across line and page breaks, cleaned and numbered."""
    chunks = extract_paragraph_chunks(read_table(spark, data_dir, "report_pages"))
    return number_in_reading_order(chunks, "file_name", col("paragraphs"), "paragraph")
