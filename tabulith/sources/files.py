"""Readers and writers for CSV, JSON, text and binary files."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    decode,
    element_at,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    split,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructType

from tabulith.functions.text import trim_whitespace
from tabulith.operators.joins import broadcast_if_small
from tabulith.sources import records
from tabulith.sources.workspace import stage

# Set this to true or false to skip the ``has_multiline_records`` scan in every job.
MULTILINE_CONFIG_KEY = "spark.tabulith.csv.multiLine"

# Returns the text of each page of a file, for example using a PDF library.
PageExtractor = Callable[[bytes], list[str]]

# RFC 4180 quoting, with whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Unquoted empty fields are always null. A sentinel that never occurs in text keeps quoted empty strings non-null.
PRESERVE_EMPTY_STRING_OPTIONS = {"nullValue": "\ufffe"}

# Make schema inference leave dates and timestamps as strings for the caller to parse. Inferred
# timestamps would be parsed leniently and in the session time zone.
NO_TIMESTAMP_INFERENCE_OPTIONS = {
    "preferDate": False,
    "timestampFormat": "'never'",
    "timestampNTZFormat": "'never'",
}

# Options that change record boundaries, file discovery or the handling of malformed records.
_SINGLE_LINE_ONLY_OPTIONS = set(
    "quote escape comment delimiter linesep charset mode recursivefilelookup".split()
)

# Spark-supported encodings in which quotes, separators and line endings use the same bytes as in ASCII.
_SPLITTABLE_ENCODINGS = {"utf-8", "iso-8859-1"}

# Spark's default format truncates to milliseconds.
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class CorruptFileError(ValueError):
    """Raised when a file cannot be read without dropping or altering rows."""


def has_multiline_records(
    spark: SparkSession, path: str, glob_filter: str = "*"
) -> bool:
    """Return whether the CSV files may contain multiline quoted fields, which rules out reading line by line.

    Uses the session config if set; otherwise scans in parallel for a line with an odd number of quotes.
    """
    if (multiline_setting := _get_multiline_setting(spark)) is not None:
        return multiline_setting
    return (
        spark.read.text(path, pathGlobFilter=glob_filter)
        .where(records.has_unpaired_quote("value"))
        .count()
        > 0
    )


def read_lines_with_metadata(
    spark: SparkSession, path: str, glob_filter: str = "*"
) -> DataFrame:
    """Read files as lines, with the file metadata that ``records.split_records`` expects."""
    return records.add_file_metadata(
        spark.read.text(path, pathGlobFilter=glob_filter, **records.LINE_READ_OPTIONS)
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, **options
) -> DataFrame:
    """Read a CSV file, directory or glob into one DataFrame. Large files are split across tasks.

    ``options`` override the default dialect, UTF-8 with a header. Multiline quoted fields are supported, including
    with ``header=False`` or ``encoding="ISO-8859-1"``. Without a schema, types are inferred from the files. With
    one, a mismatched header or a field of the wrong type fails the read.

    ``CorruptFileError`` reports the file and line of an unclosed quote, a record with the wrong number of
    fields, invalid bytes for the encoding, or a header that differs between files. ``multiLine=False``
    skips these checks: it treats every line as a record and stray quotes as literal text.
    """
    single_line_options = sorted(
        name
        for name, value in options.items()
        if _requires_single_line_mode(name, value)
    )
    multiline_setting = options.pop("multiLine", _get_multiline_setting(spark))
    options, glob_filter = CSV_DIALECT | options, options.get("pathGlobFilter", "*")
    if multiline_setting is not None:
        use_record_parser = multiline_setting
    elif single_line_options:
        use_record_parser = has_multiline_records(spark, path, glob_filter)
    else:
        lines_df = _decode_lines(
            records.add_file_metadata(
                spark.read.text(path, pathGlobFilter=glob_filter)
            ),
            options,
        )
        use_record_parser = not _are_lines_well_formed(
            lines_df,
            options.get("sep", ","),
            compare_headers=options["header"] and not schema,
        )

    if not use_record_parser:
        if schema is None:
            return spark.read.options(**{"inferSchema": True} | options).csv(path)
        return (
            spark.read.schema(schema)
            .options(**{"mode": "FAILFAST", "enforceSchema": False} | options)
            .csv(path)
        )

    if single_line_options:
        raise ValueError(
            f"{path} has quotes that span lines, and {', '.join(single_line_options)} need multiLine=False."
        )
    raw_records = _split_csv_records(
        read_lines_with_metadata(spark, path, glob_filter), options
    )
    if not options["header"]:
        raw_records = raw_records._replace(
            rows=raw_records.rows.withColumn("is_header", lit(False))
        )
    parsed_df = _parse_csv_records(
        raw_records,
        _infer_schema(raw_records.rows, options) if schema is None else schema,
        options,
    )
    require_valid_files(_build_validation_report(raw_records, parsed_df))
    return parsed_df.where("NOT is_header").select("row.*")


def validate_csv_files(
    spark: SparkSession, folder: str, schema: StructType | str, **options
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of a directory's valid ``*.csv`` files, with their ``file_name``, and a validation report.

    The report has one ``(file_name, reason, line_no)`` row per file, giving the first invalid line. The reason is
    the first match among 'open_quote' (an odd number of quotes), 'field_count', 'stray_quotes' (an even number
    of unmatched quotes), 'wrong_header', 'wrong_type', 'wrong_encoding' and 'empty', or null for a
    valid file.
    """
    options = CSV_DIALECT | options
    lines_df = read_lines_with_metadata(spark, folder, "*.csv")
    raw_records = _split_csv_records(lines_df, options)
    parsed_df = _parse_csv_records(raw_records, schema, options)
    input_files_df = spark.createDataFrame(
        pa.table({"file_path": pa.array(lines_df.inputFiles(), pa.string())})
    )
    report_df = stage(
        input_files_df.select(records.file_name("file_path").alias("file_name"))
        .join(_build_validation_report(raw_records, parsed_df), "file_name", "left")
        .withColumn(
            "reason", when(isnull("file_path"), "empty").otherwise(col("reason"))
        )
    )
    invalid_files_df = broadcast_if_small(
        report_df.where(isnotnull("reason")).select("file_path")
    )
    valid_df = parsed_df.where("NOT is_header").join(
        invalid_files_df, "file_path", "left_anti"
    )
    return valid_df.select(
        records.file_name("file_path").alias("file_name"), "row.*"
    ), report_df.drop("file_path")


def require_valid_files(report_df: DataFrame) -> None:
    """Raise ``CorruptFileError`` if a ``validate_csv_files`` report lists any invalid file."""
    invalid_files_df = report_df.where(isnotnull("reason"))
    invalid_count, first_error = invalid_files_df.agg(
        count("*"), F.min(struct("file_name", "reason", "line_no"))
    ).first()
    if invalid_count:
        location = f" in line {first_error.line_no}" if first_error.line_no else ""
        raise CorruptFileError(
            f"{first_error.file_name} is damaged: {first_error.reason}{location}. Damaged files: {invalid_count}."
        )


def _get_multiline_setting(spark: SparkSession) -> bool | None:
    return {"true": True, "false": False, "auto": None}[
        spark.conf.get(MULTILINE_CONFIG_KEY, "auto").lower()
    ]


def _requires_single_line_mode(option: str, value: object) -> bool:
    if option.lower() == "encoding":
        return str(value).lower() not in _SPLITTABLE_ENCODINGS
    return option.lower() in _SINGLE_LINE_ONLY_OPTIONS


def _decode_lines(lines_df: DataFrame, options: dict) -> DataFrame:
    encoding = options.get("encoding", "utf-8").lower()
    return (
        lines_df
        if encoding == "utf-8"
        else lines_df.withColumn(
            "value", decode(lines_df.value.cast("binary"), encoding)
        )
    )


def _are_lines_well_formed(
    lines_df: DataFrame, separator: str, compare_headers: bool
) -> bool:
    """Return whether every line is a complete, validly encoded record with the same number of fields.

    Otherwise Spark's reader is unsafe: it truncates or pads records, at least under column pruning, and replaces
    invalid bytes. When inferring the schema, it also applies one file's header to all files.
    """
    line = col("value")
    non_blank_df = lines_df.where(trim(line) != "").withColumn(
        "fields", records.field_count(line, separator)
    )
    headers = (
        [row.value for row in non_blank_df.take(1)]
        if compare_headers and len(lines_df.inputFiles()) > 1
        else []
    )
    file_stats_df = non_blank_df.groupBy("file_path").agg(
        F.min("fields").alias("fewest"),
        F.max("fields").alias("most"),
        bool_and(is_valid_utf8(line) & ~records.has_unpaired_quote(line)).alias(
            "is_plain"
        ),
        bool_or(line.isin(headers) if headers else lit(True)).alias("has_header"),
    )
    is_well_formed = bool_and(col("is_plain") & col("has_header")) & (
        F.min("fewest") == F.max("most")
    )
    return file_stats_df.agg(coalesce(is_well_formed, lit(True))).first()[0]


def _split_csv_records(lines_df: DataFrame, options: dict) -> records.Records:
    return records.split_records(
        _decode_lines(lines_df, options), options.get("sep", ",")
    )


def _parse_csv_records(
    raw_records: records.Records, schema: StructType | str, options: dict
) -> DataFrame:
    struct_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    defect = coalesce("defect", when(~is_valid_utf8("record"), "wrong_encoding"))
    return stage(
        records.parse_records(raw_records.rows, struct_schema, options)
        .withColumn("defect", defect)
        .drop("record")
    )


def _infer_schema(records_df: DataFrame, options: dict) -> StructType:
    """Infer the schema, taking column names from the first file's header and types from all records."""
    header_df = records_df.where("is_header").agg(min_by("record", "file_path"))
    # Spark's CSV schema inference accepts only files or an RDD of strings.
    records_rdd = (
        header_df.dropna()
        .union(records_df.where("NOT is_header").select("record"))
        .rdd.keys()
    )
    return (
        records_df.sparkSession.read.options(**{"inferSchema": True} | options)
        .csv(records_rdd)
        .schema
    )


def _build_validation_report(
    raw_records: records.Records, parsed_df: DataFrame
) -> DataFrame:
    def count_defects(defect: str) -> Column:
        return count_if(col("defect") == defect)

    rules = {
        "open_quote": count_defects("open_quote") % 2,
        "field_count": count_defects("field_count"),
        "stray_quotes": count_defects("open_quote"),
        "wrong_header": count_defects("wrong_header"),
        "wrong_type": count_defects("wrong_type"),
        "wrong_encoding": count_defects("wrong_encoding"),
    }
    # Every file has a header, so aggregating only header and invalid rows still covers all files.
    report_df = (
        parsed_df.where(col("is_header") | isnotnull("defect"))
        .groupBy("file_path")
        .agg(
            records.file_name("file_path").alias("file_name"),
            coalesce(
                *[when(violations > 0, reason) for reason, violations in rules.items()]
            ).alias("reason"),
            F.min(when(isnotnull("defect"), col("place"))).alias("place"),
        )
    )
    return raw_records.with_line_numbers(report_df)


def write_csv(df: DataFrame, path: str, **options) -> None:
    """Write CSV files with headers to a new directory, in a format that round-trips through ``read_csv``."""
    df.write.options(
        **{**CSV_DIALECT, **_MICROSECOND_TIMESTAMP_OPTIONS, **options}
    ).csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines files, failing on any record that does not match the schema."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def write_json(df: DataFrame, path: str, **options) -> None:
    """Append JSON Lines files to a directory."""
    df.write.mode("append").options(
        **{**_MICROSECOND_TIMESTAMP_OPTIONS, **options}
    ).json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one trimmed ``line`` per row."""
    return spark.read.text(path).select(trim_whitespace("value").alias("line"))


def write_lines(df: DataFrame, path: str, **options) -> None:
    """Write a DataFrame with a single string column to a new directory, one value per line."""
    df.write.options(**options).text(path)


def read_binary_files(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """Recursively read all files with the given extension as ``(file_name, folder, content)``.

    ``folder`` is the name of the file's parent directory.
    """
    options = {"pathGlobFilter": f"*{extension}", "recursiveFileLookup": True}
    path_parts = split("path", "/")
    return (
        spark.read.format("binaryFile")
        .load(path, **options)
        .select(
            element_at(path_parts, -1).alias("file_name"),
            element_at(path_parts, -2).alias("folder"),
            "content",
        )
    )


def read_text_files(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """Read files like ``read_binary_files``, decoding ``content`` as UTF-8 and replacing invalid bytes."""
    files_df = read_binary_files(spark, path, extension)
    return files_df.withColumn(
        "content", make_valid_utf8(col("content").cast("string"))
    )


def extract_pages(files_df: DataFrame, extractor: PageExtractor) -> DataFrame:
    """Replace ``content`` with the extracted ``pages``, or the ``error`` raised. Null content is treated as empty."""

    def try_extract(content: bytes) -> dict:
        try:
            return {"pages": extractor(content), "error": None}
        except (
            Exception
        ) as error:  # A decoder can raise any exception on a corrupt file.
            return {"pages": None, "error": f"{type(error).__name__}: {error}"}

    @arrow_udf("struct<pages: array<string>, error: string>")
    def extract(contents: pa.Array) -> pa.Array:
        result_type = pa.struct({"pages": pa.list_(pa.string()), "error": pa.string()})
        return pa.array(
            [try_extract(content.as_py() or b"") for content in contents], result_type
        )

    passthrough_columns = [name for name in files_df.columns if name != "content"]
    return files_df.withColumn("_extracted", extract("content")).select(
        *passthrough_columns, "_extracted.*"
    )
