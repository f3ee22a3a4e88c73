"""Parallel splitting of CSV files into records, with support for multiline quoted fields.

Spark reads a multiline CSV file in a single task, and after an unclosed quote it treats the rest of the
file as one field. This module instead reads the files as ordinary splittable text. A task processing
a *chunk* of lines cannot know whether the chunk starts inside a quoted field, or whether a field still
open at its end is closed later. It therefore merges the lines that belong together in all four cases, and
records for each remaining line break the cases in which it is inside a field. A prefix sum over the chunks'
quote parities then resolves each chunk's case. Only the few fragments that still need merging are shuffled.

Under RFC 4180 a quote can open a field only at its start and close it only at its end. Most lines with
an odd number of quotes can therefore do only one of the two, which resets the parity. A quote that
is not closed by the next such line invalidates only its own line.
"""

import itertools
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    desc,
    encode,
    explode,
    from_csv,
    getbit,
    isnotnull,
    isnull,
    last,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tabulith.operators.joins import broadcast_if_small, skew_aware_join
from tabulith.sources.workspace import checkpoint, stage

# Makes Spark's text reader preserve carriage returns, which may be part of a field.
LINE_READ_OPTIONS = {"lineSep": "\n"}

# Record-level validation errors, most severe first.
DEFECT_TYPES = ("open_quote", "field_count", "wrong_header", "wrong_type")

_CHUNK_KEYS = ["file_path", "split", "chunk"]
_SUMMARY_COLUMNS = (
    "lines",
    "flips",
    "anchor",
    "first_closes",
    "last_mark",
    "first_filled",
)
_FRAGMENT_SCHEMA = f"""
    file_path string, split bigint, chunk bigint, at bigint, text string, is_settled boolean, opener bigint,
    joins_back bigint, summary struct<{", ".join(f"{name}: bigint" for name in _SUMMARY_COLUMNS)}>"""
_CORRUPT_RECORD_COLUMN = "_unparsed"
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


class _Grammar(NamedTuple):
    """Java regexes for whole lines. Possessive quantifiers avoid backtracking, for linear time and constant stack."""

    opens: str
    closes: str
    continues: str

    @classmethod
    def of(cls, separator: str) -> "_Grammar":
        opening = rf'[^"]*+(?<=\A|\Q{separator}\E)"{_QUOTED_TEXT_PATTERN}'
        closing = rf'"(?=\Q{separator}\E|[\r\n])'
        fields = f"(?:{opening}{closing})*+"
        return cls(
            opens=rf"\A{fields}{opening}\z",
            closes=rf'\A{_QUOTED_TEXT_PATTERN}{closing}{fields}[^"]*+\z',
            continues=rf"\A{_QUOTED_TEXT_PATTERN}(?:{closing}{fields}{opening})?\z",
        )


class Records(NamedTuple):
    """Unparsed CSV records. ``rows`` has ``(file_path, place, record, is_header)``; ``place`` sorts in file order."""

    rows: DataFrame
    chunks: DataFrame

    def with_line_numbers(self, df: DataFrame) -> DataFrame:
        """Replace the ``place`` column with ``line_no``, the line on which the record starts in its file."""
        chunk_starts_df = self.chunks.select(*_CHUNK_KEYS, "first_line")
        joined_df = skew_aware_join(
            df.select("*", "place.*"), chunk_starts_df, _CHUNK_KEYS, "left"
        )
        return joined_df.select(
            *df.drop("place").columns, (col("first_line") + col("at")).alias("line_no")
        )


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add ``file_path`` and ``split`` to a batch or streaming text scan read with ``LINE_READ_OPTIONS``."""
    return text_df.select(
        "_metadata.file_path", col("_metadata.file_block_start").alias("split"), "value"
    )


def file_name(path: Column | str) -> Column:
    """Extract the file name from a URL-encoded Spark file path."""
    return url_decode(replace(substring_index(path, "/", -1), lit("+"), lit("%2B")))


def has_unpaired_quote(text: Column | str) -> Column:
    """Return whether the text has an odd number of double quotes."""
    return (
        octet_length(text) - octet_length(replace(text, lit('"'), lit("")))
    ) % 2 == 1


def field_count(record: Column, separator: str) -> Column:
    """Count the fields in a record, ignoring separators inside quoted fields."""
    quoted_field_pattern = rf'(?<=\A|\Q{separator}\E)"{_QUOTED_TEXT_PATTERN}"'
    unquoted = when(
        record.contains('"'), regexp_replace(record, quoted_field_pattern, "")
    ).otherwise(record)
    separator_bytes = octet_length(unquoted) - octet_length(
        replace(unquoted, lit(separator), lit(""))
    )
    return 1 + (separator_bytes / len(separator.encode())).cast("int")


def split_records(lines_df: DataFrame, separator: str = ",") -> Records:
    """Split the output of ``add_file_metadata`` into CSV records. The input must contain complete files.

    Lines may end in LF, CRLF or CR, and blank lines between records are skipped. All remaining lines belong
    to exactly one record; a line with an unmatched quote becomes its own record.
    """
    grammar = _Grammar.of(separator)
    text = col("text")
    terminated_line = concat("value", lit("\n"))
    has_bare_cr = replace(terminated_line, lit("\r\n"), lit("")).contains("\r")
    line_parts = when(has_bare_cr, _split_on_bare_cr(terminated_line)).otherwise(
        array(terminated_line)
    )
    classified_df = lines_df.select(
        "file_path", "split", explode(line_parts).alias("text")
    ).withColumns(
        {
            "opens": has_unpaired_quote(text) & text.rlike(grammar.opens),
            "closes": has_unpaired_quote(text) & text.rlike(grammar.closes),
            "is_mark": text.contains('"') & ~text.rlike(grammar.continues),
            "is_filled": btrim(text, lit(" \r\n")) != "",
        }
    )
    staged_df = stage(classified_df.mapInArrow(_split_into_chunks, _FRAGMENT_SCHEMA))
    contexts_df = checkpoint(
        _compute_chunk_contexts(
            staged_df.where(isnotnull("summary")).select(*_CHUNK_KEYS, "summary.*")
        )
    )
    enclosed_chunks_df = broadcast_if_small(
        contexts_df.where("is_enclosed").select(*_CHUNK_KEYS, "is_enclosed")
    )
    fragments_df = staged_df.join(enclosed_chunks_df, _CHUNK_KEYS, "left").withColumn(
        "is_settled", col("is_settled") & isnull("is_enclosed")
    )

    position = struct("split", "chunk", "at").alias("place")
    fragment_line = col("first_line") + col("at")
    opening_line = coalesce(col("first_line") + col("opener"), "earlier_mark")
    record_line = when(getbit("joins_back", col("case")) == 1, opening_line).otherwise(
        fragment_line
    )
    sorted_fragments = sort_array(collect_list(struct(position, "text")))["text"]
    merged_df = (
        skew_aware_join(
            fragments_df.where("NOT is_settled").drop("summary", "is_enclosed"),
            contexts_df,
            _CHUNK_KEYS,
        )
        .groupBy("file_path", record_line.alias("line_no"), "header_line")
        .agg(
            F.min(position).alias("place"),
            array_join(sorted_fragments, "").alias("text"),
        )
        .select(
            "file_path",
            "place",
            "text",
            (col("line_no") == col("header_line")).alias("is_header"),
        )
    )
    combined_df = merged_df.union(
        fragments_df.where("is_settled").select(
            "file_path", position, "text", lit(False)
        )
    )
    records_df = combined_df.select(
        "file_path", "place", rtrim(text, lit("\r\n")).alias("record"), "is_header"
    )
    return Records(records_df.where(trim("record") != ""), contexts_df)


def parse_records(
    records_df: DataFrame, schema: StructType, options: Mapping[str, object]
) -> DataFrame:
    """Parse ``split_records`` rows, adding a typed ``row`` struct and ``defect`` (first ``DEFECT_TYPES`` match or null)."""
    csv_options = {name: str(value) for name, value in options.items()}
    csv_options |= {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "multiLine": "false",
    }
    row = from_csv(
        "record",
        StructType(
            [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
        ).toDDL(),
        csv_options,
    )

    header_fields = from_csv(
        "record",
        ", ".join(f"h{index} string" for index in range(len(schema))),
        csv_options,
    )
    header_mismatches = array(
        *[
            lower(header_fields[f"h{index}"]) != name.lower()
            for index, name in enumerate(schema.names)
        ]
    )
    is_header_or_corrupt = col("is_header") | isnotnull(f"row.{_CORRUPT_RECORD_COLUMN}")
    defect_conditions = [
        has_unpaired_quote("record"),
        is_header_or_corrupt
        & (field_count(col("record"), csv_options.get("sep", ",")) != len(schema)),
        col("is_header") & array_contains(header_mismatches, True),
        is_header_or_corrupt & ~col("is_header"),
    ]
    defect = coalesce(
        *[
            when(condition, name)
            for name, condition in zip(DEFECT_TYPES, defect_conditions, strict=True)
        ]
    )
    # Wrapping in explode() stops Spark from re-parsing the record for each reference to it.
    parsed_df = records_df.withColumn("row", explode(array(row)))
    return parsed_df.withColumns(
        {"row": col("row").dropFields(_CORRUPT_RECORD_COLUMN), "defect": defect}
    )


def _split_on_bare_cr(text: Column) -> Column:
    """Split after each CR not followed by LF. The round trip through Latin-1 preserves invalid UTF-8 bytes."""
    parts = split(decode(text.cast("binary"), "ISO-8859-1"), r"(?<=\r)(?!\n)")
    return transform(parts, lambda part: encode(part, "ISO-8859-1").cast("string"))


def _compute_chunk_contexts(summaries_df: DataFrame) -> DataFrame:
    """Compute each chunk's line offsets and quote state within its file, from one summary row per chunk."""
    file_window = Window.partitionBy("file_path")
    preceding_window = file_window.orderBy("split", "chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = file_window.orderBy(desc("split"), desc("chunk")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def last_non_null(value: Column, window: Window) -> Column:
        return coalesce(last(value, ignorenulls=True).over(window), lit(0))

    first_line = col("first_line")
    preceding_flips = col("flipped")
    prefix_sums_df = summaries_df.withColumns(
        {
            "first_line": 1 + coalesce(F.sum("lines").over(preceding_window), lit(0)),
            "flipped": coalesce(F.sum("flips").over(preceding_window), lit(0)),
        }
    )
    starts_in_quotes = pmod(
        last_non_null(col("anchor") - preceding_flips - col("flips"), preceding_window)
        + preceding_flips,
        2,
    )
    case_index = (
        2 * starts_in_quotes + last_non_null(col("first_closes"), following_window)
    ).cast("int")
    return prefix_sums_df.select(
        *_CHUNK_KEYS,
        first_line,
        case_index.alias("case"),
        ((case_index == 3) & isnull("last_mark")).alias("is_enclosed"),
        last_non_null(first_line + col("last_mark"), preceding_window).alias(
            "earlier_mark"
        ),
        F.min(first_line + col("first_filled")).over(file_window).alias("header_line"),
    )


def _split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice each batch into one chunk per file split, and yield each chunk's fragments."""
    chunk_ids = itertools.count()
    for batch in filter(len, batches):
        file_ids = batch["file_path"].dictionary_encode().indices.to_numpy()
        splits = batch["split"].to_numpy()
        boundaries = 1 + np.flatnonzero(np.diff(file_ids) | np.diff(splits))
        for start, end in itertools.pairwise([0, *boundaries, len(batch)]):
            yield _build_fragments(batch[start:end], next(chunk_ids))


def _build_fragments(lines: pa.RecordBatch, chunk_id: int) -> pa.RecordBatch:
    """Merge a chunk's lines into fragments where all four cases agree, and attach the summary to the first.

    A *mark* is a line that cannot be entirely inside a quoted field, so a multiline field runs from one
    mark to the next. A mark that could both open and close a field flips the quote state. Any other mark
    is an *anchor*: the state after it is independent of the state before. A fragment ``is_settled`` if it
    is a complete record in every case and follows the chunk's first non-blank line, so cannot be the header.
    In a chunk without marks, lines count as complete records unless one field later proves to enclose them all.
    """
    flag_columns = ("opens", "closes", "is_mark", "is_filled")
    opens, closes, is_mark, is_non_blank = (
        lines[name].to_numpy(zero_copy_only=False) for name in flag_columns
    )
    mark_indices = np.flatnonzero(is_mark)
    line_boundaries = np.arange(len(lines) + 1)
    flip_counts = np.cumsum(opens & closes)
    last_anchors = np.maximum.accumulate(
        np.where(is_mark & ~(opens & closes), line_boundaries[:-1], -1)
    )
    next_marks = np.searchsorted(mark_indices, line_boundaries)

    case_masks = np.zeros(len(line_boundaries), np.int64)
    for case_index, (starts_in_quotes, is_closed_later) in enumerate(
        itertools.product((0, 1), repeat=2)
    ):
        parity_offsets = np.where(
            last_anchors >= 0,
            opens[last_anchors] - flip_counts[last_anchors],
            starts_in_quotes,
        )
        in_quotes = np.append(starts_in_quotes, (parity_offsets + flip_counts) % 2)
        case_masks |= (
            in_quotes & np.append(closes[mark_indices], is_closed_later)[next_marks]
        ) << case_index

    summary = {
        "lines": len(lines),
        "flips": flip_counts[-1],
        "anchor": in_quotes[-1] if last_anchors[-1] >= 0 else None,
        "first_closes": int(closes[mark_indices[0]]) if len(mark_indices) else None,
        "last_mark": mark_indices[-1] if len(mark_indices) else None,
        "first_filled": is_non_blank.argmax() if is_non_blank.any() else None,
    }
    fragment_offsets = np.flatnonzero(case_masks != 0b1111)
    starts = fragment_offsets[:-1]
    opening_lines = np.append(-1, mark_indices)[next_marks[starts]]
    is_complete = ((case_masks[starts] | case_masks[fragment_offsets[1:]]) == 0) | (
        len(mark_indices) == 0
    )
    columns = {
        "file_path": lines["file_path"][: len(starts)],
        "split": lines["split"][: len(starts)],
        "chunk": np.full(len(starts), chunk_id),
        "at": starts,
        "text": pc.binary_join(
            pa.ListArray.from_arrays(fragment_offsets.astype(np.int32), lines["text"]),
            "",
        ),
        "is_settled": is_complete & (starts > is_non_blank.argmax()),
        "opener": pa.array(opening_lines, mask=opening_lines < 0),
        "joins_back": case_masks[starts],
        "summary": pa.array(
            [summary, *[None] * (len(starts) - 1)],
            pa.struct(dict.fromkeys(_SUMMARY_COLUMNS, pa.int64())),
        ),
    }
    return pa.record_batch(columns)
