"""Tests for WARC archives and their capture index, using round trips and direct gzip reads."""

import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import array, explode, lit

from tabulith.llm import queries, warc
from tabulith.llm.capture_index import IndexReader, url_key
from tabulith.llm.warc_records import SharedFiles, parse_record
from tabulith.operators import joins
from tests.comparing import assert_query_matches_its_sql, assert_rows_equal
from tests.llm.corpus import random_text, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
ROWS = [
    *[
        (n, f"https://hot.example.com/{n % 5}", LARGE if n % 2 else random_text(n, 30))
        for n in range(120)
    ],
    (200, "http://www.Example.com:80/a?b=2&a=1#top", SMALL),
    (201, "https://example.com/a?a=1&b=2", SMALL),
    (202, None, None),
    (203, "", ""),
    # Synthetic injection attempt: the URL mimics an extra header and the body mimics the start of a new record.
    (
        204,
        "http://example.org/é 😀\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    (205, "http://example.org/" + "long/" * 1000, random_text("long", 200_000)),
    (206, "http://example.org/twice", "again"),
    (206, "http://example.org/twice", "again"),
    (None, "http://example.org/nameless", LARGE),
]


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive") / "with space")
    warc.write_archive(
        with_conflicting_columns(table(ROWS, PAGE_SCHEMA)),
        path,
        max_file_bytes=3000,
        block_lines=4,
    )
    return path


def test_pages_round_trip_and_revisit_records_reference_max_page_id(table, folder):
    requests = table(ROWS, PAGE_SCHEMA).select(
        warc.page_prefix("url", "page_id").alias("prefix")
    )
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 119) if html == LARGE and page_id != 119 else ("response", None)
        )
        expected.append(
            (page_id, *type_and_ref, hashlib.sha1(payload).hexdigest(), payload)
        )
    assert_rows_equal(
        warc.read_archive(requests, folder).drop("prefix", "uri"), expected
    )


def test_lookup_by_url_host_empty_missing_and_null_prefix(spark, folder):
    cases = {
        "url": (warc.url_prefix(lit("example.com/a?a=1&b=2")), 2),
        "host": (warc.host_prefix(lit("hot.example.com")), 120),
        "all": (lit(""), len(ROWS)),
        "absent": (warc.host_prefix(lit("example.net")), 0),
        "null": (lit(None), 0),
    }
    requests = spark.range(1).select(
        explode(array(*[prefix for prefix, _ in cases.values()])).alias("prefix")
    )
    counts = (
        warc.read_archive(requests, folder).groupBy("prefix").count().drop("prefix")
    )
    assert_rows_equal(counts, [(count,) for _, count in cases.values() if count])


def test_files_are_standard_warc_with_deduplicated_payloads(folder):
    record_types, payloads = [], []
    for path in Path(folder, "records").glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header = remaining[: remaining.index(b"\r\n\r\n") + 4]
            end = (
                len(header) + int(re.search(rb"\nContent-Length: (\d+)", header)[1]) + 4
            )
            fields, payload = parse_record(remaining[:end])
            assert {"WARC-Record-ID", "WARC-Date"} <= fields.keys()
            record_types.append(fields["WARC-Type"])
            payloads.append(payload)
            remaining = remaining[end:]
    assert (record_types.count("revisit"), record_types.count("response")) == (
        60,
        len(ROWS) - 60,
    )
    assert payloads.count(LARGE.encode()) == 1


def test_index_is_sorted_and_lookup_reads_at_most_two_blocks(spark, folder):
    shards = [
        tuple(row)[:4]
        for row in spark.read.parquet(f"{folder}/shards").orderBy("number").collect()
    ]
    with SharedFiles(folder) as files:
        index = IndexReader(files, shards)
        lines = [
            line
            for block in index.blocks("")
            for line in files.read_member(*block).splitlines()
        ]
        assert lines == sorted(lines) and len(lines) == len(ROWS)
        assert all(
            len(list(index.blocks(line.decode().split("\t")[0]))) <= 2 for line in lines
        )


def test_url_key_normalizes_url_and_reverses_host(table):
    expected_keys = {
        "https://user@WWW.Docs.Example.org:443/A/b?z=1&a=2#part": "org,example,docs)/A/b?a=2&z=1",
        "http://example.org:8080": "org,example:8080)/",
        "example.org?q": "org,example)/?q",
    }
    assert_rows_equal(
        table([(url,) for url in expected_keys], "url string").select(
            "url", url_key("url")
        ),
        expected_keys.items(),
    )


def test_rejects_truncated_record():
    with pytest.raises(ValueError):
        parse_record(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort\r\n\r\n")


@pytest.mark.parametrize("rows", [ROWS[:-1], []], ids=["odd rows", "no rows"])
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, table, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    table(rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert_query_matches_its_sql(spark, queries.archive_round_trip, str(tmp_path))


def test_invalid_output_path_fails_before_reading_pages(spark, tmp_path):
    (tmp_path / "file").touch()
    pages = spark.range(1).selectExpr(
        "id AS page_id", "'' AS url", "string(raise_error('read')) AS html"
    )
    with pytest.raises(OSError):
        warc.write_archive(pages, str(tmp_path / "file" / "archive"))
