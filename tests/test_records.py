"""Test reading valid and corrupt CSV files with multiline fields. All files and their defects are synthetic."""

import csv
import gzip
import io
import random
import re

import pytest

from tabulith.plans.posts.delivery import run_post_delivery
from tabulith.sources import files
from tabulith.sources.records import file_name, split_records
from tests.comparing import assert_rows_equal

SPECIAL_TOKENS = ['"', '"', ",", "\n", "\n", "\r\n", "\r", " ", "\\", "#", "a", "é😀"]
FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'

CSV_FILES = {
    "sound + whole.csv": 'post_id,full_text\r\n1,"a\r\n""b"", c"\r\n2,\r\n3,""\r\n3,""',
    "only a header.csv": "\nPOST_ID,full_text\n",
    "open.csv": 'post_id,full_text\n1,"fine\nso far"\n2,"never closed\n3,"next\nline"\n',
    "cut off.csv": 'post_id,full_text\n1,"the transfer\nstopped he',
    "two open.csv": 'post_id,full_text\n1,"a\n2,b\n3,"c\n',
    "long.csv": 'post_id,full_text\n1,"a\nb",x\n',
    "short.csv": "post_id,full_text\n1\n",
    "swapped.csv": "full_text,post_id\n1,2\n",
    "typo.csv": 'post_id,full_text\none,"a,b"\n',
    "nothing.csv": "",
    "notes.txt": '"',
}


@pytest.fixture
def tiny_tasks(settings):
    settings("spark.sql.files.maxPartitionBytes", "1500")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")


@pytest.fixture
def delivery(tmp_path) -> str:
    for name, content in CSV_FILES.items():
        (tmp_path / name).write_bytes(content.encode())
    return str(tmp_path)


def split_records_sequentially(content: str) -> list[tuple[int, str]]:
    """Split CSV text into (line number, record) pairs, as a sequential reference implementation.

    A line with an odd number of quotes is merged with all lines through the next such line,
    provided the result is a well-formed record.
    """
    lines = content.splitlines(keepends=True)
    records = []
    start = 0
    unbalanced_indices = [i for i, line in enumerate(lines) if line.count('"') % 2]
    next_unbalanced = dict(zip(unbalanced_indices, unbalanced_indices[1:]))
    while start < len(lines):
        end = next_unbalanced.get(start, start)
        if not re.fullmatch(
            rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*[\r\n]*",
            "".join(lines[start : end + 1]),
        ):
            end = start
        records.append((start + 1, "".join(lines[start : end + 1]).rstrip("\r\n")))
        start = end + 1
    return [(line_no, record) for line_no, record in records if record.strip(" ")]


def test_arbitrary_text_round_trips_across_file_splits(spark, tmp_path, tiny_tasks):
    rng = random.Random(0)
    rows = [
        (i, *["".join(rng.choices(SPECIAL_TOKENS, k=rng.randrange(9))) for _ in "ab"])
        for i in range(400)
    ]
    rows += [
        (400, "a line\n" * 900, None),
        *[(401, "\nboth lines could open or close\n", "")] * 99,
    ]
    for name, line_ending in {
        "unix.csv": "\n",
        "windows.csv": "\r\n",
        "old.csv.gz": "\r",
    }.items():
        buffer = io.StringIO()
        csv.writer(
            buffer, lineterminator=line_ending, quoting=csv.QUOTE_STRINGS
        ).writerows([("no", "a", "b"), *rows])
        content = buffer.getvalue().encode("utf-8-sig")
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    df = files.read_csv(
        spark,
        str(tmp_path),
        "no int, a string, b string",
        **files.PRESERVE_EMPTY_STRING_OPTIONS,
    )
    assert_rows_equal(df, rows * 3)


def test_split_records_matches_sequential_reference_on_random_input(
    spark, tmp_path, tiny_tasks
):
    rng, expected = random.Random(1), []
    for name, tokens in {
        "dense": SPECIAL_TOKENS,
        "sparse": [',"', '",', *["a\n"] * 30],
        "flips": ['"\n', "a\n"],
    }.items():
        content = "".join(rng.choices(tokens, k=2500))
        (tmp_path / name).write_bytes(content.encode())
        expected += [
            (name, *record, i == 0)
            for i, record in enumerate(split_records_sequentially(content))
        ]
    result = split_records(files.read_lines_with_metadata(spark, str(tmp_path)))
    numbered_df = result.with_line_numbers(result.rows)
    assert_rows_equal(
        numbered_df.select(file_name("file_path"), "line_no", "record", "is_header"),
        expected,
    )


def test_schema_is_inferred_from_all_records(spark, tmp_path, tiny_tasks):
    (tmp_path / "a.csv").write_text(
        ';"free\ntext";size\n' + '1;"a\nb";2\n' * 500 + '2;"";2.5\n'
    )
    df = files.read_csv(spark, str(tmp_path), sep=";")
    assert df.dtypes == [("_c0", "int"), ("free\ntext", "string"), ("size", "double")]
    assert_rows_equal(df, [*[(1, "a\nb", 2.0)] * 500, (2, None, 2.5)])


@pytest.mark.parametrize("schema", [None, "id int, text string"])
def test_unclosed_quote_raises_with_file_name_and_line_number(spark, tmp_path, schema):
    (tmp_path / "export.csv").write_text(
        "id,text\n" + "1,plain\n" * 10 + '2,"open\n' + "3,plain\n" * 990
    )
    with pytest.raises(
        files.CorruptFileError, match="export.csv is damaged: open_quote in line 12"
    ):
        files.read_csv(spark, str(tmp_path), schema)


@pytest.mark.parametrize(
    ("content", "schema", "fault"),
    [
        (b"id,town\n1,Bonn\n2,Frankfurt, Oder\n", None, "field_count in line 3"),
        (
            b'id,town\n1,"Bonn, Rhein"\n\n2',
            "id int, town string",
            "field_count in line 4",
        ),
        (b"town,id\nBonn,1\n", None, "wrong_header in line 1"),
        (
            b"id,town\r1,Bonn\r2,K\xf6ln\r",
            "id int, town string",
            "wrong_encoding in line 3",
        ),
        (b"id,town\r\n1,Orl\xe9\r\n2,Bonn\r\n", None, "wrong_encoding in line 2"),
    ],
)
def test_corrupt_file_raises_even_without_multiline_fields(
    spark, tmp_path, content, schema, fault
):
    (tmp_path / "a.csv").write_text("id,town\n7,Ulm\n")
    (tmp_path / "b.csv").write_bytes(content)
    with pytest.raises(
        files.CorruptFileError, match=f"b.csv is damaged: {fault}. Damaged files: 1"
    ):
        files.read_csv(spark, str(tmp_path), schema)


def test_files_without_multiline_fields_are_read_in_place(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ';town\r\n1;"Köln; ""Rhein"""\r\n\r\n', encoding="utf-8-sig", newline=""
    )
    (tmp_path / "b.csv").write_text(";town\n2;\n")
    df = files.read_csv(spark, str(tmp_path), sep=";")
    assert_rows_equal(df, [(1, 'Köln; "Rhein"'), (2, None)])
    assert sorted(path.rsplit("/", 1)[1] for path in df.inputFiles()) == [
        "a.csv",
        "b.csv",
    ]


@pytest.mark.parametrize("schema", [None, "no int, address string"])
def test_reads_multiline_fields_in_latin_1_without_header(
    spark, tmp_path, tiny_tasks, schema
):
    rows = [(i, f"Königstraße {i}\nOrlé") for i in range(200)]
    (tmp_path / "a.csv").write_text(
        "".join(f'{i},"{address}"\n' for i, address in rows), encoding="latin-1"
    )
    assert_rows_equal(
        files.read_csv(
            spark, str(tmp_path), schema, header=False, encoding="ISO-8859-1"
        ),
        rows,
    )


def test_nonstandard_dialect_requires_multiline_disabled(spark, tmp_path):
    (tmp_path / "a.csv").write_text('1,a 5" disk\n2,b\n')
    with pytest.raises(ValueError, match="comment need multiLine=False"):
        files.read_csv(spark, str(tmp_path), header=False, comment="#")
    with pytest.raises(files.CorruptFileError, match="open_quote in line 1"):
        files.read_csv(spark, str(tmp_path), header=False)
    assert_rows_equal(
        files.read_csv(spark, str(tmp_path), header=False, multiLine=False),
        [(1, 'a 5" disk'), (2, "b")],
    )


def test_delivery_rejects_entire_corrupt_files_and_is_idempotent(
    spark, delivery, store
):
    for _ in range(2):
        summary_df = run_post_delivery(spark, delivery, store.root)
    rejected = [
        ("open.csv", "open_quote", 4),
        ("cut off.csv", "open_quote", 2),
        ("two open.csv", "stray_quotes", 2),
        ("long.csv", "field_count", 2),
        ("short.csv", "field_count", 2),
        ("swapped.csv", "wrong_header", 1),
        ("typo.csv", "wrong_type", 2),
        ("nothing.csv", "empty", None),
    ]
    assert_rows_equal(store.read("refused_files"), rejected)
    loaded = [
        ("sound + whole.csv", None, 4, 1, 9),
        ("only a header.csv", None, 0, 0, 0),
    ]
    assert_rows_equal(
        summary_df, loaded + [(name, reason, 0, 0, 0) for name, reason, _ in rejected]
    )
    assert_rows_equal(
        store.read("delivered_posts").drop("file_name"),
        [(1, 'a\r\n"b", c'), (2, None), (3, ""), (3, "")],
    )


def test_strict_delivery_fails_before_publishing(spark, delivery, store):
    with pytest.raises(files.CorruptFileError, match="cut off.csv"):
        run_post_delivery(spark, delivery, store.root, strict=True)
    assert not store.has("delivered_posts")


def test_empty_delivery_returns_empty_summary(spark, tmp_path, store):
    assert (
        run_post_delivery(spark, str(tmp_path), store.root, strict=True).collect() == []
    )
