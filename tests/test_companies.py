"""Tests for the company store, news views and report ingestion."""

import pytest
from tabulith.plans.companies import reports
from tests.comparing import assert_rows_equal


def test_pdf_ingestion_loads_or_flags_every_file(spark, tmp_path, store):
    def extract_pages(content: bytes) -> list[str]:
        return content.decode("ascii").split("\f")

    # Synthetic files: pages are separated by form feeds, and one file contains undecodable bytes.
    page_texts = {page_no: f"Page {page_no}" for page_no in range(1, 1003)}
    for name in ("our report.pdf", "stray.pdf"):
        (tmp_path / name).write_text("\f".join(page_texts.values()))
    (tmp_path / "torn.pdf").write_bytes(b"\xff")
    (tmp_path / "manifest.csv").write_text(
        'file_name,company\nour report.pdf,"a, inc."\ngone.pdf,b\ntorn.pdf,c\n'
    )

    company_by_file = {"our report.pdf": "a, inc.", "stray.pdf": None}
    expected = [
        (name, page_no, company, text)
        for name, company in company_by_file.items()
        for page_no, text in page_texts.items()
    ]
    assert_rows_equal(
        reports.run_pdf_intake(spark, str(tmp_path), store.root, extract_pages),
        expected,
    )
    errors = {
        name: error.partition(":")[0]
        for name, error in store.read("intake_problems").collect()
    }
    assert errors == {
        "gone.pdf": "missing file",
        "stray.pdf": "not in manifest",
        "torn.pdf": "UnicodeDecodeError",
    }
