"""Tests for bigram ranking. Terms are dictionary-encoded for the shuffle, and codes must never leak into the result."""

import math

import pytest

from tabulith.operators import words
from tests.comparing import assert_rows_equal

DOCUMENT_SCHEMA = "corpus string, ticker string, document string, statement_no int, terms array<string>"


def test_only_most_frequent_terms_are_encoded_and_codes_do_not_collide_with_terms(
    table, monkeypatch
):
    monkeypatch.setattr(words, "MAX_CODES", 3)
    rows = [(["first"] * 4 + ["second"] * 3,), (["third", "third", "001", "rare"],)]
    assert_rows_equal(
        words.build_term_codes(table(rows, "terms array<string>")),
        [("first", "000"), ("third", "002")],
    )
