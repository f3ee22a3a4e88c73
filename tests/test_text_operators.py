"""Edge-case tests for word lookups, page reflow and term vectors."""

import random
import re

import pytest
from tabulith.operators.words import remove_words, replace_words
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize("max_broadcast_bytes", [100, 1])
def test_replace_words_gives_same_result_for_broadcast_and_join(
    table, max_broadcast_bytes
):
    df = table(
        [(1, ["we", "ran", "far", "ran"]), (2, []), (3, ["we"])],
        "id int, words array<string>",
    )
    replacements_df = table(
        [("we", None), ("ran", "run")], "word string, replacement string"
    )
    result_df = replace_words(df, ["id"], "words", replacements_df, max_broadcast_bytes)
    assert_rows_equal(result_df, [(1, ["run", "far", "run"]), (2, []), (3, [])])


@pytest.mark.parametrize("max_inline_words", [100, 1])
def test_remove_words_gives_same_result_above_and_below_inline_limit(
    table, max_inline_words
):
    df = table(
        [(1, ["a", "far", "the", "far"]), (2, ["a"])], "id int, words array<string>"
    )
    stopwords_df = table([("a",), ("the",)], "word string")
    assert_rows_equal(
        remove_words(df, ["id"], "words", stopwords_df, max_inline_words),
        [(1, ["far", "far"]), (2, [])],
    )


def test_replace_words_with_empty_lookup_is_noop(table):
    df = table([(1, ["a"])], "id int, words array<string>")
    assert_rows_equal(
        replace_words(
            df, ["id"], "words", table([], "word string, replacement string")
        ),
        [(1, ["a"])],
    )
