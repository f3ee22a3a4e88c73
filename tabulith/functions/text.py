"""Text cleaning, splitting and tokenisation.

In these patterns ``\\s`` matches ASCII whitespace (code points 9 to 13 and 32), and ``\\d`` and ``\\w``
are also ASCII-only. Every pattern runs in linear time in the length of the text.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_remove,
    btrim,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    zip_with,
)

from tabulith.functions import ColumnOrName, as_column

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# Loosely matches URLs and email addresses. The lookbehind anchors the match to the start of a run
# of URL characters, which finds the same matches without rescanning long runs.
_URL_PATTERN = r"(?<![A-Za-z0-9./?:@_=#-])[A-Za-z0-9./?:@_=#-]+\.[A-Za-z]{2,6}[A-Za-z0-9.&/?:@_=#-]*"


def _apply_replacements(text: ColumnOrName, *rules: tuple[str, str]) -> Column:
    text = as_column(text)
    for pattern, replacement in rules:
        text = regexp_replace(text, pattern, replacement)
    return text


def _matches(text: ColumnOrName, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim tabs and line breaks as well as spaces."""
    return btrim(text, lit(ASCII_WHITESPACE))


def keep_printable_ascii(text: ColumnOrName) -> Column:
    """Remove everything except printable ASCII characters and whitespace."""
    return _apply_replacements(text, (r"[^\x09-\x0d\x20-\x7e]+", ""))


def strip_tags(html: ColumnOrName) -> Column:
    """Remove HTML tags, i.e. each span from ``<`` to the next ``>`` on the same line."""
    # The second alternative consumes the rest of a line with no closing bracket and leaves it unchanged.
    return _apply_replacements(html, (r"<[^>\n]*+>|(<[^>\n]*+)", "$1"))


def clean_post(text: ColumnOrName) -> Column:
    """Remove mentions, hash signs, ``RT`` markers and URLs, then replace all other symbols with spaces."""
    return _apply_replacements(
        text,
        (r"@[A-Za-z0-9]+|#", ""),
        (r"(?<!\w)RT\s+", ""),
        (r"https?://\S+", ""),
        (r"[^A-Za-z0-9 \t]", " "),
    )


def first_matching_phrase_index(text: ColumnOrName, phrases: Sequence[str]) -> Column:
    """Return the 1-based index of the first entry in ``phrases`` with a whole-word match in the text, or null.

    Matching is ASCII case-insensitive. The text is scanned once, regardless of the number of phrases.
    """
    first_chars = re.escape("".join(sorted({phrase[0] for phrase in phrases})))
    pattern = rf"(?i)(?=[{first_chars}])(?<!\w)(?=({'|'.join(map(re.escape, phrases))})(?!\w))."
    phrase_array = lit([phrase.lower() for phrase in phrases])
    matches = regexp_extract_all(text, lit(pattern), 1)
    return array_min(
        transform(matches, lambda phrase: array_position(phrase_array, lower(phrase)))
    ).cast("int")


def split_paragraphs(text: ColumnOrName) -> Column:
    """Split hard-wrapped text at each line break after a full stop, unless the next line is indented."""
    return split(text, r"\n(?<=\.\n)(?! )")


def clean_paragraph(text: ColumnOrName) -> Column:
    """Unwrap a paragraph's lines and strip page numbers, long numbers, URLs and extra whitespace."""
    without_page_number = trim_whitespace(_apply_replacements(text, (r"\A\s?\d+", "")))
    cleaned = _apply_replacements(
        without_page_number,
        (r"\s?-\s?", "-"),
        (r"\s(?=[,:;.])", ""),
        (r"\d{5,}", " "),
        (_URL_PATTERN, " "),
        (r"\s{2,}|[\x09-\x0d]", " "),
    )
    return trim(cleaned)


def split_sentences(text: ColumnOrName) -> Column:
    """Split cleaned text at each space that follows ``.``, ``!`` or ``?``."""
    return split(text, r" (?<=[.!?] )")


def split_nonempty_lines(text: ColumnOrName) -> Column:
    """Split text into lines, trimming surrounding spaces and dropping empty lines."""
    return array_remove(transform(split(text, "\n"), lambda line: trim(line)), "")


def tokenize_whitespace(text: ColumnOrName) -> Column:
    """Split text into tokens on whitespace, keeping punctuation."""
    return _matches(text, r"\S+")


def tokenize_ascii(text: ColumnOrName, min_length: int = 1) -> Column:
    """Extract tokens of at least ``min_length`` consecutive ASCII letters."""
    return _matches(text, rf"[A-Za-z]{{{min_length},}}")


def tokenize_unicode(text: ColumnOrName, min_length: int = 1) -> Column:
    """Extract tokens of at least ``min_length`` consecutive Unicode letters, numbers or underscores."""
    return _matches(text, rf"[\p{{L}}\p{{N}}_]{{{min_length},}}")


def bigrams(tokens: ColumnOrName) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""
    n_bigrams = greatest(size(tokens) - 1, lit(0))
    return zip_with(
        F.slice(tokens, 1, n_bigrams),
        F.slice(tokens, 2, n_bigrams),
        lambda a, b: concat_ws(" ", a, b),
    )
