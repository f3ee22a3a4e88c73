"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), as column expressions.

Each k-gram of tokens is hashed with a rolling hash, and the minimum of every sliding window of ``w``
hashes is selected as a fingerprint. Two texts that share ``k + w - 1`` consecutive tokens are therefore
guaranteed to share a fingerprint, while only about ``2 / (w + 1)`` of all hashes are kept.
"""

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_union,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from tabulith.functions import ColumnOrName, as_column
from tabulith.llm.frames import array_range, let

GRAM_TOKENS = 4
WINDOW_GRAMS = 8

# Thai, Lao, kana and Han are written without spaces, so each of their characters is a token.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u3040-\u9FFF"
TOKEN_PATTERN = rf"[^\x00-\x2F\x3A-\x60\x7B-\x7F{_UNSPACED_SCRIPT_RANGES}]{{1,32}}|[{_UNSPACED_SCRIPT_RANGES}]"

# Spark copies an array on every append, so the rolling hash is computed in chunks of this many k-grams.
_CHUNK_SIZE = 16


def compute_fingerprints(
    text: ColumnOrName, k: int = GRAM_TOKENS, w: int = WINDOW_GRAMS
) -> Column:
    """Return a text's fingerprints in order, as structs of a k-gram's 0-based token ``position`` and 64-bit ``hash``.

    Tokens are lower-cased words, so case, whitespace and ASCII punctuation are ignored. If several hashes
    tie for a window's minimum, the rightmost is selected. Fewer than ``k`` tokens form a single k-gram,
    and fewer than ``w`` k-grams form a single window. A null text or one with no tokens has no fingerprints.

    Each text is processed in full within its own row, regardless of length. Duplicate rows therefore get
    identical fingerprints, other columns have no effect, and an empty input produces an empty output.
    """
    if not 0 < k < 64 or w < 1:
        raise ValueError("k must be between 1 and 63, and w at least 1.")
    tokens = regexp_extract_all(
        lower(coalesce(as_column(text), lit(""))), lit(TOKEN_PATTERN), 0
    )
    hashes = let(
        transform(tokens, lambda token: xxhash64(token)),
        lambda token_hashes: rolling_hashes(token_hashes, k),
    )
    return let(hashes, lambda kgram_hashes: winnow(kgram_hashes, w))


def rolling_hashes(values: Column, k: int) -> Column:
    """Compute the cyclic polynomial rolling hash (Buzhash) of every ``k`` consecutive 64-bit values."""
    num_kgrams = _num_windows(values, k)

    def append_next_hash(acc: Column, outgoing_idx: Column) -> Column:
        delta = _rotate_left(values[outgoing_idx], k).bitwiseXOR(
            values[outgoing_idx + k]
        )
        return concat(
            acc, array(_rotate_left(element_at(acc, -1), 1).bitwiseXOR(delta))
        )

    def hash_chunk(start: Column) -> Column:
        terms = [
            _rotate_left(coalesce(get(values, start + j), lit(0)), k - 1 - j)
            for j in range(k)
        ]
        initial = array(functools.reduce(lambda acc, term: acc.bitwiseXOR(term), terms))
        return aggregate(
            array_range(start, least(start + _CHUNK_SIZE, num_kgrams) - 1),
            initial,
            append_next_hash,
        )

    return flatten(transform(array_range(0, num_kgrams, _CHUNK_SIZE), hash_chunk))


def winnow(hashes: Column, w: int) -> Column:
    """Return the position and value of each window's rightmost minimum hash, deduplicated by position."""

    def rightmost_argmin(start: Column) -> Column:
        # Avoid ``slice``, which would copy the whole array for every window.
        reversed_window = array(
            *[get(hashes, start + offset) for offset in reversed(range(w))]
        )
        return (
            start
            + w
            - let(
                reversed_window,
                lambda window: array_position(window, array_min(window)),
            ).cast("int")
        )

    positions = array_distinct(
        transform(array_range(0, _num_windows(hashes, w)), rightmost_argmin)
    )
    return transform(
        positions, lambda pos: struct(pos.alias("position"), hashes[pos].alias("hash"))
    )


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of the hashes in two fingerprint arrays, or 1 if both are empty."""
    left = as_column(left)["hash"]
    right = as_column(right)["hash"]
    intersection_size = size(array_intersect(left, right))
    union_size = size(array_union(left, right))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def matching_positions(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the first ``left`` and ``right`` position of each hash that occurs in both fingerprint arrays."""

    def find_matches(merged: Column) -> Column:
        def is_match(i: Column) -> Column:
            previous, current = merged[i - 1], merged[i]
            return (
                (previous["hash"] == current["hash"])
                & (previous["at"] < 0)
                & (current["at"] >= 0)
            )

        def to_position_pair(i: Column) -> Column:
            return struct(
                (-merged[i - 1]["at"] - 1).alias("left"), merged[i]["at"].alias("right")
            )

        return sort_array(
            transform(
                F.filter(array_range(1, size(merged)), is_match), to_position_pair
            )
        )

    # Encode left positions as -1, -2, ... so that sorting makes a hash's first left and first right positions adjacent.
    left_entries = transform(
        left,
        lambda fp: struct(fp["hash"].alias("hash"), (-fp["position"] - 1).alias("at")),
    )
    right_entries = transform(
        right, lambda fp: struct(fp["hash"].alias("hash"), fp["position"].alias("at"))
    )
    return let(sort_array(concat(left_entries, right_entries)), find_matches)


def _num_windows(values: Column, window_size: int) -> Column:
    """Count the sliding windows in an array. A non-empty array shorter than ``window_size`` counts as one window."""
    return greatest(size(values) - (window_size - 1), least(size(values), lit(1)))


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )
