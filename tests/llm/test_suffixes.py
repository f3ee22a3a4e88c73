"""Tests for suffix arrays and the FM-index, checked against naive sorting and linear scans."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulith.llm import suffixes
from tabulith.llm.fm_index import PADDING, FMIndex

SEQUENCES = st.lists(st.sampled_from([1, 2, 3, 70_000]), max_size=200)
FAST_SETTINGS = settings(deadline=None, database=None, max_examples=150)


@FAST_SETTINGS
@given(SEQUENCES)
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffixes.build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_pointer_updates_within_a_round_preserve_sort_order(monkeypatch):
    monkeypatch.setattr(suffixes, "_PORTION", 5)
    text = b"abaababaabaab" * 40 + b"\0\0\0" + b"a" * 300
    suffix_array = suffixes.build_suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    prefixes = [
        text[start : start + 30]
        for start in suffixes.build_suffix_array(np.frombuffer(text, np.uint8), 30)
    ]
    assert prefixes == sorted(prefixes)


@FAST_SETTINGS
@given(
    SEQUENCES,
    st.lists(
        st.lists(st.sampled_from([1, 2, 3, 4, 70_000]), min_size=1, max_size=4),
        min_size=1,
    ),
)
def test_fm_index_finds_every_occurrence(symbols, phrases):
    padded = np.array([[PADDING] * (4 - len(phrase)) + phrase for phrase in phrases])
    matches = FMIndex(np.array(symbols, np.int64), sample_rate=5).find(padded)
    assert sorted(zip(*matches)) == [
        (phrase_id, start)
        for phrase_id, phrase in enumerate(phrases)
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]
