"""Tests for text features against a reference built on Python sets of words and lines."""

import tracemalloc
from itertools import pairwise
from math import log1p

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tracegrid.llm import arrays
from tracegrid.llm.text_features import compute_text_features


def distinct_ratio(items: list) -> float:
    return len(set(items)) / max(len(items), 1)


@settings(max_examples=300, deadline=None)
@given(
    text=st.text("abAé1.$  \r\n\x0b", max_size=40).map(str.encode),
    slice_bytes=st.integers(1, 9),
)
def test_features_are_independent_of_slice_size(text, slice_bytes):
    features = compute_text_features(text)
    words = text.split()
    assert features.word_count == log1p(len(words))
    assert features.distinct_words == distinct_ratio(words)
    assert features.distinct_word_pairs == distinct_ratio(list(pairwise(words)))
    assert features.distinct_lines == distinct_ratio(text.splitlines())
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "SLICE_BYTES", slice_bytes)
        assert compute_text_features(text) == features


def test_peak_memory_is_a_small_multiple_of_text_size():
    text = b" ".join(b"word%d" % number for number in range(500_000))
    tracemalloc.start()
    try:
        assert compute_text_features(text).distinct_words == 1
        assert tracemalloc.get_traced_memory()[1] < 5 * len(text)
    finally:
        tracemalloc.stop()
