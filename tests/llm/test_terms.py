"""Tests for document frequencies of terms and stems against a naive per-document count."""

import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tracegrid.llm import terms
from tracegrid.llm.terms import WORD, document_counts, stem, build_word_char_mask


def test_word_char_mask_matches_word_regex():
    matched = "".join(WORD.findall("".join(map(chr, range(sys.maxunicode + 1)))))
    assert np.flatnonzero(build_word_char_mask()).tolist() == list(map(ord, matched))


@settings(max_examples=150, deadline=None)
@given(
    texts=st.lists(st.none() | st.text() | st.text("aAbΣİ_1😀 *\x00"), max_size=6),
    slice_bytes=st.integers(1, 30),
)
def test_terms_and_stems_are_counted_once_per_document(texts, slice_bytes):
    expected, actual = Counter(), Counter()
    for text in texts:
        words = {word.lower() for word in WORD.findall(text or "")}
        expected.update(words | set(map(stem, words)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(terms, "SLICE_BYTES", slice_bytes)
        for counts in document_counts(
            iter([pa.record_batch({"text": pa.array(texts, pa.string())})])
        ):
            actual.update({row["term"]: row["documents"] for row in counts.to_pylist()})
    assert actual == expected
