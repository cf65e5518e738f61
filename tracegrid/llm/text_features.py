"""Language-independent text quality features, computed over full texts."""

import re
import string
from collections.abc import Iterable
from math import log1p
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tracegrid.llm.arrays import SLICE_BYTES, iter_texts, slices, split_text_chunks

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = set(string.punctuation) - set(_PROSE_PUNCTUATION)
_CHAR_CLASSES = (string.ascii_uppercase, string.digits, _PROSE_PUNCTUATION, _SYMBOLS)
_BYTE_CLASSES = np.array(
    [
        [chr(value) in char_class for value in range(256)]
        for char_class in _CHAR_CLASSES
    ],
    np.float64,
)
_SHORT_WORD_BYTES = range(2, 4)
_WHITE_SPACE = re.compile(rb"\s")
_LINE_START = re.compile(rb"(?<=\n)|(?<=\r)(?!\n)")
_BIGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextFeatures(NamedTuple):
    """Log-scaled sizes, and ratios over a text's bytes, words, bigrams or lines."""

    word_count: float
    word_length: float
    line_length: float
    capitals: float
    digits: float
    prose_marks: float
    symbols: float
    short_words: float
    distinct_words: float
    distinct_word_pairs: float
    doubled_words: float
    distinct_lines: float


def _compute_hashes_and_lengths(
    batches: Iterable[list[bytes]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes and lengths of words or lines, holding only one batch of them in memory at a time."""
    hashes, lengths = [], []
    for batch in batches:
        hashes.append(
            np.fromiter(map(xxhash.xxh3_64_intdigest, batch), np.uint64, len(batch))
        )
        lengths.append(np.fromiter(map(len, batch), np.int32, len(batch)))
    return np.concatenate(hashes), np.concatenate(lengths)


def _distinct_ratio(hashes: np.ndarray) -> float:
    sorted_hashes = np.sort(hashes)
    return (
        len(sorted_hashes) - np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    ) / max(len(sorted_hashes), 1)


def _char_class_ratios(text: bytes) -> list[float]:
    data = np.frombuffer(text, np.uint8)
    counts = sum(
        (
            np.bincount(data[chunk], minlength=256)
            for chunk in slices(len(data), SLICE_BYTES)
        ),
        np.zeros(256),
    )
    return (_BYTE_CLASSES @ counts / max(len(text), 1)).tolist()


def compute_text_features(text: bytes) -> TextFeatures:
    """Compute the features of one UTF-8 text; all are 0 for empty text. Words and lines are compared by hash."""
    word_hashes, word_lengths = _compute_hashes_and_lengths(
        map(bytes.split, split_text_chunks(text, _WHITE_SPACE))
    )
    line_hashes, _ = _compute_hashes_and_lengths(
        map(bytes.splitlines, split_text_chunks(text, _LINE_START))
    )
    num_words = max(len(word_hashes), 1)
    num_bigrams = max(len(word_hashes) - 1, 1)
    num_lines = max(len(line_hashes), 1)
    return TextFeatures(
        log1p(len(word_hashes)),
        log1p(word_lengths.sum() / num_words),
        log1p(len(text) / num_lines),
        *_char_class_ratios(text),
        sum(np.count_nonzero(word_lengths == length) for length in _SHORT_WORD_BYTES)
        / num_words,
        _distinct_ratio(word_hashes),
        _distinct_ratio(word_hashes[:-1] * _BIGRAM_HASH_MULTIPLIER + word_hashes[1:]),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / num_bigrams,
        _distinct_ratio(line_hashes),
    )


def text_features(text: Column) -> Column:
    """Return each text's ``TextFeatures`` as an array of floats. Null is treated as empty text."""

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_text_features(text) for text in iter_texts(texts)],
            pa.list_(pa.float32()),
        )

    return extract_features(text.cast("binary"))
