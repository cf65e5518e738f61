"""Locate terms (lowercased words) in texts and compute document frequencies for terms and stems."""

import re
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tracegrid.llm.arrays import (
    SLICE_BYTES,
    chunk_by_bytes,
    to_binary_array,
    lengths_to_offsets,
)

WORD = re.compile(r"\w+")
STEM_LENGTH = 3
_COUNTS_BATCH_SIZE = 200_000


def stem(word: str) -> str:
    """Return the word's prefix followed by ``*``, so that a stem never collides with a word."""
    return word[:STEM_LENGTH] + "*"


def build_word_char_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, of the characters that ``WORD`` matches."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    return np.strings.isalnum(characters) | (characters == "_")


def _compact_text(text: str) -> str:
    """Deduplicate the words of a very long text; return shorter texts unchanged."""
    return (
        text
        if len(text) <= SLICE_BYTES
        else " ".join(set(map(re.Match.group, WORD.finditer(text))))
    )


def _tokenize_words(
    texts: list[str], word_char_mask: np.ndarray
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the distinct words in the texts, plus the word index and text index of each occurrence."""
    joined = " ".join([*texts, ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    in_word = word_char_mask.take(code_points)
    spans = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2)
    words = to_binary_array(
        code_points[in_word], lengths_to_offsets(spans[:, 1] - spans[:, 0])
    ).dictionary_encode()
    word_indices = words.indices.to_numpy()
    span_indices = np.empty(len(words.dictionary), np.int64)
    span_indices[word_indices] = np.arange(len(word_indices))
    word_offsets = np.searchsorted(
        spans[:, 0], lengths_to_offsets([len(text) + 1 for text in texts])
    )
    text_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    return (
        [joined[start:end] for start, end in zip(*spans[span_indices].T.tolist())],
        word_indices,
        text_indices,
    )


def locate_terms(
    texts: list[str],
    term_filter: Callable[[list[str]], np.ndarray],
    word_char_mask: np.ndarray,
) -> Iterator[tuple[int, str, int, int]]:
    """Yield ``(text_index, term, start, end)`` for every occurrence of a term that passes ``term_filter``."""
    words, word_indices, text_indices = _tokenize_words(
        list(map(_compact_text, texts)), word_char_mask
    )
    is_match = term_filter(list(map(str.lower, words)))
    matched_words = {words[word_index] for word_index in np.flatnonzero(is_match)}
    for text_index in np.unique(text_indices[is_match[word_indices]]).tolist():
        yield from (
            (text_index, match[0].lower(), *match.span())
            for match in WORD.finditer(texts[text_index])
            if match[0] in matched_words
        )


def _count_terms_per_slice(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield document frequencies per chunk of texts. Only a chunk's distinct words become Python objects."""
    word_char_mask = build_word_char_mask()
    for batch in batches:
        for texts in chunk_by_bytes(batch["text"]):
            words, word_indices, text_indices = _tokenize_words(
                list(map(_compact_text, texts.fill_null("").to_pylist())),
                word_char_mask,
            )
            terms = list(map(str.lower, words))
            for tokens in (terms, list(map(stem, terms))):
                encoded_tokens = pa.array(tokens, pa.string()).dictionary_encode()
                occurrences = np.sort(
                    text_indices << 32 | encoded_tokens.indices.to_numpy()[word_indices]
                )
                deduplicated_indices = (
                    occurrences[np.diff(occurrences, prepend=-1) > 0] & 0xFFFFFFFF
                )
                yield pa.record_batch(
                    {
                        "term": encoded_tokens.dictionary,
                        "documents": np.bincount(deduplicated_indices),
                    }
                )


def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies ``(term, documents)`` for each term and stem in the ``text`` column.

    Counts are pre-aggregated within the task, using bounded memory.
    """
    buffer: list[pa.RecordBatch] = []
    for counts in _count_terms_per_slice(batches):
        grouped = pa.Table.from_batches([*buffer, counts]).group_by(
            "term", use_threads=False
        )
        buffer = (
            grouped.aggregate([("documents", "sum")])
            .rename_columns(counts.schema.names)
            .to_batches()
        )
        if sum(map(len, buffer)) >= _COUNTS_BATCH_SIZE:
            yield from buffer
            buffer = []
    yield from buffer
