"""Conversions between Arrow batches and NumPy arrays, for code that runs inside tasks."""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def slices(count: int, batch_size: int) -> Iterator[slice]:
    """Yield consecutive slices over ``count`` items, each with at most ``batch_size`` items."""
    return (
        slice(start, min(start + batch_size, count))
        for start in range(0, count, batch_size)
    )


def chunk_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a string or binary array into chunks of about ``limit`` bytes, keeping each value intact."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // limit)) + 1
    return (
        values[start:end]
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    )


def split_text_chunks(text: bytes, separator: re.Pattern[bytes]) -> Iterator[bytes]:
    """Split text at the first ``separator`` after every ``SLICE_BYTES``, to avoid holding all its words in memory."""
    start = 0
    while start + SLICE_BYTES < len(text) and (
        match := separator.search(text, start + SLICE_BYTES)
    ):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


def iter_texts(texts: pa.Array) -> Iterator:
    """Yield texts as Python objects, converting one chunk at a time. Nulls become empty strings."""
    for chunk in chunk_by_bytes(texts):
        yield from chunk.fill_null("").to_pylist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the segments of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding those shorter than ``width``."""
    values = pc.list_flatten(vectors).to_numpy()
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix
