"""Byte-level BPE tokenization of documents, split into chunks that fit a training sequence."""

import json
from collections.abc import Iterator
from contextlib import suppress
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tracegrid.llm.arrays import (
    chunk_by_bytes,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from tracegrid.llm.columns import text_or_empty
from tracegrid.llm.shipping import broadcast_model, limit_arrow_batch_size

# The byte-level pre-tokenizer regex, with possessive quantifiers where they cannot change a match.
_PRETOKENIZE_PATTERN = (
    r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
)


def _build_byte_decoder() -> dict[int, int]:
    """Map vocabulary code points to bytes: printable bytes map to themselves, the rest are numbered from 256."""
    printable = [
        value for value in range(256) if chr(value).isprintable() and value != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, 256))


def _added_tokens_match_verbatim(added_tokens: list[dict]) -> bool:
    """Return whether every added token matches its exact text in any context and is not a prefix of another."""
    contents = sorted(token["content"] for token in added_tokens)
    has_match_flags = any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word")
    )
    return not has_match_flags and not any(
        later.startswith(earlier) for earlier, later in pairwise(contents)
    )


def _extract_merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless this is a plain byte-level BPE with ids in merge order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_plain
        or spec["normalizer"]
        or model["type"] != "BPE"
        or not _added_tokens_match_verbatim(spec["added_tokens"])
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)):
        return None
    byte_decoder = _build_byte_decoder()
    added_tokens = {token["content"] for token in spec["added_tokens"]}
    vocabulary = (
        entry for entry in model["vocab"].items() if entry[0] not in added_tokens
    )
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocabulary
    }


class TextEncoder:
    """Encodes text using a ``tokenizers`` JSON file, without inserting special tokens, padding or truncating.

    A plain byte-level BPE runs on tiktoken, which produces the same ids about three times as fast and with far less
    memory. Other vocabularies, and texts that tiktoken cannot split, fall back to the ``tokenizers`` library.
    """

    def __init__(self, tokenizer_path: str) -> None:
        spec = json.loads(Path(tokenizer_path).read_text(encoding="utf-8")) | {
            "padding": None,
            "truncation": None,
        }
        self._spec = json.dumps(spec)
        self._ranks = _extract_merge_ranks(spec)
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self._spec)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a text. Added tokens that appear in the text are encoded as their own ids."""
        if self._ranks:
            # tiktoken's regex engine fails on about a million consecutive spaces.
            with suppress(ValueError):
                return self._fast.encode_to_numpy(text, allowed_special="all")
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def tokenize_and_chunk(
    docs: DataFrame, encoder: TextEncoder, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize documents ``(doc_id, text)``, append ``eos_id``, and split into chunks of up to ``max_length`` tokens.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Only a document's first chunk can be shorter than ``max_length``.
    A null or empty text yields only ``eos_id``. Duplicate rows yield duplicate chunks, and other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)
    eos = np.array([eos_id], np.uint32)

    def build_chunks(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        encoded = [
            broadcast_encoder.value.encode(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        token_counts = np.array([len(ids) + 1 for ids in encoded])
        chunk_counts = -(-token_counts // max_length)
        doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        end = (
            token_counts[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * max_length
        )
        length = np.minimum(end, max_length)
        ids = np.concatenate([part for ids in encoded for part in (ids, eos)]).astype(
            "<u4", copy=False
        )
        columns = [
            doc_ids.take(doc_idx),
            chunk_idx.astype(np.int32),
            end - length,
            length,
        ]
        return pa.record_batch(
            [
                *columns,
                to_binary_array(ids, lengths_to_offsets(length)).cast(texts.type),
            ],
            names=column_names,
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in chunk_by_bytes(batch["text"]):
                yield build_chunks(batch["doc_id"][offset:], texts)
                offset += len(texts)

    input_df = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    column_names = ["doc_id", "piece", "start", "length", "ids"]
    return input_df.mapInArrow(
        tokenize_partition,
        f"doc_id {input_df.dtypes[0][1]}, piece int, start long, length long, ids binary",
    )
