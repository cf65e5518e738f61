"""SentencePiece BPE encoding and decoding on flat NumPy arrays.

A chunk of texts is split at boundaries that no piece can span, which mostly means before each word. The distinct words
are concatenated into one symbol array. Each merge round finds the best-ranked pair per word with a segmented minimum,
merges the leftmost such pair in all words at once, and compacts the array, until no mergeable pair remains.

Token ids are packed as byte strings of little-endian unsigned 32-bit integers, the format that trainers memory-map.
"""

import heapq
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tracegrid.llm.arrays import (
    SLICE_BYTES,
    chunk_by_bytes,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_text_chunks,
)
from tracegrid.llm.columns import text_or_empty
from tracegrid.llm.shipping import broadcast_model, limit_arrow_batch_size

_SPACE_MARKER = "▁"
_WORD_START = re.compile(f"(?<! )(?<!{_SPACE_MARKER}) (?=.)".encode(), re.DOTALL)
_NUM_CODE_POINTS = 0x110000
_NO_MERGE = np.iinfo(np.int32).max
# Vectorized merging takes one round per merge, so it is quadratic in word length. Longer words use a heap instead.
LONG_WORD_THRESHOLD = 256
_PROBE_TEXT = "  The ﬁrst  ＡÅ café,\t1234 internationalisation \U0001d11e\n "


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a BPE model with byte fallback and no normalisation.

    A symbol is a piece id or, for an out-of-vocabulary character, the vocabulary size plus its code point.
    """

    symbols: np.ndarray
    can_lead: np.ndarray
    can_follow: np.ndarray
    space_starts_words: bool
    pairs: pd.Index
    pair_ranks: np.ndarray
    pair_pieces: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    is_control: np.ndarray
    has_space: np.ndarray
    begin_id: int
    end_id: int

    @classmethod
    def load(cls, model_file: str) -> "PieceModel":
        """Load a ``.model`` file. Raises ``ValueError`` if the model type is unsupported."""
        processor = SentencePieceProcessor(model_file=model_file)
        pieces = [
            processor.id_to_piece(piece_id)
            for piece_id in range(processor.get_piece_size())
        ]
        byte_ids = [
            piece_id for piece_id in range(len(pieces)) if processor.is_byte(piece_id)
        ]
        if len(byte_ids) != 256:
            raise ValueError(f"{model_file} has no byte fallback.")
        is_control = np.array(
            [processor.is_control(piece_id) for piece_id in range(len(pieces))]
        )
        surfaces = {piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)}
        surfaces |= dict.fromkeys(np.flatnonzero(is_control).tolist(), b"")
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_id not in surfaces
        }
        surfaces |= {
            piece_id: piece.replace(_SPACE_MARKER, " ").encode()
            for piece, piece_id in vocab.items()
        }

        symbols = np.arange(len(pieces), len(pieces) + _NUM_CODE_POINTS, dtype=np.int32)
        characters = [piece for piece in vocab if len(piece) == 1]
        symbols[_to_code_points("".join(characters))] = [
            vocab[character] for character in characters
        ]
        can_lead, can_follow = np.zeros((2, _NUM_CODE_POINTS), bool)
        can_lead[_to_code_points("".join(piece[:-1] for piece in vocab))] = True
        can_follow[_to_code_points("".join(piece[1:] for piece in vocab))] = True
        merges = {
            vocab[piece[:split]] << 32 | vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in merges.values()],
            return_inverse=True,
        )[1]
        model = cls(
            symbols=symbols,
            can_lead=can_lead,
            can_follow=can_follow,
            space_starts_words=not any(
                _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in vocab
            ),
            pairs=pd.Index(list(merges)),
            pair_ranks=np.array([*ranks, _NO_MERGE], np.int32),
            pair_pieces=np.array([*merges.values(), -1], np.int32),
            byte_ids=np.array(byte_ids, np.int32),
            surfaces=pa.array(
                [surfaces[piece_id] for piece_id in range(len(pieces))],
                pa.large_binary(),
            ),
            is_control=is_control,
            has_space=np.array([piece.startswith(_SPACE_MARKER) for piece in pieces]),
            begin_id=processor.bos_id(),
            end_id=processor.eos_id(),
        )
        if np.frombuffer(
            model.encode([_PROBE_TEXT], marks=False)[0].as_py(), "<u4"
        ).tolist() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                f"{model_file} is not a BPE model that adds a leading space and leaves text unnormalised."
            )
        return model

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each symbol pair's index in the pair tables, or -1 (the trailing sentinel) if it cannot merge."""
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _merge_rounds(
        self, symbols: np.ndarray, word_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run vectorized merge rounds, yielding the symbols and word indices of fully merged words in each round."""
        pair_indices = self._find_pairs(symbols, np.roll(symbols, -1))
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            lengths = np.diff(starts, append=len(word_indices))
            pair_indices[starts - 1] = -1
            rank_keys = self.pair_ranks[pair_indices].astype(
                np.int64
            ) << 32 | np.arange(len(pair_indices))
            best_keys = np.minimum.reduceat(rank_keys, starts)
            can_merge = best_keys >> 32 != _NO_MERGE
            is_active = np.repeat(can_merge, lengths)
            yield symbols[~is_active], word_indices[~is_active]

            merge_positions = best_keys[can_merge] & 0xFFFFFFFF
            symbols[merge_positions] = self.pair_pieces[pair_indices[merge_positions]]
            is_active[merge_positions + 1] = False
            symbols = symbols[is_active]
            word_indices = word_indices[is_active]
            pair_indices = pair_indices[is_active]
            merge_positions += (
                lengths_to_offsets(lengths[can_merge] - 1)[:-1] - starts[can_merge]
            )
            changed = np.concatenate([merge_positions - 1, merge_positions])
            pair_indices[changed] = self._find_pairs(
                symbols[changed], symbols.take(changed + 1, mode="clip")
            )

    @cached_property
    def _merges(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(
                self.pairs.tolist(),
                zip(self.pair_ranks.tolist(), self.pair_pieces.tolist()),
            )
        )

    def _merge_long_word(self, symbols: list[int]) -> np.ndarray:
        """Merge one word in the same order as ``_merge_rounds``, using a heap keyed by rank and position."""
        merges, count = self._merges, len(symbols)
        symbols, next_pos, prev_pos = (
            [*symbols, -1],
            array("q", range(1, count + 1)),
            array("q", range(-1, count)),
        )

        def lookup_merge(left: int) -> tuple[int, int] | None:
            return merges.get(symbols[left] << 32 | symbols[next_pos[left]])

        heap = [
            merge[0] << 32 | left
            for left in range(count)
            if (merge := lookup_merge(left))
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if (merge := lookup_merge(left)) and merge[0] == rank:
                right = next_pos[left]
                symbols[left], symbols[right] = merge[1], -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for pos in (prev_pos[left], left):
                    if merge := lookup_merge(pos):
                        heapq.heappush(heap, merge[0] << 32 | pos)
        return np.array([symbol for symbol in symbols if symbol >= 0], np.int32)

    def _encode_words(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words, returning their token ids and the token count per word."""
        lengths = np.diff(offsets)
        symbols = self.symbols[code_points]
        word_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        is_short = np.repeat(lengths <= LONG_WORD_THRESHOLD, lengths)
        results = [
            (symbols[:0], word_indices[:0]),
            *self._merge_rounds(symbols[is_short], word_indices[is_short]),
        ]
        for word_index in np.flatnonzero(lengths > LONG_WORD_THRESHOLD):
            merged = self._merge_long_word(
                symbols[offsets[word_index] : offsets[word_index + 1]].tolist()
            )
            results.append((merged, np.full(len(merged), word_index, np.int32)))
        symbols, word_indices = map(np.concatenate, zip(*results))
        order = np.argsort(word_indices, kind="stable")
        symbols = symbols[order]
        word_indices = word_indices[order]

        vocab_size = len(self.surfaces)
        if (is_oov := symbols >= vocab_size).any():
            oov_code_points = symbols[is_oov] - vocab_size
            widths = np.ones(len(symbols), np.int64)
            widths[is_oov] += np.searchsorted(
                [0x80, 0x800, 0x10000], oov_code_points, side="right"
            )
            symbols = np.repeat(symbols, widths)
            word_indices = np.repeat(word_indices, widths)
            utf8_bytes = (
                oov_code_points.astype("<i4").tobytes().decode("utf-32-le").encode()
            )
            symbols[symbols >= vocab_size] = self.byte_ids[
                np.frombuffer(utf8_bytes, np.uint8)
            ]
        return symbols, np.bincount(word_indices, minlength=len(lengths))

    def encode(self, texts: list[str], marks: bool = True) -> pa.Array:
        """Encode each text as packed token ids, adding BOS and EOS tokens if ``marks`` is set."""
        prefixed_texts = [" " + text if text else "" for text in texts]
        code_points = _to_code_points(
            "".join(prefixed_texts).replace(" ", _SPACE_MARKER)
        )
        text_offsets = lengths_to_offsets([len(text) for text in prefixed_texts])
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~(
            self.can_lead[code_points[:-1]] & self.can_follow[code_points[1:]]
        )
        if self.space_starts_words:
            is_space = code_points == ord(_SPACE_MARKER)
            is_boundary[1:-1] |= is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary_array(code_points, boundaries).dictionary_encode()
        word_bytes, offsets = flatten_bytes(words.dictionary)
        word_token_ids, counts = self._encode_words(
            word_bytes.view("<i4"), offsets // 4
        )
        word_indices = words.indices.to_numpy()
        ids = word_token_ids[
            concat_ranges(
                lengths_to_offsets(counts)[word_indices], counts[word_indices]
            )
        ]
        id_offsets = lengths_to_offsets(counts[word_indices])[
            np.searchsorted(boundaries, text_offsets)
        ]
        if marks:
            ids = np.insert(
                ids,
                np.repeat(id_offsets, 2)[1:-1],
                np.tile([self.begin_id, self.end_id], len(texts)),
            )
            id_offsets += 2 * np.arange(len(id_offsets))
        return to_binary_array(ids.astype("<u4"), id_offsets)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        data, id_offsets = flatten_bytes(packed_ids.fill_null(b""))
        ids = data.view("<u4")
        id_offsets = id_offsets // 4
        text_bytes, offsets = flatten_bytes(self.surfaces.take(ids))
        non_control_positions = np.append(
            np.flatnonzero(~self.is_control[ids]), len(ids)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, id_offsets[:-1])
        ]
        first_positions = first_positions[first_positions < id_offsets[1:]]
        prefix_offsets = offsets[first_positions[self.has_space[ids[first_positions]]]]
        text_offsets = offsets[id_offsets] - np.searchsorted(
            prefix_offsets, offsets[id_offsets]
        )
        texts = to_binary_array(np.delete(text_bytes, prefix_offsets), text_offsets)
        try:
            return pc.cast(texts, pa.large_string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [re.sub("[\udc80-\udcff]", "�", text) for text in escaped],
                pa.large_string(),
            )


def _encode_in_chunks(model: PieceModel, text: bytes, marks: bool) -> bytes:
    """Encode a long text in chunks split at word-initial spaces, which encoding restores as each chunk's prefix."""
    chunks = (
        chunk.decode(errors="replace") for chunk in split_text_chunks(text, _WORD_START)
    )
    ids = [model.encode([chunk], marks=False)[0].as_py() for chunk in chunks]
    bos, eos = (
        token_id.to_bytes(4, "little") for token_id in (model.begin_id, model.end_id)
    )
    return b"".join([bos, *ids, eos] if marks else ids)


def _encode_texts(
    model: PieceModel, texts: pa.Array, marks: bool = True
) -> Iterator[pa.Array]:
    for chunk in chunk_by_bytes(texts):
        for is_long, group in groupby(
            chunk.to_pylist(), lambda text: len(text) > SLICE_BYTES
        ):
            if is_long and model.space_starts_words:
                yield pa.array(
                    [_encode_in_chunks(model, text, marks) for text in group],
                    pa.large_binary(),
                )
            else:
                yield model.encode(
                    [text.decode(errors="replace") for text in group], marks
                )


def encode_documents(
    docs: DataFrame, model: PieceModel, marks: bool = True
) -> DataFrame:
    """Tokenize each full ``text`` into packed token ``ids`` that match the sentencepiece library's output.

    If ``marks`` is set, BOS and EOS tokens are added. Null text is treated as empty, and invalid UTF-8 as U+FFFD.
    Rows are processed independently, without a shuffle. An existing ``ids`` column is replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(_encode_texts(model_broadcast.value, texts, marks))
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses its result.
    return docs.withColumn(
        "ids", encode.asNondeterministic()(text_or_empty().cast("binary"))
    )


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the packed ``ids`` into ``text``, adding or replacing that column. Null ids decode to an empty string."""
    model_broadcast = broadcast_model(encoded_df.sparkSession, model)

    @F.arrow_udf("string")
    def decode(packed_ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model_broadcast.value.decode(chunk)
                for chunk in chunk_by_bytes(packed_ids)
            ]
        )

    return encoded_df.withColumn("text", decode("ids"))


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode and decode in the same worker, returning ``doc_id``, ``ids`` with BOS and EOS, and the decoded ``text``.

    Nulls and invalid UTF-8 are handled as in ``encode_documents``. Other columns are ignored, and empty input returns
    an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for ids in _encode_texts(model_broadcast.value, batch["text"]):
                doc_ids = batch["doc_id"].slice(offset, len(ids))
                texts = model_broadcast.value.decode(ids)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "ids": ids.cast(pa.binary()),
                        "text": texts.cast(pa.utf8()),
                    }
                )
                offset += len(ids)

    input_df = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    return input_df.mapInArrow(
        encode_and_decode, f"doc_id {input_df.dtypes[0][1]}, ids binary, text string"
    )
