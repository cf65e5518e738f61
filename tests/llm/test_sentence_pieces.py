"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tracegrid.llm import arrays, sentence_pieces
from tracegrid.llm.queries import (
    SENTENCEPIECE_MODEL,
    read_table,
    sentencepiece_round_trip,
    get_tokenizer_path,
)
from tracegrid.llm.sentence_pieces import (
    LONG_WORD_THRESHOLD,
    PieceModel,
    decode_documents,
    encode_documents,
    round_trip,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(get_tokenizer_path(SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL), add_bos=True, add_eos=True
    )


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.text("aeilnst ▁\r\n.-=1é漢😀", max_size=80),
        min_size=1,
        max_size=6,
    )
)
def test_encode_and_decode_match_library(model, library, texts):
    expected = library.encode(texts)
    encoded = model.encode(texts)
    assert encoded.to_pylist() == [packed(ids) for ids in expected]
    assert model.decode(encoded).to_pylist() == library.decode(expected)


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(st.text("aehnt   ▁\r\n.é😀", max_size=40), min_size=1, max_size=4),
    slice_bytes=st.integers(1, 9),
)
def test_token_ids_are_independent_of_slice_size(model, library, texts, slice_bytes):
    with pytest.MonkeyPatch.context() as patch:
        for module in (arrays, sentence_pieces):
            patch.setattr(module, "SLICE_BYTES", slice_bytes)
        encoded = pa.concat_arrays(
            list(sentence_pieces._encode_texts(model, pa.array(texts, pa.binary())))
        )
    assert encoded.to_pylist() == [packed(ids) for ids in library.encode(texts)]


@pytest.mark.parametrize(
    "length",
    [17, LONG_WORD_THRESHOLD - 1, LONG_WORD_THRESHOLD, LONG_WORD_THRESHOLD + 1, 20_000],
)
def test_long_words_and_ties_merge_leftmost_first(model, library, length):
    texts = [
        (unit * length)[:length]
        for unit in ("a", " ", "-", "ab", "the", "".join(filter(str.isalpha, prose(1))))
    ]
    assert model.encode(texts).to_pylist() == [
        packed(ids) for ids in library.encode(texts)
    ]


def test_decoding_non_canonical_id_sequences_matches_library(model, library):
    id_sequences = [
        [],
        [0],
        [0, 264],
        [1, 1, 264, 2, 264],
        [35, 264],
        [229, 153],
        [229, 153, 264],
        [258, 258],
        [28705, 264],
    ]
    assert model.decode(pa.array(map(packed, id_sequences))).to_pylist() == [
        library.decode(ids) for ids in id_sequences
    ]


def test_round_trip_handles_edge_case_rows_and_preserves_columns(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, prose(2, 250_000)]
    docs = with_conflicting_columns(
        make_documents(spark, texts, (None, "twice"), (None, "twice")), "ids"
    )
    decoded_df = decode_documents(encode_documents(docs, model), model)
    expected = [library.encode(text or "") for text in ["twice", "twice", *texts]]
    assert decoded_df.columns == docs.columns
    assert [
        row[1:] for row in collect_sorted_rows(decoded_df, "doc_id", "ids", "text")
    ] == [(packed(ids), library.decode(ids)) for ids in expected]
    assert collect_sorted_rows(round_trip(docs, model)) == collect_sorted_rows(
        decoded_df, "doc_id", "ids", "text"
    )
    assert (
        decode_documents(encode_documents(docs.limit(0), model), model).collect() == []
    )


def test_query_matches_library(spark, corpus_dir, library):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    ):
        ids = library.encode(text)
        digests = (
            sha256(data).hexdigest()
            for data in (packed(ids), library.decode(ids).encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(sentencepiece_round_trip(spark, corpus_dir)) == expected
