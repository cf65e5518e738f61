"""Test tokenization against ``tokenizers``, bin packing against exhaustive search, and sequences by round trip."""

import json
from collections import Counter, defaultdict
from functools import cache
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tracegrid.llm.packing import assemble_sequences, pack_pieces
from tracegrid.llm.packing_plan import (
    BinGroup,
    best_fit_decreasing,
    reduce_by_dominance,
)
from tracegrid.llm.queries import (
    BYTE_TOKENIZER,
    packed_sequences,
    read_table,
    get_tokenizer_path,
)
from tracegrid.llm.tokens import TextEncoder, tokenize_and_chunk

CAPACITY = 30


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(get_tokenizer_path(BYTE_TOKENIZER))


@cache
def fewest_bins(lengths: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    if not lengths:
        return len(rooms)
    candidates = [
        (*rooms[:i], free_space - lengths[0], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, CAPACITY))
    ]
    return min(
        fewest_bins(lengths[1:], tuple(sorted(candidate)))
        for candidate in candidates
        if min(candidate) >= 0
    )


def contents(plan: list[BinGroup]) -> Counter[int]:
    return sum(
        (
            Counter({length: copies * group.count})
            for group in plan
            for length, copies in group.contents
        ),
        Counter(),
    )


def reference_pieces(
    tokenizer: Tokenizer, docs: list[tuple], capacity: int
) -> list[tuple]:
    pieces = []
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(token_ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return sort_rows(pieces)


def check_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Assert that sequence ids and piece offsets are contiguous, and return the length of each sequence."""
    sequence_lengths: dict[int, int] = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@settings(max_examples=300, deadline=None)
@given(text=st.text() | st.text("ast'l \n\t1.é\u00a0\x1c\x85"))
def test_tokens_match_reference_tokenizer(encoder, library, text):
    assert (
        encoder.encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


@settings(max_examples=300, deadline=None)
@given(
    text=st.lists(
        st.sampled_from(["<|endoftext|>", "<|", "|>", "endoftext", "'s", *"a1 \n"])
    ).map("".join)
)
def test_added_tokens_match_reference_tokenizer(encoder, library, text):
    assert (
        encoder.encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_added_token_with_lstrip_matches_reference_tokenizer(library, tmp_path):
    spec = json.loads(library.to_str())
    path = tmp_path / "tokenizer.json"
    text = "a  <|endoftext|>  b"
    spec["added_tokens"][0]["lstrip"] = True
    path.write_text(json.dumps(spec), encoding="utf-8")
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert (
        TextEncoder(str(path)).encode(text).tolist()
        == expected
        != library.encode(text).ids
    )


@settings(max_examples=400, deadline=None)
@given(
    lengths=st.lists(st.integers(1, CAPACITY), max_size=9)
    | st.lists(st.integers(6, 17), min_size=6, max_size=10)
)
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_bins, remaining = reduce_by_dominance(Counter(lengths), CAPACITY)
    assert contents(fixed_bins) + Counter(remaining) == Counter(lengths)
    assert all(group.free >= 0 for group in fixed_bins)
    n_remaining_bins = fewest_bins(
        tuple(sorted(Counter(remaining).elements(), reverse=True))
    )
    assert sum(group.count for group in fixed_bins) + n_remaining_bins == fewest_bins(
        tuple(sorted(lengths, reverse=True))
    )


def test_dominance_reduction_fixes_all_occurrences_of_singles_pairs_and_triples():
    fixed_bins, remaining = reduce_by_dominance(
        {99: 5, 70: 10**9, 30: 10**9, 50: 2, 26: 2, 23: 2}, 100
    )
    expected = [
        BinGroup(1, ((99, 1),), 5),
        BinGroup(0, ((70, 1), (30, 1)), 10**9),
        BinGroup(0, ((50, 2),), 1),
    ]
    assert fixed_bins[:3] == expected and remaining == {26: 2, 23: 2}
    assert reduce_by_dominance({45: 1, 30: 1, 20: 3}, 100)[0][0] == BinGroup(
        5, ((45, 1), (30, 1), (20, 1)), 1
    )


@settings(max_examples=200, deadline=None)
@given(lengths=st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free_space for free_space in rooms if free_space >= length),
            default=CAPACITY,
        )
        if best_fit < CAPACITY:
            rooms.remove(best_fit)
        rooms.append(best_fit - length)
    plan = best_fit_decreasing(Counter(lengths), CAPACITY)
    assert sorted(group.free for group in plan for _ in range(group.count)) == sorted(
        rooms
    )
    assert contents(plan) == Counter(lengths)


def test_edge_case_documents_round_trip_through_packing(
    spark, encoder, library, either_join
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(prose(n, 7 * n) for n in range(40)),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, (None, "twice"), (None, "twice")),
        "piece",
        "length",
        "ids",
    )
    pieces_df = with_conflicting_columns(
        tokenize_and_chunk(docs_df, encoder, 64, 0),
        "rank",
        "row",
        "block",
        "offset",
        "copies",
    )
    packed_df = pack_pieces(pieces_df, 64)
    expected = reference_pieces(
        library, collect_sorted_rows(docs_df, "doc_id", "text"), 64
    )
    assert (
        collect_sorted_rows(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    assert (
        max(
            check_sequence_lengths(
                collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
            )
        )
        == 64
    )

    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    ]
    assert sort_rows(unpacked) == sort_rows((piece[0], piece[4]) for piece in expected)
    assert pack_pieces(pieces_df.limit(0), 64).count() == 0


def test_encodes_very_long_whitespace_run(encoder, library):
    text = "a" + " " * 1_100_000 + "b"
    assert (
        encoder.encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 7, 1 + id * id % 50) AS length"
    )
    assert collect_sorted_rows(pack_pieces(pieces_df, 50)) == collect_sorted_rows(
        pack_pieces(pieces_df.repartition(5), 50)
    )
    with pytest.raises(ValueError, match="no length between"):
        pack_pieces(pieces_df, 40)


def test_query_packs_all_tokens_near_optimally(spark, corpus_dir, library):
    expected = reference_pieces(
        library,
        collect_sorted_rows(
            read_table(spark, corpus_dir, "documents"), "doc_id", "text"
        ),
        2048,
    )
    packed_df = packed_sequences(spark, corpus_dir)
    actual = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert actual == [(*piece[:4], crc32(piece[4])) for piece in expected]
    sequence_lengths = check_sequence_lengths(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    )
    assert (
        max(sequence_lengths) == 2048
        and len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 2048 + 1
    )
