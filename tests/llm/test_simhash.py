"""Tests for SimHash fingerprints, Hamming neighbour search and duplicate groups against brute-force references."""

import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    collect_sorted_rows,
    reference_components,
    with_conflicting_columns,
)
from tracegrid.llm import arrays, simhash
from tracegrid.llm.components import connected_components
from tracegrid.llm.queries import read_table, simhash_duplicates
from tracegrid.llm.simhash import (
    TreeSizes,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_texts,
    find_near_pairs,
)
from tracegrid.llm.vantage_tree import VantageTree, compute_tree_depth


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_pairs(fingerprints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    return list(
        zip(
            *np.nonzero(
                np.triu(
                    np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, 1
                )
            )
        )
    )


def make_skewed_fingerprints(count: int) -> np.ndarray:
    """Generate random fingerprints, chains of near-duplicates, and one dense cluster holding a third of the total."""
    rng = np.random.default_rng(5)
    fingerprints = [
        0,
        2**64 - 1,
        *rng.integers(2**64, size=count // 3, dtype=np.uint64).tolist(),
    ]
    while len(fingerprints) < count:
        parent = (
            fingerprints[2]
            if len(fingerprints) % 2
            else fingerprints[rng.integers(len(fingerprints))]
        )
        fingerprints.append(
            parent
            ^ sum(
                {1 << bit for bit in rng.integers(64, size=rng.integers(1, 5)).tolist()}
            )
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "a b c d",
        "É é\x0bÉ\x0cé",
        prose(1),
        "over and over " * 25_000,
    ]
    actual = collect_sorted_rows(
        make_documents(spark, texts).select("doc_id", fingerprint(F.col("text")))
    )
    assert [value % 2**64 for _, value in actual] == [
        reference_fingerprint(text) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    text=st.text("abcAé  \n\x0b\x1c\x85", max_size=40), slice_bytes=st.integers(1, 9)
)
def test_fingerprints_are_independent_of_slice_size(text, slice_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "SLICE_BYTES", slice_bytes)
        assert simhash._compute_fingerprint(
            text.encode(), 3
        ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("radius", "sizes"),
    [
        pytest.param(3, TreeSizes(), id="one shard"),
        pytest.param(
            3, TreeSizes(leaf=8, shard=100, task=400, sample=64), id="crowded shards"
        ),
        pytest.param(3, TreeSizes(leaf=8, shard=80, tree=200), id="forest"),
        pytest.param(6, TreeSizes(leaf=8, shard=400), id="wider radius"),
    ],
)
def test_near_pairs_are_exact_for_any_partitioning(spark, radius, sizes):
    fingerprints = make_skewed_fingerprints(1500)
    signed = fingerprints.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in [*signed, signed[0], None]], "fingerprint long"
    )
    expected = sorted(
        tuple(sorted((signed[i], signed[j])))
        for i, j in brute_force_pairs(fingerprints, radius)
    )
    assert len(expected) > 1000
    assert (
        collect_sorted_rows(find_near_pairs(fingerprints_df, radius, sizes)) == expected
    )


def test_triangle_inequality_prunes_most_leaves():
    fingerprints = np.random.default_rng(1).integers(2**64, size=2**15, dtype=np.uint64)
    tree = VantageTree(fingerprints, compute_tree_depth(len(fingerprints), 32))
    leaf_visits = sum(len(leaves) for _, leaves in tree.reach(fingerprints[:500], 3))
    assert leaf_visits < 0.2 * 500 * len(tree.leaves)


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = np.random.default_rng(2)
    chain = rng.permutation(300).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(400, 700)),
        (-5, 1000),
        (1000, -5),
        (7, 7),
    ]
    labels = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "left long, right long")
    )
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def test_query_matches_brute_force(spark, corpus_dir):
    ids, texts = zip(
        *collect_sorted_rows(
            read_table(spark, corpus_dir, "documents"), "doc_id", "text"
        )
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    labels = reference_components(
        ids,
        [
            (ids[a], ids[b])
            for a, b in brute_force_pairs(np.array(fingerprints, np.uint64), 3)
        ],
    )
    expected = [
        (doc_id, f"{value:016x}", labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, value in zip(ids, fingerprints)
    ]
    assert collect_sorted_rows(simhash_duplicates(spark, corpus_dir)) == expected


def test_duplicate_groups_merge_across_shards(spark):
    words = prose(3, 1500).split()
    texts = [" ".join(words[offset : offset + 1200]) for offset in range(0, 300, 4)] + [
        prose(seed) for seed in range(60)
    ]
    fingerprints = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    labels = reference_components(range(len(texts)), brute_force_pairs(fingerprints, 3))
    groups_df = find_near_duplicate_texts(
        make_documents(spark, texts), sizes=TreeSizes(leaf=4, shard=16, task=40)
    )
    assert len(set(labels.values())) < len(set(fingerprints.tolist())) - 10
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == sorted(
        labels.items()
    )


def test_deduplication_keeps_one_row_per_group_for_edge_case_rows(spark, either_join):
    texts = [None, "", prose(1), prose(1).replace(" ", "  "), prose(2)]
    extra_rows = [
        (4, prose(2)),
        (4, prose(3)),
        (None, prose(2)),
        (None, prose(4)),
        (None, prose(5)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, *extra_rows),
        "identity",
        "fingerprint",
        "kept",
        "row",
        "count",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (0, None),
        (2, prose(1)),
        (4, prose(2)),
        (4, prose(3)),
        (None, prose(4)),
        (None, prose(5)),
    ]
    assert sorted(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"), key=repr
    ) == sorted(expected, key=repr)
    assert drop_near_duplicates(docs.limit(0)).count() == 0
