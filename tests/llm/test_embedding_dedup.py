"""Tests for cover trees and embedding deduplication, checked against all-pairs cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    sort_rows,
    collect_sorted_rows,
    reference_components,
    with_conflicting_columns,
)
from tracegrid.llm import cover_tree
from tracegrid.llm.cover_tree import CoverTree, find_linked_nodes
from tracegrid.llm.embedding_dedup import (
    BlockSizes,
    find_near_duplicate_vectors,
    find_similar_pairs,
)
from tracegrid.llm.queries import embedding_duplicates, read_table

SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(count: int, width: int) -> np.ndarray:
    """Generate clustered vectors with varying noise levels. The first cluster holds about a third of them."""
    rng = np.random.default_rng(width)
    cluster_ids = np.where(np.arange(count) % 3 == 0, 0, rng.integers(40, size=count))
    noise_scale = rng.choice([0.01, 0.1, 0.2, 0.3, 0.6], size=(count, 1)) / np.sqrt(
        width
    )
    points = normalize(rng.normal(size=(40, width)))[
        cluster_ids
    ] + noise_scale * rng.normal(size=(count, width))
    return points * rng.uniform(0.1, 10, size=(count, 1))


def brute_force_links(
    vectors: np.ndarray, threshold: float = 0.95
) -> list[tuple[int, int]]:
    return list(
        zip(
            *np.nonzero(
                np.triu(normalize(vectors) @ normalize(vectors).T >= threshold, 1)
            )
        )
    )


def expected_rows(vectors: np.ndarray, ids: list[int]) -> list[tuple]:
    edges = [(ids[i], ids[j]) for i, j in brute_force_links(vectors)]
    degrees = Counter(node for edge in edges for node in edge)
    labels = reference_components(ids, edges)
    return [
        (vec_id, degrees[vec_id], labels[vec_id], labels[vec_id] == vec_id)
        for vec_id in ids
    ]


def tree_of(points: np.ndarray) -> CoverTree:
    return CoverTree.build(
        points, np.arange(len(points)), np.ones(len(points), np.int64)
    )


def test_tree_satisfies_nesting_and_covering_invariants():
    tree = tree_of(make_clustered_vectors(900, 4))
    for node in np.flatnonzero(tree.size > 1):
        children = tree.children(node)
        start = tree.start[node]
        assert (
            tree.start[children[0]] == start
            and tree.size[children].sum() == tree.size[node]
        )
        distances = np.linalg.norm(
            tree.points[start : start + tree.size[node]] - tree.points[start], axis=1
        )
        assert distances.max() == pytest.approx(tree.radius[node])
        assert (
            tree.radius[children].max() <= 2 ** np.ceil(np.log2(tree.radius[node])) / 2
        )


def test_tree_serialization_is_compact_and_lossless():
    vectors = make_clustered_vectors(500, 128).astype(np.float32)
    tree = tree_of(vectors)
    assert len(tree.to_bytes()) < 1.2 * vectors.nbytes
    assert all(map(np.array_equal, CoverTree.from_bytes(tree.to_bytes()), tree))


def test_links_dense_cluster_without_enumerating_pairs():
    tree = tree_of(1 + 0.01 * np.random.default_rng(0).normal(size=(2000, 16)))
    assert sum(len(nodes) for nodes, _ in find_linked_nodes(tree, tree, 0.95)) == 1


@pytest.mark.parametrize("shared_direction", [0.0, 1.2])
def test_sketches_prune_most_comparisons_of_unrelated_vectors(
    monkeypatch, shared_direction
):
    comparison_counts = []
    original_cosines = cover_tree._cosines

    def spy_cosines(*args):
        comparison_counts.append(len(args[-1]))
        return original_cosines(*args)

    monkeypatch.setattr(cover_tree, "_cosines", spy_cosines)
    left, right = map(
        tree_of, shared_direction + np.random.default_rng(0).normal(size=(2, 1000, 64))
    )
    assert not any(len(nodes) for nodes, _ in find_linked_nodes(left, right, 0.95))
    assert sum(comparison_counts) < 0.01 * 1000**2


@pytest.mark.parametrize(("width", "used"), [(64, 64), (64, 12), (1024, 1024)])
def test_sketches_have_no_false_negatives_at_threshold(width, used):
    """The cosine similarities lie just above or below the threshold, by a margin far too small for float32."""
    base, orthogonal = np.random.default_rng(used).normal(size=(2, 200, width)) * (
        np.arange(width) < used
    )
    base = normalize(base)
    orthogonal = normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    cosine = 0.999 + np.resize([1e-12, -1e-12], (200, 1))
    left = tree_of(base)
    right = tree_of(cosine * base + np.sqrt(1 - cosine**2) * orthogonal)
    left_nodes, right_nodes = map(
        np.concatenate, zip(*find_linked_nodes(left, right, 0.999))
    )
    pairs = zip(left.ids[left.start[left_nodes]], right.ids[right.start[right_nodes]])
    assert sorted(pairs) == [(row, row) for row in range(0, 200, 2)]


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"),
    [(3, 0.95, 60), (8, 0.8, 2000), (64, 0.95, 150)],
)
def test_similar_pairs_match_brute_force(spark, width, threshold, block_rows):
    vectors = make_clustered_vectors(700, width)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result_df = find_similar_pairs(
        df, threshold, BlockSizes(block=block_rows * width, sample=100 * width)
    )
    assert collect_sorted_rows(result_df) == brute_force_links(vectors, threshold)


@pytest.mark.parametrize("width", [4, 32])
def test_degrees_and_components_match_brute_force(spark, width):
    vectors = make_clustered_vectors(600, width)
    vectors = np.concatenate(
        [vectors, vectors[:40], 2 * vectors[:40], np.repeat(vectors[1:2], 200, axis=0)]
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result_df = find_near_duplicate_vectors(df, sizes=BlockSizes(block=100 * width))
    assert collect_sorted_rows(result_df) == expected_rows(
        vectors, list(range(len(vectors)))
    )


def test_handles_edge_case_vectors(spark, either_join):
    nan, inf = float("nan"), float("inf")
    isolated_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [nan, 1.0],
        [nan, 1.0],
        [inf, 0.0],
        [-1.0, 0.0],
    ]
    linked_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e290]),
        (22, [1e-320]),
        (23, [1.0, -0.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(isolated_vectors), *linked_rows, (None, [1.0, 0.0])], SCHEMA
    )
    df = with_conflicting_columns(df, "point", "copies", "n_links", "kept", "salt")
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [None, *range(len(isolated_vectors))]
    ]
    expected += [(vec_id, 4, 20, vec_id == 20) for vec_id, _ in linked_rows]
    assert collect_sorted_rows(find_near_duplicate_vectors(df)) == sort_rows(expected)
    assert find_near_duplicate_vectors(df.limit(0)).count() == 0


def test_query_matches_brute_force(spark, corpus_dir):
    ids, vectors = zip(
        *collect_sorted_rows(
            read_table(spark, corpus_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    assert collect_sorted_rows(
        embedding_duplicates(spark, corpus_dir)
    ) == expected_rows(np.array(vectors), list(ids))
