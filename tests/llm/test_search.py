"""Tests for top-k inner product search against a brute-force reference."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_sorted_rows, with_conflicting_columns
from tracegrid.llm import norm_buckets
from tracegrid.llm.norm_buckets import MAX_SCORE, NO_SCORE, Vectors, search_buckets
from tracegrid.llm.queries import get_reference_sql, top_inner_products
from tracegrid.llm.search import TileSizes, quantise, top_k_inner_products

SCHEMA = "vec_id long, vector array<long>"


def make_integer_vectors(count: int, width: int, spread: float) -> np.ndarray:
    """Generate integer vectors with varying norms. Some are zero and about a third are identical."""
    rng = np.random.default_rng(width)
    directions = rng.normal(size=(count, width))
    scales = (
        500
        * rng.lognormal(0, spread, size=(count, 1))
        / np.linalg.norm(directions, axis=1, keepdims=True)
    )
    vectors = (directions * scales).astype(np.int64)
    vectors[1::3], vectors[::50] = vectors[1], 0
    return vectors


def brute_force_top_k(
    vectors: np.ndarray, query_ids: range, k: int, exclude_self: bool
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = enumerate(
            (vectors @ vectors[query_id]).clip(-MAX_SCORE, MAX_SCORE).tolist()
        )
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in scores
            if vec_id != query_id or not exclude_self
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(
    ("width", "spread", "skip_own"), [(2, 0.01, True), (5, 1.5, False), (64, 0.3, True)]
)
def test_search_is_exact_across_shards_and_blocks(spark, width, spread, skip_own):
    vectors = make_integer_vectors(1200, width, spread)
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    sizes = TileSizes(shard=300, block=70 * width, bucket=100)
    top_k_df = top_k_inner_products(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 5, skip_own, sizes
    )
    assert collect_sorted_rows(top_k_df) == brute_force_top_k(
        vectors, range(0, 1200, 7), 5, skip_own
    )


@pytest.mark.parametrize(
    ("width", "spread", "uses_coordinates"), [(3, 0.001, True), (64, 2.0, False)]
)
def test_pruning_skips_most_inner_products(
    monkeypatch, width, spread, uses_coordinates
):
    candidate_counts = {"length": 0, "coordinates": 0}
    by_length = norm_buckets._by_length
    by_coordinates = norm_buckets._by_coordinates

    def spy_by_length(queries, rows, thresholds, bucket, count, keep):
        candidate_counts["length"] += len(rows) * count
        return by_length(queries, rows, thresholds, bucket, count, keep)

    def spy_by_coordinates(*args):
        hits = by_coordinates(*args)
        candidate_counts["coordinates"] += len(hits[0])
        return hits

    monkeypatch.setattr(norm_buckets, "_by_length", spy_by_length)
    monkeypatch.setattr(norm_buckets, "_by_coordinates", spy_by_coordinates)
    vectors = make_integer_vectors(40_000, width, spread)
    ids = np.arange(40_000)
    queries = Vectors(ids[:60], vectors[:60])
    buckets = (
        Vectors(rows, vectors[rows])
        for rows in np.split(np.argsort(-np.linalg.norm(vectors, axis=1)), 40)
    )
    top_k = search_buckets(queries, np.full(60, NO_SCORE), buckets, 3, skip_own=True)
    assert top_k.ids.ravel().tolist() == [
        row[2] for row in brute_force_top_k(vectors, range(60), 3, True)
    ]
    assert sum(candidate_counts.values()) < 0.3 * 60 * len(vectors)
    assert (candidate_counts["coordinates"] > 0) == uses_coordinates


@pytest.mark.parametrize("size", [2**11, 2**12, 2**13, 2**25, 2**27])
def test_scores_keep_integer_precision_at_any_magnitude(size):
    vectors = np.array([[size + 1, small] for small in range(40, 0, -1)])
    ids = np.arange(40)
    bucket = Vectors(ids, vectors)
    top_k = search_buckets(bucket, np.full(40, NO_SCORE), [bucket], 5, skip_own=True)
    actual = zip(top_k.ids.ravel().tolist(), top_k.scores.ravel().tolist())
    assert list(actual) == [
        row[2:] for row in brute_force_top_k(vectors, range(40), 5, True)
    ]


@pytest.mark.parametrize("width", [2, 16])
def test_large_norm_vectors_are_ranked_with_saturated_scores(width):
    vectors = make_integer_vectors(2000, width, 0.1)
    ids = np.arange(2000)
    vectors[::7] *= 2**24
    vectors[5::77] *= 2**52
    descending_norm_order = np.argsort(-Vectors(ids, vectors).lengths)
    buckets = (
        Vectors(rows, vectors[rows]) for rows in np.split(descending_norm_order, 10)
    )
    top_k = search_buckets(
        Vectors(ids[:90], vectors[:90]),
        np.full(90, NO_SCORE),
        buckets,
        20,
        skip_own=True,
    )
    actual = list(zip(top_k.ids.ravel().tolist(), top_k.scores.ravel().tolist()))
    assert actual == [
        row[2:]
        for row in brute_force_top_k(vectors.astype(object), range(90), 20, True)
    ]
    assert MAX_SCORE in top_k.scores


def test_search_handles_edge_case_rows(spark):
    big = 2**31 + 1
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [-2, 5]),
        (2, [-2]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
    ]
    vectors_df = spark.createDataFrame(
        [*rows, (6, [big, 1]), (7, [big, 2]), (8, [2**62, 0])], SCHEMA
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "length", "class", "floor", "score", "rank"
    )
    actual = collect_sorted_rows(
        top_k_inner_products(
            vectors_df.filter("vec_id IN (0, 4, 6)"), vectors_df, 20, skip_own=True
        )
    )
    assert [row[2:] for row in actual if row[0] == 0] == [
        (8, 2**62),
        (6, big),
        (7, big),
        (3, 0),
        (1, -2),
        (2, -2),
    ]
    expected_top_5 = [(8, MAX_SCORE), (7, big * big + 2), (0, big), (0, big), (3, 0)]
    assert [row[2:] for row in actual if row[0] == 6][:5] == expected_top_5
    assert len(actual) == 13
    assert (
        top_k_inner_products(vectors_df.limit(0), vectors_df, 3).count()
        == top_k_inner_products(vectors_df, vectors_df.limit(0), 3).count()
        == 0
    )


def test_quantisation_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<float>"
    )
    actual = collect_sorted_rows(
        embeddings_df.select("vec_id", quantise(F.col("embedding"), 64))
    )
    assert [vector for _, vector in actual] == [[32, -1], [], None, None, None, None]


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{corpus_dir}/embeddings.parquet'"
        )
        expected = sorted(
            connection.sql(get_reference_sql("top_inner_products")).fetchall()
        )
    assert collect_sorted_rows(top_inner_products(spark, corpus_dir)) == expected
