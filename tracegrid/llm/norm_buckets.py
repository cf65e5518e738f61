"""Exact top-k inner product search for a query block in one shard, based on Teflioudi, Gemulla and Mykytiuk (2015).

Candidates are bucketed by norm and scanned in descending norm order. A query's current k-th best score, divided by its
own norm and the bucket's maximum norm, is the minimum cosine that a candidate in that bucket must reach. If it exceeds
1, the bucket is skipped. Otherwise the query uses whichever strategy leaves less verification work: pruning by norm,
or pruning by direction in the query's largest coordinates.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np

from tracegrid.llm.arrays import concat_ranges, slices

NO_SCORE = np.iinfo(np.int64).min
MAX_SCORE = np.iinfo(np.int64).max
_NO_ID = np.iinfo(np.int64).max
# If the product of two vectors' norms is below this, their inner product fits in an int64.
_MAX_SAFE_SCORE = 2**62
# Bounds are relaxed by more than their rounding error. Scores themselves are exact.
TOLERANCE = 1e-6
_FOCUS_COORDINATES = 3
# Approximate cost of verifying one candidate individually, relative to verifying it in a matrix product.
_SCATTER_COST = 16
_QUERY_BATCH_SIZE = 512

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class Vectors:
    """Integer vectors with their ids, norms and directions."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        self.ids = ids
        self.values = values
        self.floats = values.astype(np.float64)
        self.lengths = np.linalg.norm(self.floats, axis=1)

    @cached_property
    def singles(self) -> np.ndarray:
        """The vectors in single precision."""
        return self.values.astype(np.float32)

    def exact_up_to(self, max_score: float) -> np.ndarray:
        """Return the vectors in the fastest dtype with exact inner products and partial sums up to ``max_score``."""
        return (
            self.singles
            if max_score < 2**23
            else self.floats if max_score < 2**52 else self.values
        )

    @cached_property
    def angles(self) -> np.ndarray:
        """The angle between each vector and each coordinate axis."""
        return np.arccos(
            np.clip(self.floats / np.maximum(self.lengths, 1)[:, None], -1, 1)
        )

    @cached_property
    def focus(self) -> np.ndarray:
        """The indices of each vector's largest-magnitude coordinates, which prune the most candidates."""
        return np.argsort(-np.abs(self.floats), axis=1)[:, :_FOCUS_COORDINATES]

    @cached_property
    def sorted_lists(self) -> tuple[np.ndarray, np.ndarray]:
        """Concatenated per-coordinate sorted lists: ascending keys ``4 * coordinate + angle`` and their row indices."""
        rows = np.argsort(self.angles.T, axis=1)
        keys = (
            np.take_along_axis(self.angles.T, rows, axis=1)
            + 4 * np.arange(len(rows))[:, None]
        )
        return keys.ravel(), rows.ravel()


class TopKAccumulator:
    """Tracks the top k candidates for each query, ordered by descending score and then ascending id."""

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self.floors, self.k = min_scores, k
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.full((len(min_scores), k), _NO_ID)

    def thresholds(self) -> np.ndarray:
        """Return each query's score threshold, below which candidates can be pruned."""
        return np.maximum(self.floors, self.scores[:, -1])

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge verified candidates into each query's top k."""
        kth_scores = self.scores[query_idx, -1]
        is_better = (scores > kth_scores) | (scores == kth_scores) & (
            ids < self.ids[query_idx, -1]
        )
        updated_queries = np.unique(query_idx[is_better])
        query_idx = np.concatenate(
            [np.repeat(updated_queries, self.k), query_idx[is_better]]
        )
        ids = np.concatenate([self.ids[updated_queries].ravel(), ids[is_better]])
        scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[is_better]]
        )
        order = np.lexsort((ids, ~scores, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], updated_queries)[:, None]
            + np.arange(self.k)
        ]
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )


def _inner_products(
    queries: Vectors, query_idx: np.ndarray, bucket: Vectors, candidate_idx: np.ndarray
) -> np.ndarray:
    """Score the given pairs. Those that might overflow are computed in arbitrary precision and then clamped."""
    left = queries.values[query_idx]
    right = bucket.values[candidate_idx]
    scores = np.einsum("ij,ij->i", left, right)
    may_overflow = (
        queries.lengths[query_idx] * bucket.lengths[candidate_idx] >= _MAX_SAFE_SCORE
    )
    scores[may_overflow] = (
        (left[may_overflow].astype(object) * right[may_overflow])
        .sum(axis=1)
        .clip(-MAX_SCORE, MAX_SCORE)
    )
    return scores


def _by_length(
    queries: Vectors,
    rows: np.ndarray,
    needed: np.ndarray,
    bucket: Vectors,
    count: int,
    keep: int,
) -> Hits:
    """Score the ``count`` largest-norm candidates, and return each query's top ``keep`` that reach ``needed``."""
    max_score = queries.lengths[rows].max() * bucket.lengths[0]
    scores = (
        queries.exact_up_to(max_score)[rows] @ bucket.exact_up_to(max_score)[:count].T
    )
    for row in np.flatnonzero(
        queries.lengths[rows] * bucket.lengths[0] >= _MAX_SAFE_SCORE
    ):
        scores[row] = _inner_products(
            queries, np.full(count, rows[row]), bucket, np.arange(count)
        )
    needed = needed.astype(scores.dtype)
    hit_idx = np.flatnonzero(scores >= needed[:, None])
    if len(rows_over_limit := np.flatnonzero(np.bincount(hit_idx // count) > keep)):
        needed[rows_over_limit] = np.partition(scores[rows_over_limit], -keep, axis=1)[
            :, -keep
        ]
        hit_idx = np.flatnonzero(scores >= needed[:, None])
    row, candidate_idx = np.divmod(hit_idx, count)
    return rows[row], candidate_idx, scores[row, candidate_idx].astype(np.int64)


def _feasible_ranges(
    queries: Vectors, rows: np.ndarray, opening: np.ndarray, bucket: Vectors
) -> tuple[np.ndarray, ...]:
    """Return the start and length of each query's feasible range in the bucket's sorted lists.

    The range covers candidates whose angle to the query's dominant axis is within ``opening`` of the query's own.
    """
    axis = queries.focus[rows, 0]
    angle = queries.angles[rows, axis]
    keys = bucket.sorted_lists[0]
    starts = np.searchsorted(keys, 4 * axis + np.maximum(angle - opening, -TOLERANCE))
    return (
        starts,
        np.searchsorted(keys, 4 * axis + np.minimum(angle + opening, np.pi + TOLERANCE))
        - starts,
    )


def _by_coordinates(
    queries: Vectors, rows: np.ndarray, opening: np.ndarray, bucket: Vectors
) -> Hits:
    """Score the candidates that are feasible in all of a query's focus coordinates."""
    starts, counts = _feasible_ranges(queries, rows, opening, bucket)
    query_idx = np.repeat(rows, counts)
    candidate_idx = bucket.sorted_lists[1][concat_ranges(starts, counts)]
    axes = queries.focus[query_idx]
    angle_diffs = np.abs(
        queries.angles[query_idx[:, None], axes]
        - bucket.angles[candidate_idx[:, None], axes]
    )
    is_feasible = angle_diffs.max(axis=1) <= np.repeat(opening, counts)
    query_idx = query_idx[is_feasible]
    candidate_idx = candidate_idx[is_feasible]
    return (
        query_idx,
        candidate_idx,
        _inner_products(queries, query_idx, bucket, candidate_idx),
    )


def _min_candidate_norms(queries: Vectors, thresholds: np.ndarray) -> np.ndarray:
    return np.maximum(thresholds, 0) / np.maximum(queries.lengths, 1) * (1 - TOLERANCE)


def _probe_bucket(
    queries: Vectors, thresholds: np.ndarray, bucket: Vectors, keep: int
) -> Iterator[Hits]:
    """Yield (query index, candidate index, score) batches covering all candidates that could enter a query's top k."""
    min_norms = _min_candidate_norms(queries, thresholds)
    candidate_counts = np.searchsorted(-bucket.lengths, -min_norms, side="right")
    active_queries = np.flatnonzero(candidate_counts)
    active_queries = active_queries[np.argsort(candidate_counts[active_queries])]
    for batch in slices(len(active_queries), _QUERY_BATCH_SIZE):
        rows = active_queries[batch]
        min_cosines = min_norms[rows] / max(bucket.lengths[0], 1)
        max_angles = np.where(
            thresholds[rows] > 0, np.arccos(min_cosines) + TOLERANCE, np.pi
        )
        # Most directions are nearly orthogonal to the axis, so an index lookup only helps if the cone excludes pi / 2.
        use_index = max_angles < np.abs(
            queries.angles[rows, queries.focus[rows, 0]] - np.pi / 2
        )
        if use_index.any():
            use_index &= (
                _feasible_ranges(queries, rows, max_angles, bucket)[1] * _SCATTER_COST
                < candidate_counts[rows]
            )
            yield _by_coordinates(
                queries, rows[use_index], max_angles[use_index], bucket
            )
        if len(rows := rows[~use_index]):
            yield _by_length(
                queries,
                rows,
                thresholds[rows],
                bucket,
                candidate_counts[rows].max(),
                keep,
            )


def search_buckets(
    queries: Vectors,
    min_scores: np.ndarray,
    buckets: Iterable[Vectors],
    k: int,
    skip_own: bool,
) -> TopKAccumulator:
    """Find each query's top ``k`` candidates. Those scoring below its entry in ``min_scores`` may be omitted.

    Candidates must be sorted by descending norm. Once a bucket's maximum norm is too small for every query, the search
    stops without consuming further buckets.
    """
    top_k = TopKAccumulator(min_scores, k)
    for bucket in buckets:
        thresholds = top_k.thresholds()
        if _min_candidate_norms(queries, thresholds).min() > bucket.lengths[0]:
            break
        max_self_matches = (
            np.unique(bucket.ids, return_counts=True)[1].max() if skip_own else 0
        )
        for query_idx, candidate_idx, scores in _probe_bucket(
            queries, thresholds, bucket, k + max_self_matches
        ):
            is_eligible = (queries.ids[query_idx] != bucket.ids[candidate_idx]) | (
                not skip_own
            )
            top_k.offer(
                query_idx[is_eligible],
                bucket.ids[candidate_idx[is_eligible]],
                scores[is_eligible],
            )
    return top_k
