"""A balanced vantage-point tree over 64-bit fingerprints, with batched radius search."""

from collections.abc import Iterator

import numpy as np

from tracegrid.llm.arrays import slices

_TIEBREAK_BITS = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_QUERY_BATCH_SIZE = 1024
_LEAF_BATCH_SIZE = 512


def compute_tree_depth(num_points: float, leaf_size: int) -> int:
    """Return the depth needed to split ``num_points`` points into leaves of at most ``leaf_size``."""
    return int(max(num_points - 1, 0) // leaf_size).bit_length()


def _distance_sort_keys(points: np.ndarray, vantage: np.ndarray) -> np.ndarray:
    """Pack Hamming distance into the high bits and a tie-break hash into the low bits, so tight clusters can split."""
    diff_bits = points ^ vantage
    tiebreak = (diff_bits * _HASH_MULTIPLIER) >> np.uint64(64 - _TIEBREAK_BITS)
    return np.bitwise_count(diff_bits).astype(
        np.int64
    ) << _TIEBREAK_BITS | tiebreak.astype(np.int64)


class VantageTree:
    """A binary tree in which each node splits its points at the median Hamming distance from a vantage point.

    Nodes are numbered per level: node i has the inner child 2i and the outer child 2i + 1. Points are repeated as
    padding so that all leaves have the same size.
    """

    def __init__(self, points: np.ndarray, depth: int) -> None:
        leaf_size = -(-len(points) // 2**depth)
        members = np.resize(np.arange(len(points)), (1, leaf_size * 2**depth))
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        for _ in range(depth):
            vantage = points[members[:, -1]]
            sort_keys = _distance_sort_keys(points[members], vantage[:, None])
            order = np.argsort(sort_keys, axis=1, kind="stable")
            half = members.shape[1] // 2
            self.levels.append(
                (vantage, sort_keys[np.arange(len(members)), order[:, half - 1]])
            )
            members = np.take_along_axis(members, order, axis=1).reshape(-1, half)
        self.members = members
        self.leaves = points[members]

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each point."""
        node = np.zeros(len(points), np.int64)
        for vantage, median in self.levels:
            node = 2 * node + (
                _distance_sort_keys(points, vantage[node]) > median[node]
            )
        return node

    def reach(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, leaf) indices for all leaves that may hold a point within ``radius`` of the query.

        By the triangle inequality, such a point's distance from a vantage point is within ``radius`` of the query's.
        """
        for batch in slices(len(queries), _QUERY_BATCH_SIZE):
            query_idx = np.arange(batch.start, batch.stop)
            node = np.zeros_like(query_idx)
            for vantage, median in self.levels:
                margin = np.bitwise_count(queries[query_idx] ^ vantage[node]) - (
                    median[node] >> _TIEBREAK_BITS
                )
                inner = np.flatnonzero(margin <= radius)
                outer = np.flatnonzero(margin >= -radius)
                query_idx = np.concatenate([query_idx[inner], query_idx[outer]])
                node = np.concatenate([2 * node[inner], 2 * node[outer] + 1])
            yield query_idx, node

    def neighbours(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, point) indices within Hamming distance ``radius``. Pairs may be duplicated."""
        for query_idx, leaf_idx in self.reach(queries, radius):
            for batch in slices(len(query_idx), _LEAF_BATCH_SIZE):
                distances = np.bitwise_count(
                    self.leaves[leaf_idx[batch]] ^ queries[query_idx[batch], None]
                )
                pair_idx, member_idx = np.divmod(
                    np.flatnonzero(distances <= radius), distances.shape[1]
                )
                if len(pair_idx):
                    yield query_idx[batch][pair_idx], self.members[
                        leaf_idx[batch][pair_idx], member_idx
                    ]
