"""A cover tree over one block of unit vectors, and a dual-tree traversal that finds similar pairs across two trees."""

import io
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np

from tracegrid.llm.arrays import lengths_to_offsets, slices

# Balls with a larger radius span most of the unit sphere, so their bounds are useless for pruning.
_ROOT_RADIUS = 0.5
_LEAF_SIZE = 16
_BATCH_ROWS = 128
# Bounds are relaxed by more than the rounding error of a distance. Point pairs are compared without this tolerance.
TOLERANCE = 1e-6
# Sketches keep enough coordinates for unrelated vectors to be this many times the squared distance threshold apart.
_SKETCH_MARGIN = 5
# Approximate cost of computing one pair's cosine individually, relative to computing it in a matrix product.
_SCATTER_COST = 32


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero vectors to unit length, in double precision."""
    rows = vectors.astype(np.float64)
    # Scaling by a power of two is exact, and avoids overflow or underflow when squaring extreme components.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily pick centres more than ``radius`` apart, and return the index of a covering centre for each point.

    Each point is assigned to itself or to an earlier point.
    """
    min_cosine = 1 - radius**2 / 2
    assignments = np.arange(len(points))
    centres = np.zeros(1, np.int64)
    for batch in slices(len(points), 4 * _BATCH_ROWS):
        rows = np.arange(batch.start, batch.stop)
        cosines = points[batch] @ points[centres].T
        nearest = cosines.argmax(axis=1)
        is_covered = cosines[np.arange(len(rows)), nearest] >= min_cosine
        assignments[rows[is_covered]] = centres[nearest[is_covered]]
        rows = rows[~is_covered]
        is_close = np.tril(points[rows] @ points[rows].T >= min_cosine, -1)
        for i in np.flatnonzero(is_close.any(axis=1)):
            covering_centres = rows[is_close[i] & (assignments[rows] == rows)]
            if len(covering_centres):
                assignments[rows[i]] = covering_centres[0]
        centres = np.concatenate([centres, rows[assignments[rows] == rows]])
    return assignments


class CoverTree(NamedTuple):
    """Array-backed cover tree of nested nets whose radii halve at each level. Node 0 is the root.

    A node contains ``size`` consecutive points beginning at ``start``, all within ``radius`` of the first, which is the
    centre of both the node and its first child. Levels where a node does not split are skipped, and small nodes have
    their points as direct children. ``points`` holds the normalized ``vectors``; ``ids`` and ``copies`` give each
    point's id and the number of input rows it represents.
    """

    points: np.ndarray
    vectors: np.ndarray
    ids: np.ndarray
    copies: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, ids: np.ndarray, copies: np.ndarray
    ) -> "CoverTree":
        """Build the tree breadth-first. Requires at least one vector."""
        points = normalize_vectors(vectors)
        order = np.arange(len(vectors))
        nodes = [(0, len(points), 2 * _ROOT_RADIUS)]
        radii = []
        first_child = []
        for start, size, scale in nodes:
            first_child.append(len(nodes))
            if size == 1:
                radii.append(0.0)
                continue
            members = order[start : start + size]
            radii.append(
                np.linalg.norm(points[members] - points[members[0]], axis=1).max()
            )
            child_sizes = np.ones(size, np.int64)
            if size > _LEAF_SIZE and radii[-1] > TOLERANCE:
                scale /= 2
                while scale >= radii[-1]:
                    scale /= 2
                assignments = _greedy_net(points[members], scale)
                members[:] = members[np.argsort(assignments, kind="stable")]
                child_sizes = np.unique(assignments, return_counts=True)[1]
            nodes += [
                (start + offset, count, scale)
                for offset, count in zip(
                    lengths_to_offsets(child_sizes).tolist(), child_sizes.tolist()
                )
            ]
        starts, counts, _ = map(np.array, zip(*nodes))
        child_offsets = np.array([*first_child, len(nodes)])
        return cls(
            points[order],
            vectors[order],
            ids[order],
            copies[order],
            starts,
            counts,
            np.array(radii),
            child_offsets,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree produced by ``to_bytes``."""
        vectors, *other_fields = np.load(io.BytesIO(data)).values()
        return cls(normalize_vectors(vectors), vectors, *other_fields)

    def to_bytes(self) -> bytes:
        """Serialize the tree without ``points``, which can be recomputed from ``vectors`` (often half the size)."""
        buffer = io.BytesIO()
        np.savez(buffer, *self[1:])
        return buffer.getvalue()

    def children(self, node: int) -> np.ndarray:
        """Return the indices of a node's direct children."""
        return np.arange(self.first_child[node], self.first_child[node + 1])

    def node_copies(self) -> np.ndarray:
        """Return the number of input rows in each node's subtree."""
        prefix_sums = lengths_to_offsets(self.copies)
        return prefix_sums[self.start + self.size] - prefix_sums[self.start]

    def push_down(self, node_values: np.ndarray) -> np.ndarray:
        """For each point, sum the values of all nodes that contain it."""
        deltas = np.zeros(len(self.points) + 1, np.int64)
        np.add.at(deltas, self.start, node_values)
        np.subtract.at(deltas, self.start + self.size, node_values)
        return np.cumsum(deltas[:-1])


def _group_pairs_by_node(
    nodes: np.ndarray, paired_nodes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct node in ``nodes`` with all the nodes it is paired with."""
    order = np.argsort(nodes, kind="stable")
    unique_nodes, starts = np.unique(nodes[order], return_index=True)
    return zip(unique_nodes, np.split(paired_nodes[order], starts[1:]))


def _select_separating_axes(
    left: CoverTree, right: CoverTree, limit: float
) -> np.ndarray:
    """Select the fewest axes that separate typical points of two trees by well over ``limit``.

    The choice only affects performance; any set of axes gives exact results.
    """
    left_sample, right_sample = (
        tree.points[:: len(tree.points) // _BATCH_ROWS + 1] for tree in (left, right)
    )
    mean_sq_diffs = (
        left_sample.var(axis=0)
        + right_sample.var(axis=0)
        + (left_sample.mean(axis=0) - right_sample.mean(axis=0)) ** 2
    )
    axes = np.argsort(-mean_sq_diffs)
    return axes[
        : np.searchsorted(np.cumsum(mean_sq_diffs[axes]), _SKETCH_MARGIN * limit**2) + 1
    ]


def _compute_sketches(tree: CoverTree, axes: np.ndarray) -> np.ndarray:
    """Project each node's centre onto ``axes`` and append the norm of the residual.

    Sketches are also unit vectors, and the distance between two is a lower bound on the distance between their centres.
    """
    projected = tree.points.take(axes, axis=1)
    residual_norms = np.sqrt(
        np.maximum(1 - np.einsum("ij,ij->i", projected, projected), 0)
    )
    return np.hstack([projected, residual_norms[:, None]], dtype=np.float32)[tree.start]


def _ball_factors(
    left: CoverTree, right: CoverTree, limit: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build a low-dimensional pruning vector for each node of both trees.

    A left and a right vector have a negative dot product only if their balls are more than ``limit`` apart. Given the
    cosine c of the sketches, the product is ``c - 1 + (limit + both radii)^2 / 2`` plus a margin for rounding error.
    """
    axes = _select_separating_axes(left, right, limit)
    left_sketches = _compute_sketches(left, axes)
    right_sketches = _compute_sketches(right, axes)
    search_radius = limit + left.radius + TOLERANCE
    right_radius = right.radius
    # Radii are at most 2, so the absolute values of a dot product's terms sum to less than 16.
    rounding_margin = 16 * (left_sketches.shape[1] + 5) * np.finfo(np.float32).eps
    left_terms = np.column_stack(
        [
            search_radius,
            np.ones_like(search_radius),
            search_radius**2 / 2 - 1 + rounding_margin,
        ]
    )
    right_terms = np.column_stack(
        [right_radius, right_radius**2 / 2, np.ones_like(right_radius)]
    )
    return np.hstack([left_sketches, left_terms], dtype=np.float32), np.hstack(
        [right_sketches, right_terms], dtype=np.float32
    )


def _cosines(
    ours: np.ndarray,
    tree: CoverTree,
    nodes: np.ndarray,
    row: np.ndarray,
    column: np.ndarray,
) -> np.ndarray:
    """Compute the double-precision cosine between each ``ours[row]`` and the centre of ``nodes[column]``."""
    if len(row) * _SCATTER_COST < len(ours) * len(nodes):
        return np.einsum("ij,ij->i", ours[row], tree.points[tree.start[nodes[column]]])
    return (ours @ tree.points[tree.start[nodes]].T)[row, column]


def find_linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs in which every pair of points has a cosine of at least ``threshold``.

    Each matching point pair is covered by exactly one node pair. A node pair is pruned if its distance lower bound
    exceeds the limit, and accepted in full if its upper bound is within it. Otherwise the node with the larger radius
    is expanded, and its children are compared with all its remaining candidates in one matrix product. Most pairs are
    pruned using low-dimensional sketches of their centres.
    """
    limit = chord_distance(threshold)
    left_factors, right_factors = _ball_factors(left, right, limit)
    stack = [(np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        rows, columns = stack.pop()
        column_factors = right_factors[columns].T
        for batch in slices(len(rows), _BATCH_ROWS):
            row, column = np.divmod(
                np.flatnonzero(left_factors[rows[batch]] @ column_factors >= 0),
                len(columns),
            )
            if not len(row):
                continue
            left_nodes, right_nodes = rows[batch][row], columns[column]
            cosine = _cosines(
                left.points[left.start[rows[batch]]], right, columns, row, column
            )
            distance = chord_distance(cosine)
            radius_sum = left.radius[left_nodes] + right.radius[right_nodes] + TOLERANCE
            is_leaf_pair = (left.size[left_nodes] == 1) & (right.size[right_nodes] == 1)
            accepted = np.where(
                is_leaf_pair, cosine >= threshold, distance + radius_sum <= limit
            )
            yield left_nodes[accepted], right_nodes[accepted]

            undecided = ~accepted & ~is_leaf_pair & (distance - radius_sum <= limit)
            left_nodes, right_nodes = left_nodes[undecided], right_nodes[undecided]
            expand_left = (left.size[left_nodes] > 1) & (
                left.radius[left_nodes] >= right.radius[right_nodes]
            )
            stack += [
                (left.children(node), candidates)
                for node, candidates in _group_pairs_by_node(
                    left_nodes[expand_left], right_nodes[expand_left]
                )
            ]
            stack += [
                (candidates, right.children(node))
                for node, candidates in _group_pairs_by_node(
                    right_nodes[~expand_left], left_nodes[~expand_left]
                )
            ]
