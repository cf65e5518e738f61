"""Near-duplicate detection for embeddings, using an exact cosine similarity join over a distributed cover tree.

Identical vectors are deduplicated into one weighted point. The tree's top level is a net of centres, and each point is
assigned to the cell of its nearest centre. Cells are partitioned into blocks of bounded size, and each block builds its
subtree once. Two blocks are compared by dual-tree traversal unless the covering radii of their cells rule out a match.
Tasks read the trees they need from shared storage, so only file names are shuffled and disk usage stays proportional
to the input.

Pruning efficiency depends on the data. Clustered embeddings are compared only with nearby cells. For uniformly
distributed high-dimensional vectors, ball bounds are ineffective and the cost is quadratic in the number of vectors,
though nearly all of that work is done on low-dimensional sketches.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.llm.arrays import (
    to_padded_matrix,
    lengths_to_offsets,
    concat_ranges,
    slices,
)
from tracegrid.llm.columns import constant_array, is_finite
from tracegrid.llm.components import UnionFind, connected_components
from tracegrid.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    chord_distance,
    normalize_vectors,
    find_linked_nodes,
)
from tracegrid.llm.shipping import write_to_shared_storage
from tracegrid.llm.spread import hash_sample, salted_left_join
from tracegrid.session import get_shuffle_partitions
from tracegrid.storage import materialize

MIN_COSINE = 0.95
_BATCH_ROWS = 256
_PARTNER_BATCH_SIZE = 4

TreePairFunction = Callable[[CoverTree, CoverTree, float], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class BlockSizes:
    """Size limits, measured in vector components so that memory usage is independent of the dimension.

    ``block`` is the target size of one block, and ``sample`` caps the sample used to choose the top-level centres.
    Neither affects the result.
    """

    block: int = 2**19
    sample: int = 2**20


def _farthest_first_centres(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` centres by farthest-first traversal."""
    centre_indices = [0]
    max_cosines = points @ points[0]
    while len(centre_indices) < min(count, len(points)):
        centre_indices.append(int(max_cosines.argmin()))
        max_cosines = np.maximum(max_cosines, points @ points[centre_indices[-1]])
    return points[centre_indices]


def _assign_cells(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each point's nearest centre as ``cell``, and the ``distance`` to that centre."""

    @F.arrow_udf("cell long, distance double")
    def nearest_centre(vectors: pa.Array) -> pa.Array:
        cells = np.empty(len(vectors), np.int64)
        max_cosines = np.empty(len(vectors))
        for batch in slices(len(vectors), _BATCH_ROWS):
            cosines = (
                normalize_vectors(to_padded_matrix(vectors[batch], centres.shape[1]))
                @ centres.T
            )
            cells[batch], max_cosines[batch] = cosines.argmax(axis=1), cosines.max(
                axis=1
            )
        return pa.StructArray.from_arrays(
            [cells, chord_distance(max_cosines)], ["cell", "distance"]
        )

    return points.withColumn("nearest", nearest_centre("embedding")).select(
        *points.columns, "nearest.*"
    )


def _build_block_trees(
    points: DataFrame, n_points: int, dim: int, threshold: float, sizes: BlockSizes
) -> DataFrame:
    """Return one row per block: its id, its serialized tree, and the ``partners`` left after top-level pruning."""
    rows_per_block = max(sizes.block // dim, 1)
    sample = hash_sample(points, "point", max(sizes.sample // dim, 1)).toArrow()[
        "embedding"
    ]
    centres = _farthest_first_centres(
        normalize_vectors(to_padded_matrix(sample, dim)), -(-n_points // rows_per_block)
    )
    assigned_points = materialize(_assign_cells(points, centres), "cells")

    radii = np.zeros(len(centres))
    block_counts = np.zeros(len(centres), np.int64)
    for cell, max_distance, cell_size in (
        assigned_points.groupBy("cell").agg(F.max("distance"), F.count("*")).collect()
    ):
        radii[cell], block_counts[cell] = max_distance, -(-cell_size // rows_per_block)
    block_offsets = lengths_to_offsets(block_counts)

    def build_tree(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        cell, part = (value.as_py() for value in key)
        rows = rows.sort_by("point")
        vectors = to_padded_matrix(rows["embedding"], dim)
        tree = CoverTree.build(
            vectors, rows["point"].to_numpy(), rows["copies"].to_numpy()
        )
        nearby_cells = np.flatnonzero(
            chord_distance(centres @ centres[cell]) - radii - radii[cell]
            <= chord_distance(threshold) + TOLERANCE
        )
        candidate_blocks = concat_ranges(
            block_offsets[nearby_cells], block_counts[nearby_cells]
        )
        return pa.table(
            {
                "block": [block_offsets[cell] + part],
                "tree": [tree.to_bytes()],
                "partners": [candidate_blocks],
            }
        )

    assigned_points = assigned_points.withColumn(
        "part",
        F.pmod(
            F.xxhash64("point"), constant_array(block_counts)[F.col("cell").cast("int")]
        ),
    )
    grouped = assigned_points.repartition(
        int(block_offsets[-1]), "cell", "part"
    ).groupBy("cell", "part")
    return grouped.applyInArrow(
        build_tree, "block long, tree binary, partners array<long>"
    )


def _pair_blocks(trees: DataFrame) -> DataFrame:
    """List each candidate block pair once, as a tree ``file`` and a batch of ``others``, partitioned across tasks."""
    block_pairs = trees.select(
        "block", "file", F.explode("partners").alias("partner")
    ).filter("block <= partner")
    file_pairs = block_pairs.join(
        trees.select(F.col("block").alias("partner"), F.col("file").alias("other")),
        "partner",
    )
    batched_pairs = file_pairs.withColumn(
        "run", F.floor(F.col("partner") / _PARTNER_BATCH_SIZE)
    )
    repartitioned = batched_pairs.repartition(
        get_shuffle_partitions(trees.sparkSession), "file", "run"
    )
    return (
        repartitioned.groupBy("file", "run")
        .agg(F.collect_list("other").alias("others"))
        .drop("run")
    )


def _traverse_tree_pairs(
    points: DataFrame,
    threshold: float,
    sizes: BlockSizes,
    pair_func: TreePairFunction,
    schema: str,
) -> DataFrame:
    """Apply ``pair_func`` to the trees of every candidate block pair, including each block paired with itself."""
    if not 0 < threshold < 1:
        raise ValueError(
            f"The cosine threshold must lie between 0 and 1, not at {threshold}."
        )
    spark = points.sparkSession
    n_points, dim = points.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n_points:
        return spark.createDataFrame([], schema)

    trees, read_file = write_to_shared_storage(
        _build_block_trees(points, n_points, dim, threshold, sizes), rows_per_file=1
    )

    def load_tree(file: str) -> CoverTree:
        (row,) = read_file(file, 1)
        return CoverTree.from_bytes(row["tree"][0].as_py())

    def compare_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left_file, right_files in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            left = load_tree(left_file)
            for right_file in right_files:
                yield from pair_func(
                    left,
                    left if right_file == left_file else load_tree(right_file),
                    threshold,
                )

    return _pair_blocks(trees).mapInArrow(compare_trees, schema)


def _emit_point_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[pa.RecordBatch]:
    for left_nodes, right_nodes in find_linked_nodes(left, right, threshold):
        left_points = concat_ranges(left.start[left_nodes], left.size[left_nodes])
        matched_nodes = np.repeat(right_nodes, left.size[left_nodes])
        for batch in slices(len(left_points), _BATCH_ROWS):
            sizes = right.size[matched_nodes[batch]]
            left_ids = left.ids[np.repeat(left_points[batch], sizes)]
            right_ids = right.ids[
                concat_ranges(right.start[matched_nodes[batch]], sizes)
            ]
            pairs = pa.record_batch(
                {
                    "left": np.minimum(left_ids, right_ids),
                    "right": np.maximum(left_ids, right_ids),
                }
            )
            yield pairs.filter(left_ids < right_ids) if left is right else pairs


def _summarise_links(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked point's number of matching rows in this tree pair, and the root of its local component."""
    trees_with_offsets = (
        [(left, 0)] if left is right else [(left, 0), (right, len(left.ids))]
    )
    row_counts = [left.node_copies(), right.node_copies()]
    link_counts = [np.zeros(len(tree.start), np.int64) for tree in (left, right)]
    ids = np.concatenate([tree.ids for tree, _ in trees_with_offsets])
    id_order = np.argsort(ids)
    rank = np.argsort(id_order)
    union_find = UnionFind(len(ids))
    for left_nodes, right_nodes in find_linked_nodes(left, right, threshold):
        np.add.at(link_counts[0], left_nodes, row_counts[1][right_nodes])
        np.add.at(link_counts[1], right_nodes, row_counts[0][left_nodes])
        union_find.join(
            rank[left.start[left_nodes]],
            rank[trees_with_offsets[-1][1] + right.start[right_nodes]],
        )
    for (tree, offset), counts in zip(trees_with_offsets, link_counts):
        starts = offset + tree.start[counts > 0]
        sizes = tree.size[counts > 0]
        union_find.join(
            rank[np.repeat(starts, sizes)], rank[concat_ranges(starts, sizes)]
        )
    totals = np.concatenate(
        [
            tree.push_down(counts)
            for (tree, _), counts in zip(trees_with_offsets, link_counts)
        ]
    )
    if left is right:
        totals -= left.copies
    yield pa.record_batch(
        {"point": ids, "links": totals, "root": ids[id_order][union_find.root[rank]]}
    ).filter(totals > 0)


def _is_valid_vector() -> Column:
    return (
        F.col("vec_id").isNotNull()
        & is_finite(F.col("embedding"))
        & F.exists("embedding", lambda x: x != 0)
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    by_embedding = (
        vectors.select("vec_id", "embedding")
        .filter(_is_valid_vector())
        .groupBy("embedding")
    )
    return materialize(
        by_embedding.agg(
            F.min("vec_id").cast("long").alias("point"), F.count("*").alias("copies")
        ),
        "points",
    )


def find_similar_pairs(
    vectors: DataFrame, threshold: float = MIN_COSINE, sizes: BlockSizes = BlockSizes()
) -> DataFrame:
    """Find all pairs ``left < right`` of distinct vectors with a cosine of at least ``threshold``.

    The input has columns ``(vec_id, embedding)``. Identical vectors are represented by their smallest id. Invalid rows
    and other edge cases are handled as in ``find_near_duplicate_vectors``.
    """
    return _traverse_tree_pairs(
        _deduplicate_vectors(vectors),
        threshold,
        sizes,
        _emit_point_pairs,
        "left long, right long",
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = MIN_COSINE, sizes: BlockSizes = BlockSizes()
) -> DataFrame:
    """Cluster vectors ``(vec_id, embedding)``, linking those with a double-precision cosine of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it links to directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is the row's own id).
    Links are counted per tree node, without enumerating individual pairs.

    A row has no links if its id is null, or if its vector is null, empty, all zeros or has a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate rows link to each other. Distinct vectors should have distinct
    ids, otherwise their links are merged. Other columns are ignored; empty input gives an empty result.
    """
    points = _deduplicate_vectors(vectors)
    summaries = _traverse_tree_pairs(
        points, threshold, sizes, _summarise_links, "point long, links long, root long"
    )
    links = materialize(summaries, "links")
    components = connected_components(
        links.select(F.col("point").alias("left"), F.col("root").alias("right"))
    )
    points_with_counts = points.join(
        links.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
    )
    labelled_vectors = points_with_counts.join(
        components.withColumnRenamed("node", "point"), "point", "left"
    ).select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "point").alias("component"),
    )
    input_rows = vectors.select(
        "vec_id", F.when(_is_valid_vector(), F.col("embedding")).alias("embedding")
    )
    component_id = F.coalesce("component", "vec_id")
    return salted_left_join(
        input_rows,
        materialize(labelled_vectors.filter("n_links > 0"), "classes"),
        "embedding",
        spread_by="vec_id",
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
