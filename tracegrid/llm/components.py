"""Connected components: union-find to reduce edges within a task, and star contraction across the cluster."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegrid.llm.spread import salted_left_join
from tracegrid.storage import materialize, materialize_and_cleanup


class UnionFind:
    """Disjoint sets over the nodes 0 to ``count - 1``. ``root`` maps each node to the smallest node in its set."""

    def __init__(self, count: int) -> None:
        self.root = np.arange(count)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of ``left[i]`` and ``right[i]`` for every index ``i``."""
        while (is_disjoint := self.root[left] != self.root[right]).any():
            left = self.root[left[is_disjoint]]
            right = self.root[right[is_disjoint]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents


def _with_min_parent(edges: DataFrame, join_col: str, salt_col: str) -> DataFrame:
    """Add ``lowest``, the minimum parent of the endpoint in ``join_col``, or null if it has no parent."""
    min_parents = edges.groupBy(F.col("node").alias(join_col)).agg(
        F.min("parent").alias("lowest")
    )
    return salted_left_join(
        edges, materialize(min_parents, "lowest"), join_col, spread_by=salt_col
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_parent(edges, "parent", "node").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _with_min_parent(edges, "node", "parent").select(
        child.alias("node"), F.col("lowest").alias("parent")
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    return _small_star(materialize(_large_star(edges), "edges")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("degree")
    )
    return degrees.filter("has_parent = 1 AND degree > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Compute a materialized ``(node, component)`` table from edges ``(left, right)``.

    Each component is labelled by its smallest node, which has no row of its own. Large-star and small-star steps
    alternate (Kiveris et al., 2014) until every component is a star; they never increase the edge count, and a chain
    of n nodes converges in about log n steps. Each step is checkpointed to shared storage, so losing an executor only
    reruns its active tasks.
    """
    edges = links.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("parent"),
    )
    edges = materialize(edges.filter("node != parent").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize_and_cleanup(
            links.sparkSession, partial(_contract_edges, edges), "edges"
        )
    return edges.withColumnRenamed("parent", "component")
