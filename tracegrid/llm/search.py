"""Exact top-k maximum inner product search over vectors partitioned by norm.

Candidates are sorted by descending norm and stored as shards. Every query first searches the shard with the largest
norms, which gives a lower bound on its k-th score. An inner product is at most the product of the norms
(Cauchy-Schwarz), so each query is then routed only to shards whose norms are large enough to reach that bound. A task
holds one block of queries in memory and streams one shard bucket by bucket, pruning as described in ``norm_buckets``.
Candidates are shuffled once and never replicated.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracegrid.llm.arrays import to_padded_matrix
from tracegrid.llm.columns import is_finite
from tracegrid.llm.norm_buckets import NO_SCORE, TOLERANCE, Vectors, search_buckets
from tracegrid.llm.shipping import broadcast_model, write_to_shared_storage
from tracegrid.session import get_shuffle_partitions
from tracegrid.storage import materialize

_MIN_QUERIES_PER_BLOCK = 256


@dataclass(frozen=True)
class TileSizes:
    """Maximum number of vectors per ``shard`` and per ``bucket``, and of vector components per query ``block``.

    These sizes do not affect the result.
    """

    shard: int = 2**20
    bucket: int = 1024
    block: int = 2**20


def quantise(vector: Column, scale: float) -> Column:
    """Convert each component x to the long ``floor(scale * x)``. Return null if any component is null or non-finite."""
    return F.when(
        is_finite(vector),
        F.transform(
            vector, lambda component: F.floor(component.cast("double") * scale)
        ),
    )


def _materialize_with_norms(vectors: DataFrame) -> DataFrame:
    """Materialize the vectors with their L2 norm as ``length``, dropping rows with a null id or norm."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna(subset="vec_id")
    return materialize(
        rows.withColumn("length", F.sqrt(squared_norm)), "vectors"
    ).dropna(subset="length")


class _NormIndex:
    """Index of candidates in shared storage. The driver holds only each shard's file names and maximum norm."""

    def __init__(self, candidates: DataFrame, sizes: TileSizes) -> None:
        sort_keys = [F.desc("length"), "vec_id"]
        ordered = (
            _materialize_with_norms(candidates)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        stored, self._fetch = write_to_shared_storage(ordered, sizes.shard)
        file_aggs = [
            F.max("length"),
            F.min("length"),
            F.count("*"),
            F.max(F.size("vector")),
        ]
        file_stats = sorted(
            stored.groupBy("file").agg(*file_aggs).collect(),
            key=lambda row: row[1:3],
            reverse=True,
        )

        self._sizes = sizes
        self._width = 1
        self.longest = []
        shards, remaining_capacity = [], 0
        for file_name, max_norm, _, count, dim in file_stats:
            if count > remaining_capacity:
                shards.append([])
                self.longest.append(max_norm)
                remaining_capacity = sizes.shard
            shards[-1].append(file_name)
            remaining_capacity = remaining_capacity - count
            self._width = max(self._width, dim)
        self._shards = broadcast_model(candidates.sparkSession, shards)

    def shards_reaching(self, min_norm: Column) -> Column:
        """Count the leading shards that contain a vector with a norm of at least ``min_norm``."""
        ascending_norms = np.array(self.longest[::-1])

        @F.arrow_udf("long")
        def count_shards_udf(min_norms: pa.Array) -> pa.Array:
            return pa.array(
                len(ascending_norms)
                - np.searchsorted(ascending_norms, min_norms.to_numpy())
            )

        return count_shards_udf(min_norm)

    def search(
        self, probes: DataFrame, queries: DataFrame, k: int, skip_own: bool
    ) -> DataFrame:
        """Return the top ``k`` per probe: a row of ``queries`` with a ``shard`` and a score lower bound ``floor``."""
        count, max_query_dim = queries.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        dim = max(self._width, max_query_dim or 0)
        num_partitions = get_shuffle_partitions(probes.sparkSession)
        num_blocks = (
            max(
                count * dim // self._sizes.block,
                min(count // _MIN_QUERIES_PER_BLOCK, num_partitions),
            )
            + 1
        )
        shards = self._shards
        fetch = self._fetch
        bucket_size = self._sizes.bucket

        def to_vectors(rows: pa.Table | pa.RecordBatch) -> Vectors:
            return Vectors(
                rows["vec_id"].to_numpy(), to_padded_matrix(rows["vector"], dim)
            )

        def search_block(block: pa.Table) -> pa.Table:
            files = shards.value[block["shard"][0].as_py()]
            query_vectors = to_vectors(block)
            buckets = (
                to_vectors(rows) for file in files for rows in fetch(file, bucket_size)
            )
            top_k = search_buckets(
                query_vectors, block["floor"].to_numpy(), buckets, k, skip_own
            )
            hit_indices = np.nonzero(top_k.scores != NO_SCORE)
            columns = [
                query_vectors.ids[hit_indices[0]],
                top_k.ids[hit_indices],
                top_k.scores[hit_indices],
            ]
            return pa.table(columns, ["query_id", "vec_id", "score"])

        tiles = probes.withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
        )
        grouped = tiles.repartition(num_partitions, "block", "shard").groupBy(
            "block", "shard"
        )
        return grouped.applyInArrow(
            search_block, "query_id long, vec_id long, score long"
        )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = False,
    sizes: TileSizes = TileSizes(),
) -> DataFrame:
    """Find the ``k`` candidates with the highest inner product for each query.

    Both inputs need ``vec_id`` and an integer ``vector``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, with ties broken by the smaller id. ``skip_own`` excludes candidates with the same id as the query. Rows
    with a null id, vector or component are dropped. A product that overflows a long saturates at 2^63 - 1, keeping its
    sign. Vectors with fewer dimensions are zero-padded. Duplicate candidates are ranked separately, while queries are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored; if either input is
    empty, so is the result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    min_vector = F.min(F.struct("vector", "length")).alias("first")
    deduped = materialize(
        _materialize_with_norms(queries)
        .groupBy("vec_id")
        .agg(min_vector)
        .select("vec_id", "first.*"),
        "queries",
    )
    index = _NormIndex(candidates, sizes)
    no_bound = F.lit(int(NO_SCORE))

    probes = deduped.withColumns({"shard": F.lit(0), "floor": no_bound}).filter(
        F.col("shard") < len(index.longest)
    )
    hits = index.search(probes, deduped, k, skip_own)
    if len(index.longest) > 1:
        hits = materialize(hits, "leaders")
        lower_bound = F.when(F.count("*") == k, F.min("score")).alias("floor")
        bounded = deduped.join(
            hits.groupBy(F.col("query_id").alias("vec_id")).agg(lower_bound),
            "vec_id",
            "left",
        )
        min_norm = (
            F.greatest("floor", F.lit(0))
            / F.greatest("length", F.lit(1.0))
            * (1 - TOLERANCE)
        )
        routed = bounded.withColumns(
            {
                "reach": index.shards_reaching(min_norm),
                "floor": F.coalesce("floor", no_bound),
            }
        )
        next_shards = F.when(
            F.col("reach") > 1, F.sequence(F.lit(1), F.col("reach") - 1)
        )
        hits = hits.unionByName(
            index.search(
                routed.withColumn("shard", F.explode(next_shards)), deduped, k, skip_own
            )
        )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
