"""Stable shard assignment using jump consistent hashing (Lamping and Veach, 2014).

The shard depends only on the key and the shard count, so no lookup table is needed and adding rows never reassigns
existing ones. Growing from n to m shards moves a fraction 1 - n/m of the rows, all of them to the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.llm.columns import row_hash
from tracegrid.llm.spread import with_group_index

# The multiplier of the published algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key. Vectorized; each key takes about ln(num_shards) iterations."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _MULTIPLIER + np.uint64(1)
        next_shards = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((keys >> np.uint64(33)) + np.uint64(1))
        )
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a key of any type.

    Keys are hashed as strings, so widening a numeric type does not change the assignment.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return jump_hash_udf(F.xxhash64(key.cast("string")))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a contiguous zero-based index within the shard, ordered by row hash.

    Rows with equal keys, including null, share a shard, and duplicate rows each get their own slot. No task has to hold
    a whole shard or all rows for a key. Empty input returns an empty result.
    """
    shard = shard_for_key(F.col(key), num_shards).alias("shard")
    sharded_df = df.drop("shard", "slot").select(
        shard, row_hash().alias("draw"), F.struct("*").alias("row")
    )
    return with_group_index(sharded_df, "shard", ["draw"], "slot").select(
        "row.*", "shard", "slot"
    )


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their ``shard`` and ``new_shard``."""
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(F.col(key), num_shards),
            "new_shard": shard_for_key(F.col(key), new_num_shards),
        }
    )
    return sharded_df.filter(F.col("shard") != F.col("new_shard"))


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to new ``shard=<n>/chunk=<m>`` partitions, each one file of consecutive slots."""
    chunked_df = sharded_df.withColumn(
        "chunk", F.call_function("div", F.col("slot"), F.lit(rows_per_file))
    )
    sorted_df = chunked_df.repartition("shard", "chunk").sortWithinPartitions(
        "shard", "chunk", "slot"
    )
    sorted_df.write.partitionBy("shard", "chunk").parquet(path)
