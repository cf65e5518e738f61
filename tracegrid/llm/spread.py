"""Skew-resistant joins, sampling and row numbering that never send a huge group or a whole table to one task."""

from collections.abc import Callable, Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracegrid.functions.numbers import bit_mask
from tracegrid.llm.shipping import broadcast_model
from tracegrid.operators.lookup import broadcast_if_fits, fits_in_memory
from tracegrid.session import get_shuffle_partitions
from tracegrid.storage import materialize, materialize_and_cleanup

_BITMAP_ADDRESS_BITS = 20
_SPARK_HASH_SEED = 42


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join possibly skewed rows to a lookup table with one row per key. Both inputs must be materialized.

    A lookup table too large to broadcast is joined on the key and a salt hashed from the ``spread_by`` column. Each
    lookup row is replicated only for the salts that occur with its key, which avoids replicating rare keys.
    """
    if fits_in_memory(lookup_df):
        return df.join(F.broadcast(lookup_df), key, "left")
    salted_df = df.withColumn(
        "salt",
        F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    salted_lookup_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "salt"], "left").drop("salt")


def _build_key_bitmap(
    lookup_df: DataFrame, key: str
) -> tuple[DataFrame, Column, Column]:
    """Return a bitmap of key hashes as ``(word, bits)`` rows, plus expressions for a key's word and bit indices."""
    word_index = F.shiftrightunsigned(F.xxhash64(key), 64 - _BITMAP_ADDRESS_BITS)
    bit_index = F.xxhash64(key).bitwiseAND(63)
    return (
        lookup_df.groupBy(word_index.alias("word")).agg(
            bit_mask(bit_index).alias("bits")
        ),
        word_index,
        bit_index,
    )


def sieve(lookup_df: DataFrame, key: str) -> Callable[[list[str]], np.ndarray]:
    """Build a membership test for use inside tasks that flags the strings ``prefilter_by_bitmap`` would keep."""
    bitmap_table = _build_key_bitmap(lookup_df, key)[0].toArrow()
    bitmap = np.zeros(1 << _BITMAP_ADDRESS_BITS, np.int64)
    bitmap[bitmap_table["word"].to_numpy()] = bitmap_table["bits"].to_numpy()
    bitmap_broadcast = broadcast_model(lookup_df.sparkSession, bitmap.view(np.uint64))

    def might_contain(keys: list[str]) -> np.ndarray:
        hashes = np.array(
            [xxhash.xxh64_intdigest(key.encode(), _SPARK_HASH_SEED) for key in keys],
            np.uint64,
        )
        return (
            bitmap_broadcast.value[hashes >> (64 - _BITMAP_ADDRESS_BITS)]
            >> (hashes & 63)
            & 1
        ).astype(bool)

    return might_contain


def prefilter_by_bitmap(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key may be in a materialized lookup table, without shuffling them.

    Only a fixed-size bitmap of key hashes is broadcast. There are no false negatives, but the false positive rate grows
    with the size of the lookup table.
    """
    bitmap_df, word_index, bit_index = _build_key_bitmap(lookup_df, key)
    is_bit_set = (word_index == F.col("word")) & (
        F.bit_get("bits", bit_index.cast("int")) == 1
    )
    return df.join(F.broadcast(bitmap_df), is_bit_set, "left_semi")


def prefiltered_inner_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner-join rows to a materialized lookup table when few of them are expected to match.

    At most the rows that pass ``prefilter_by_bitmap`` are shuffled.
    """
    if fits_in_memory(lookup_df):
        return df.join(F.broadcast(lookup_df), key)
    return prefilter_by_bitmap(df, lookup_df, key).join(lookup_df.hint("merge"), key)


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows with the lowest key hashes from a materialized DataFrame.

    Rows are prefiltered by hash, so only about twice that many ever leave their tasks.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(key), 11) / 2**53
    return (
        df.filter(normalized_hash * df.count() <= 2 * size + 64)
        .orderBy(normalized_hash)
        .limit(size)
    )


def with_group_index(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a zero-based row index within each non-null group, and the ``block`` that contains the row.

    Blocks are range partitions of the sorted table. They can split any group or run of ties, and only their sizes are
    exchanged. Rows are materialized before and after sorting so that task retries cannot change the numbering.
    """
    sort_keys = [group_col, *order_by, "serial"]

    def sort_into_blocks() -> DataFrame:
        unsorted_df = materialize(
            df.withColumn("serial", F.monotonically_increasing_id()), "unsorted"
        )
        sorted_df = (
            unsorted_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("serial")
        )
        return sorted_df.withColumns(
            {
                "block": F.spark_partition_id(),
                index_col: F.monotonically_increasing_id(),
            }
        )

    blocks_df = materialize_and_cleanup(df.sparkSession, sort_into_blocks, "sorted")
    block_sizes_df = blocks_df.groupBy(group_col, "block").agg(
        F.count("*").alias("size"), F.min(index_col).alias("first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(group_col).orderBy("block")
    ) - F.col("size")
    offsets_df = materialize(
        block_sizes_df.select(
            group_col, "block", (preceding_count - F.col("first")).alias("shift")
        ),
        "shifts",
    )
    joined_df = blocks_df.join(broadcast_if_fits(offsets_df), [group_col, "block"])
    return joined_df.withColumn(index_col, F.col(index_col) + F.col("shift")).drop(
        "shift"
    )
