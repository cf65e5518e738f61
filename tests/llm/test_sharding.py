"""Tests for jump consistent hashing, slot assignment and shard files."""

from collections import Counter
from zlib import crc32

import numpy as np
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tracegrid.llm.queries import document_shards, read_table
from tracegrid.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from tracegrid.llm.spread import with_group_index

KEYS = np.random.default_rng(3).integers(2**64, size=100_000, dtype=np.uint64)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_vectorised_jump_hash_matches_scalar_reference():
    for num_shards in (1, 2, 24, 100_000):
        assert jump_hash(KEYS[:500], num_shards).tolist() == [
            reference_jump_hash(key, num_shards) for key in KEYS[:500].tolist()
        ]


def test_adding_shards_moves_only_a_proportional_share_of_keys():
    before = jump_hash(KEYS, 24)
    after = jump_hash(KEYS, 30)
    assert ((before == after) | (after >= 24)).all()
    assert abs((before != after).mean() - 6 / 30) < 0.005
    assert np.bincount(after).max() < 1.1 * np.bincount(after).min()


def test_edge_case_rows_get_same_slots_for_any_shuffle_partition_count(spark):
    docs = make_documents(
        spark,
        [*EDGE_CASE_TEXTS, "x" * 10**6] * 20,
        (None, "a"),
        (None, "b"),
        (3, "again"),
        (3, "again"),
    )
    docs = with_conflicting_columns(docs, "shard", "slot", "row", "block", "count")
    assigned_rows = collect_sorted_rows(
        assign_shards(docs, 3), "shard", "slot", "doc_id", "text"
    )
    assert_contiguous_slots([row[:2] for row in assigned_rows])
    assert Counter(row[2:] for row in assigned_rows) == Counter(
        collect_sorted_rows(docs, "doc_id", "text")
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        assert (
            collect_sorted_rows(
                assign_shards(docs.repartition(4), 3), "shard", "slot", "doc_id", "text"
            )
            == assigned_rows
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert assign_shards(docs.limit(0), 3).count() == 0


def test_files_contain_consecutive_slots_and_resharding_reports_moved_rows(
    spark, tmp_path
):
    docs = make_documents(spark, map(str, range(300)))
    assigned_df = assign_shards(docs, 4)
    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=50)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *assigned_df.columns
    ) == collect_sorted_rows(assigned_df)
    (first_file,) = (tmp_path / "shards" / "shard=2" / "chunk=0").glob("*.parquet")
    assert [row.slot for row in spark.read.parquet(str(first_file)).collect()] == list(
        range(50)
    )
    assert collect_sorted_rows(
        find_moved_rows(docs, 4, 5), "doc_id"
    ) == collect_sorted_rows(assign_shards(docs, 5).filter("shard = 4"), "doc_id")


def test_query_assigns_shards_by_key_hash(spark, corpus_dir):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    ):
        key = xxhash.xxh64_intdigest(str(doc_id).encode(), seed=42)
        data = text.encode()
        expected.append(
            (
                doc_id,
                len(data) + 8,
                crc32(data),
                "key",
                reference_jump_hash(key, 24),
                reference_jump_hash(key, 25),
            )
        )
    shards_df = document_shards(spark, corpus_dir)
    assert collect_sorted_rows(shards_df.drop("slot")) == expected
    assert_contiguous_slots(collect_sorted_rows(shards_df, "shard", "slot"))


def test_skewed_key_is_indexed_across_multiple_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "'equal' AS text"
    )
    indexed_df = with_group_index(skewed_df, "key", ["text"], "slot")
    assert_contiguous_slots(collect_sorted_rows(indexed_df, "key", "slot"))
    assert max(Counter(collect_sorted_rows(indexed_df, "block")).values()) < 1600
