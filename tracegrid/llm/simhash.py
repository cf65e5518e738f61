"""Near-duplicate text detection using SimHash and exact Hamming neighbour search with vantage-point trees.

Fingerprints are deduplicated before the search, so any number of exact copies counts as one point. The top levels of a
vantage-point tree partition them into shards. Each fingerprint is indexed in its home shard, where it is flagged
``resident``, and replicated as a query to shards whose boundary lies within the search radius. Each shard builds the
rest of the tree over its resident fingerprints and queries it with both resident and replicated ones.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.llm.arrays import iter_texts, slices, split_text_chunks
from tracegrid.llm.columns import document_key, text_or_empty
from tracegrid.llm.components import UnionFind, connected_components
from tracegrid.llm.shipping import limit_arrow_batch_size
from tracegrid.llm.spread import hash_sample, salted_left_join
from tracegrid.llm.vantage_tree import VantageTree, compute_tree_depth
from tracegrid.operators.lookup import broadcast_if_fits
from tracegrid.session import get_shuffle_partitions
from tracegrid.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
_WHITE_SPACE = re.compile(rb"\s")
_HASH_BATCH_SIZE = 2**16 - 1


@dataclass(frozen=True)
class TreeSizes:
    """Partition sizes for the search, measured in fingerprints. They do not affect the result.

    ``sample`` caps the sample used to choose the shards' vantage points. A shard with more than ``task`` fingerprints,
    including replicas, is searched in parts. ``tree`` is the target size of each tree in a forest.
    """

    leaf: int = 128
    shard: int = 32_768
    task: int = 524_288
    tree: int = 524_288
    sample: int = 16_384


def _iter_shingles(text: bytes, shingle_size: int) -> Iterator[Iterable[bytes]]:
    """Yield all shingles of a text, one chunk at a time."""
    words, is_short = [], True
    for chunk in split_text_chunks(text, _WHITE_SPACE):
        words = words[max(len(words) - shingle_size + 1, 0) :] + chunk.lower().split()
        is_short &= len(words) < shingle_size
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    if words and is_short:
        yield [b" ".join(words)]


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_size):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        num_shingles += len(hashes)
        for batch in slices(len(hashes), _HASH_BATCH_SIZE):
            bit_counts += (
                np.unpackbits(hashes[batch].view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def fingerprint(text: Column, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long, setting each bit that is set in more than half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count once per occurrence. A text
    with fewer than ``shingle_size`` words forms a single shingle; null or blank text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_size) for text in iter_texts(texts)],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _assign_trees(
    points_df: DataFrame, num_points: int, max_distance: int, sizes: TreeSizes
) -> tuple[DataFrame, float]:
    """Return one row per fingerprint and assigned ``tree``, along with the expected tree size.

    Search cost per tree grows roughly as size^1.7, so a large corpus is partitioned into a forest. By the pigeonhole
    principle, two neighbours match in at least one of ``max_distance + 1`` disjoint bit bands. Each value of each band
    gets its own tree, and the bands widen as the corpus grows.
    """
    num_bands = max_distance + 1
    band_bits = min(compute_tree_depth(num_points, sizes.tree), 64 // num_bands)
    if 2**band_bits <= num_bands:
        return points_df.withColumn("tree", F.lit(0).cast("long")), num_points
    band_values = [
        F.shiftright("fingerprint", band * band_bits).bitwiseAND(2**band_bits - 1)
        for band in range(num_bands)
    ]
    tree_ids = F.array(
        *(value + band * 2**band_bits for band, value in enumerate(band_values))
    )
    return points_df.withColumn("tree", F.explode(tree_ids)), num_points / 2**band_bits


def _route_to_shards(
    points_df: DataFrame, max_distance: int, sizes: TreeSizes
) -> DataFrame:
    """Route each fingerprint to its home shard as ``resident`` and replicate it to nearby shards as a query."""
    assigned_df, tree_size = _assign_trees(
        points_df, points_df.count(), max_distance, sizes
    )
    sample_rows = hash_sample(points_df, "fingerprint", sizes.sample).collect()
    sample_points = np.array(
        [row.fingerprint for row in sample_rows] or [0], np.int64
    ).view(np.uint64)
    routing_tree = VantageTree(
        sample_points, compute_tree_depth(tree_size, sizes.shard)
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = _to_uint64(batch["fingerprint"])
            home_shards = routing_tree.home(fingerprints)
            for row_indices, shard in routing_tree.reach(fingerprints, max_distance):
                home_shard = home_shards[row_indices]
                # Replicate in only one direction per shard pair. Parity picks the direction to balance the load.
                should_route = (shard > home_shard) == ((shard + home_shard) % 2 == 1)
                routed = batch.take(row_indices).append_column("shard", pa.array(shard))
                yield routed.append_column(
                    "resident", pa.array(shard == home_shard)
                ).filter(should_route)

    return assigned_df.mapInArrow(
        route_batches, "fingerprint long, tree long, shard long, resident boolean"
    )


def _assign_tiles(routed_df: DataFrame, sizes: TreeSizes) -> DataFrame:
    """Add a ``tile`` column. A normal shard has only tile 0; an oversized shard has one tile per pair of its parts."""
    part_counts_df = routed_df.groupBy("tree", "shard").agg(
        F.ceil(F.count("*") / sizes.task).alias("parts")
    )
    oversized_df = materialize(part_counts_df.filter("parts > 1"), "crowded-shards")
    df = routed_df.join(
        broadcast_if_fits(oversized_df), ["tree", "shard"], "left"
    ).fillna({"parts": 1})
    df = df.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    part_id = F.pmod(F.xxhash64("fingerprint"), "parts")
    tile = F.least(part_id, "other") * F.col("parts") + F.greatest(part_id, "other")
    return df.select(*routed_df.columns, tile.alias("tile"))


def _find_links(
    points_df: DataFrame, max_distance: int, sizes: TreeSizes, spanning: bool
) -> DataFrame:
    """Return ``(left, right)`` edges between neighbouring fingerprints, which must be distinct and materialized.

    If ``spanning`` is set, return only enough edges to preserve the connected components.
    """

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        unsigned = _to_uint64(tile["fingerprint"])
        signed = tile["fingerprint"].to_numpy()
        resident_indices = np.flatnonzero(tile["resident"].to_numpy())
        if not len(resident_indices):
            return
        tree = VantageTree(
            unsigned[resident_indices],
            compute_tree_depth(len(resident_indices), sizes.leaf),
        )
        union_find = UnionFind(len(unsigned))
        for query_indices, match_indices in tree.neighbours(unsigned, max_distance):
            if spanning:
                union_find.join(query_indices, resident_indices[match_indices])
            else:
                yield pa.record_batch(
                    {
                        "left": signed[query_indices],
                        "right": signed[resident_indices[match_indices]],
                    }
                )
        roots = signed[union_find.root]
        yield pa.record_batch({"left": roots, "right": signed}).filter(roots != signed)

    partition_keys = ["tree", "shard", "tile"]
    tiles_df = _assign_tiles(
        materialize(_route_to_shards(points_df, max_distance, sizes), "visits"), sizes
    )
    partitioned_df = tiles_df.repartition(
        get_shuffle_partitions(points_df.sparkSession), *partition_keys
    )
    return partitioned_df.groupBy(*partition_keys).applyInArrow(
        find_tile_edges, "left long, right long"
    )


def _deduplicate_fingerprints(fingerprints_df: DataFrame) -> DataFrame:
    return materialize(
        fingerprints_df.select("fingerprint").dropna().distinct(),
        "distinct-fingerprints",
    )


def find_near_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    sizes: TreeSizes = TreeSizes(),
) -> DataFrame:
    """Return the distinct pairs ``left < right`` of non-null ``fingerprint`` values within ``max_distance`` bits."""
    edges_df = _find_links(
        _deduplicate_fingerprints(fingerprints_df), max_distance, sizes, spanning=False
    ).filter("left != right")
    return edges_df.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    ).distinct()


def find_near_duplicate_texts(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    sizes: TreeSizes = TreeSizes(),
) -> DataFrame:
    """Cluster ``(doc_id, text)`` documents by transitively linking fingerprints within ``max_distance`` bits.

    Returns one row per input row with ``doc_id``, ``fingerprint``, ``component_id`` (the cluster's smallest id),
    ``kept`` (whether this is that canonical document) and ``identity``. Null and blank texts have fingerprint 0 and are
    clustered like any other. Null ids sort last, and a hash of the text breaks ties between equal ids. Duplicate rows
    get identical results. Other columns are ignored, and empty input returns an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fingerprints_df = docs.select(
        document_key().alias("identity"),
        fingerprint(text_or_empty(), shingle_size).alias("fingerprint"),
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    edges_df = _find_links(
        _deduplicate_fingerprints(fingerprints_df), max_distance, sizes, spanning=True
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    members_df = salted_left_join(
        fingerprints_df, components_df, "fingerprint", spread_by="identity"
    )
    members_df = materialize(
        members_df.withColumn("component", F.coalesce("component", "fingerprint")),
        "members",
    )

    min_key = F.min(F.struct(F.col("identity.doc_id").isNull(), "identity"))["identity"]
    clusters_df = members_df.groupBy("component").agg(
        min_key.alias("keeper"), F.count("*").alias("size")
    )
    canonical_df = materialize(clusters_df.filter("size > 1").drop("size"), "keepers")
    canonical_key = F.coalesce("keeper", "identity")
    return salted_left_join(
        members_df, canonical_df, "component", spread_by="identity"
    ).select(
        "identity.doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("identity")).alias("kept"),
        "identity",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``find_near_duplicate_texts``.

    If several rows share the canonical id and text, a hash of the other columns breaks the tie.
    """
    key_counts_df = (
        find_near_duplicate_texts(docs, shingle_size, max_distance)
        .groupBy("identity", "kept")
        .count()
    )
    duplicate_keys_df = materialize(
        key_counts_df.filter("NOT kept OR count > 1").drop("count"), "surplus"
    )
    unique_df = docs.join(
        broadcast_if_fits(duplicate_keys_df),
        document_key() == duplicate_keys_df["identity"],
        "left_anti",
    )
    tied_keys_df = duplicate_keys_df.filter("kept")
    if tied_keys_df.isEmpty():
        return unique_df
    tied_df = docs.join(
        broadcast_if_fits(tied_keys_df),
        document_key() == tied_keys_df["identity"],
        "left_semi",
    )
    tied_df = tied_df.select(
        document_key().alias("identity"), F.struct("*").alias("row")
    )
    deduplicated_df = tied_df.groupBy("identity").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*"))
