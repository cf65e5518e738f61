"""Pack document pieces into as few training sequences as possible.

The whole corpus is solved as one bin-packing problem, so no space is wasted at partition boundaries. Spark computes a
histogram of piece lengths, the packing plan groups those lengths into sequences, and a join assigns the n-th piece of
each length to the n-th slot for that length.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegrid.llm.columns import row_hash
from tracegrid.llm.packing_plan import (
    BinGroup,
    best_fit_decreasing,
    reduce_by_dominance,
)
from tracegrid.llm.spread import with_group_index
from tracegrid.operators.lookup import broadcast_if_fits
from tracegrid.storage import materialize

SEQUENCE_TOKENS = 2048
_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


def _build_placements(spark: SparkSession, plan: list[BinGroup]) -> DataFrame:
    """Build one row per bin group and length, with the rank range of its pieces and their first sequence and offset."""
    rows, ranks, sequence_id = [], {}, 0
    for group in plan:
        offset = 0
        for length, copies in group.contents:
            first_rank = ranks.get(length, 0)
            ranks[length] = first_rank + copies * group.count
            rows.append(
                dict(
                    zip(
                        _PLACEMENT_COLUMNS,
                        (
                            length,
                            first_rank,
                            ranks[length],
                            copies,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            offset += copies * length
        sequence_id += group.count
    schema = pa.schema([(name, pa.int64()) for name in _PLACEMENT_COLUMNS])
    return materialize(
        spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1), "places"
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece ``(doc_id, piece, length, ...)`` to a slot in a sequence of at most ``capacity`` tokens.

    Adds or replaces ``sequence_id`` (consecutive from 0), ``offset`` (contiguous within the sequence) and ``dominant``
    (whether the dominance reduction fixed that sequence). Other columns are passed through, so drop any that are not
    needed. Pieces of equal length are ordered by row hash, so the result does not depend on partitioning. Duplicate
    rows each get their own slot, and empty input gives an empty result. Raises ``ValueError`` if a length is not
    between 1 and ``capacity``.
    """
    payload = pieces.drop("sequence_id", "offset", "dominant")
    length = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("long")
    )
    rows = payload.select(
        length.alias("length"), row_hash().alias("draw"), F.struct("*").alias("row")
    )
    ranked = with_group_index(rows, "length", ["draw"], "rank")

    counts = dict(ranked.groupBy("length").count().collect())
    if 0 in counts:
        raise ValueError(f"{counts[0]} pieces have no length between 1 and {capacity}.")
    fixed_bins, remaining_counts = reduce_by_dominance(counts, capacity)
    slots = _build_placements(
        pieces.sparkSession,
        fixed_bins + best_fit_decreasing(remaining_counts, capacity),
    )

    index = F.col("rank") - F.col("first_rank")
    placed = ranked.join(broadcast_if_fits(slots), "length").filter(
        (index >= 0) & (F.col("rank") < F.col("end_rank"))
    )
    return placed.select(
        "row.*",
        (
            F.col("first_sequence") + F.call_function("div", index, F.col("copies"))
        ).alias("sequence_id"),
        (F.col("first_offset") + index % F.col("copies") * F.col("length")).alias(
            "offset"
        ),
        (F.col("first_sequence") < sum(group.count for group in fixed_bins)).alias(
            "dominant"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into rows of ``(sequence_id, doc_ids, offsets, ids)``.

    ``offsets`` holds the start of each piece, for masking attention across documents. Each aggregation group holds
    only one sequence.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
