"""Join helpers that broadcast a lookup table only if it is within a size limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
_FIELD_BYTES = 8
_ROW_BYTES = 32


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, which for file-backed tables is the size on disk."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _width(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        payload_bytes = sum(
            (_width(value[field.name], field.dataType) for field in kind), F.lit(0)
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _width(x, kind.elementType),
        )
    elif isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    else:
        return F.lit(_FIELD_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)) + _FIELD_BYTES


def measure_size_bytes(df: DataFrame) -> int:
    """Scan a DataFrame and return the uncompressed size of its rows in bytes."""
    row_bytes = sum(
        (_width(df[index], field.dataType) for index, field in enumerate(df.schema)),
        F.lit(_ROW_BYTES),
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Add a broadcast hint to a table with a few rows per site if its estimated size is within the limit.

    Broadcasting avoids shuffling the rows of high-volume sites. Larger tables fall back to a shuffle join, where
    adaptive query execution splits skewed partitions. Spark overestimates the output size of aggregations over large
    tables, so materialize such summaries first; the estimate is then the size of the written files.
    """
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def fits_in_memory(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether a stored table's uncompressed size is within the limit.

    Paths, headers and IDs compress so well that the size on disk is a poor estimate. It is only used as a pre-check to
    avoid scanning large tables.
    """
    return estimated_bytes(df) <= limit and measure_size_bytes(df) <= limit


def broadcast_if_fits(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Broadcast a stored table that grows with the data if it fits in memory; otherwise hint a sort-merge join."""
    return F.broadcast(df) if fits_in_memory(df, limit) else df.hint("merge")
