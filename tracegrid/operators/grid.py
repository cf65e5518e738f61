"""Dense time grids of minutes, buckets and days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracegrid.functions.clock import (
    MINUTE,
    MINUTES_PER_DAY,
    duration,
    floor_time,
    day_start,
    month_of,
    month_sequence,
    period_index,
    period_start,
)
from tracegrid.functions.numbers import ColumnOrName, as_column
from tracegrid.session import get_shuffle_partitions


def build_month_spans(extents_df: DataFrame) -> DataFrame:
    """Return one row per site and month, from the start of the month of ``oldest`` through the minute of ``youngest``.

    Adds ``month`` and the grid's ``first_time`` and ``last_time`` in that month. Sites without an extent are omitted.
    """
    month_last_minute = day_start(F.add_months("first_day", 1)) - duration(MINUTE)
    months_df = extents_df.withColumn(
        "first_day", F.explode(month_sequence("oldest", "youngest"))
    )
    return months_df.withColumns(
        {
            "month": month_of("first_day"),
            "first_time": day_start("first_day"),
            "last_time": F.least(month_last_minute, floor_time("youngest", MINUTE)),
        }
    ).drop("first_day")


def explode_minutes(
    spans_df: DataFrame, first_minute: ColumnOrName, last_minute: ColumnOrName
) -> DataFrame:
    """Explode each row into one row per minute index in the inclusive range, adding its ``local_time``.

    Spans are split into one-day chunks and repartitioned first, so a multi-year span does not overload a single task.
    """
    chunk_starts = F.sequence(
        as_column(first_minute), as_column(last_minute), F.lit(MINUTES_PER_DAY)
    )
    chunks_df = spans_df.withColumn("piece", F.explode(chunk_starts))
    chunk_minutes = F.sequence(
        "piece", F.least(F.col("piece") + (MINUTES_PER_DAY - 1), as_column(last_minute))
    )
    return (
        chunks_df.repartition(
            get_shuffle_partitions(spans_df.sparkSession), "site", "piece"
        )
        .withColumn("minute", F.explode(chunk_minutes))
        .withColumn("local_time", period_start("minute", MINUTE))
        .drop("piece", "minute")
    )


def reindex_to_minute_grid(minutes_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return one row per minute of the :func:`build_month_spans` output; minutes without samples have null values."""
    bounds_df = spans_df.select(
        "site",
        period_index("first_time", MINUTE).alias("first"),
        period_index("last_time", MINUTE).alias("last"),
    )
    grid_df = explode_minutes(bounds_df, "first", "last").select("site", "local_time")
    return grid_df.join(minutes_df, ["site", "local_time"], "left")


def pad_gaps(df: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Insert null-valued rows for the integers or dates missing between a group's first and last position.

    Each group is sorted in a single task, so the keys must bound the group size (for example, site and month).
    """
    value_cols = [name for name in df.columns if name not in (*keys, position_col)]
    next_position = F.lead(position_col).over(
        Window.partitionBy(*keys).orderBy(position_col)
    )
    ranges_df = df.select(
        *keys,
        position_col,
        F.struct(*value_cols).alias("values"),
        F.coalesce(next_position - 1, position_col).alias("through")
    )
    padded_df = ranges_df.withColumn(
        "padded", F.explode(F.sequence(position_col, "through"))
    )
    padded_df = padded_df.withColumn(
        "values", F.when(F.col("padded") == F.col(position_col), F.col("values"))
    )
    return padded_df.select(*keys, F.col("padded").alias(position_col), "values.*")
