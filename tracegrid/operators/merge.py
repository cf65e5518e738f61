"""Merge new 1-minute rows into existing monthly partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracegrid.functions.clock import MINUTE, add_hours, floor_time, month_of
from tracegrid.functions.numbers import round_scaled
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.variables import PUBLISHED_DECIMAL_PLACES

MONTH_KEY = ["site", "month"]

STORED, NEW, BOTH = "stored", "new", "both"

REASON_BEFORE_CHECKPOINT = "before the mark"


def with_month(df: DataFrame, time_column: str = "local_time") -> DataFrame:
    """Add the ``month`` partition column."""
    return df.withColumn("month", month_of(time_column))


def with_cutoff(months: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a ``cutoff`` to each affected month: the site's checkpoint if the month is already stored, otherwise null."""
    stored_months = (
        stored.select(*MONTH_KEY).distinct().withColumn("month_stored", F.lit(True))
    )
    return months.join(stored_months, MONTH_KEY, "left").withColumns(
        {
            "cutoff": F.when(F.col("month_stored"), F.col("mark")),
            "month_stored": F.col("month_stored").isNotNull(),
        }
    )


def filter_from_cutoff(minutes: DataFrame, months: DataFrame) -> DataFrame:
    """Add ``month`` and keep the rows at or after that month's cutoff, or all rows if it has no cutoff."""
    cutoffs = broadcast_if_small(months.select(*MONTH_KEY, "cutoff"))
    is_in_range = F.col("cutoff").isNull() | (F.col("local_time") >= F.col("cutoff"))
    return (
        with_month(minutes)
        .join(cutoffs, MONTH_KEY, "left")
        .filter(is_in_range)
        .drop("cutoff")
    )


def drop_samples_before_cutoff(samples: DataFrame, months: DataFrame) -> DataFrame:
    """Drop samples older than the earliest minute accepted by any of their site's months.

    ``months`` provides ``first_time``, ``cutoff`` and ``utc_offset`` for each affected month. The lower bound is
    converted to UTC before the join, so each sample needs only one comparison.
    """
    start_utc = add_hours(F.greatest("first_time", "cutoff"), -F.col("utc_offset"))
    bounds = broadcast_if_small(
        months.groupBy("site").agg(F.min(start_utc).alias("needed_from"))
    )
    return (
        samples.join(bounds, "site")
        .filter(F.col("utc_time") >= F.col("needed_from"))
        .drop("needed_from")
    )


def get_late_samples(samples: DataFrame, months: DataFrame) -> DataFrame:
    """Return the samples whose minute precedes their month's cutoff, as rejected lines with a ``reason``."""
    offsets = broadcast_if_small(months.select("site", "utc_offset").distinct())
    minute = floor_time(add_hours("utc_time", "utc_offset"), MINUTE)
    minutes = samples.join(offsets, "site").withColumn("minute", minute)
    joined = with_month(minutes, "minute").join(
        broadcast_if_small(months.select(*MONTH_KEY, "cutoff")), MONTH_KEY
    )
    late = joined.filter(F.col("minute") < F.col("cutoff"))
    return late.select(
        *MONTH_KEY,
        "source_file",
        "line_no",
        F.lit(REASON_BEFORE_CHECKPOINT).alias("reason")
    )


def union_with_origin(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Union both inputs without deduplicating and tag each row's ``origin``. Missing columns are filled with null."""
    return stored.withColumn("origin", F.lit(STORED)).unionByName(
        new.withColumn("origin", F.lit(NEW)), allowMissingColumns=True
    )


def merge_averaging_overlap(
    stored: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Merge stored and new rows into one row per minute.

    Where they overlap, each column (including standard deviations) is the unweighted mean of its non-null values.
    """
    is_new = F.col("origin") == NEW
    origin = (
        F.when(F.bool_and(is_new), NEW).when(F.bool_or(is_new), BOTH).otherwise(STORED)
    )
    grouped = union_with_origin(stored, new).groupBy(*MONTH_KEY, "local_time")
    return grouped.agg(
        *(F.avg(name).alias(name) for name in columns), origin.alias("origin")
    )


def with_origin(df: DataFrame, replaced_months: DataFrame) -> DataFrame:
    """Add ``origin``: ``NEW`` for rows in fully replaced months and ``STORED`` for all others."""
    months = broadcast_if_small(
        replaced_months.select(*MONTH_KEY, F.lit(NEW).alias("origin"))
    )
    return df.join(months, MONTH_KEY, "left").fillna({"origin": STORED})


def with_time_rank(df: DataFrame) -> DataFrame:
    """Add ``time_rank``: 1 plus the number of earlier rows in the same site and month.

    Ranking distinct minutes bounds each window partition by the minutes in a month, regardless of duplicate rows.
    """
    key = [*MONTH_KEY, "local_time"]
    window = (
        Window.partitionBy(*MONTH_KEY)
        .orderBy("local_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank = F.sum("count").over(window) - F.col("count") + 1
    return df.join(df.groupBy(*key).count().select(*key, rank.alias("time_rank")), key)


def round_values(
    df: DataFrame, columns: Sequence[str], places: int | None = PUBLISHED_DECIMAL_PLACES
) -> DataFrame:
    """Round columns the same way as in published files. Pass ``places=None`` to disable rounding."""
    return (
        df
        if places is None
        else df.withColumns({name: round_scaled(name, places) for name in columns})
    )
