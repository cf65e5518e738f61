"""Gap detection, as-of filling and interpolation for minute-level time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.functions.clock import (
    MINUTE,
    MINUTES_PER_DAY,
    day_start,
    month_start,
    period_index,
    period_start,
)
from tracegrid.functions.numbers import bit_mask, integer_divide
from tracegrid.operators.blocks import (
    BLOCK_COLUMN,
    IS_OWN_ROW_COLUMN,
    block_window,
    spread_blocks,
    with_preceding_aggregates,
    with_overlapping_blocks,
)
from tracegrid.operators.grid import explode_minutes
from tracegrid.operators.reshape import gas_values

FILL_METHODS = ("ffill", "bfill", "nearest")


def find_inner_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ranges of missing minutes between a series' rows, as inclusive minute indexes ``first`` and ``last``.

    Each hour's rows are shuffled as a single bitmask, and only the endpoints of each run of set bits are used further.
    """
    minute = period_index("local_time", MINUTE)
    hourly_masks_df = df.groupBy(*keys, integer_divide(minute, 60).alias("hour")).agg(
        bit_mask(minute % 60).alias("mask")
    )

    # A run starts at a set bit that follows an unset bit. Adding one there flips only the run and the bit after it.
    run_start_bits = F.col("mask").bitwiseAND(F.bitwise_not(F.shiftleft("mask", 1)))
    shifted_mask = F.call_function("shiftright", "mask", "bit")
    start_minute = F.col("hour") * 60 + F.col("bit")
    run_length = F.bit_count(shifted_mask.bitwiseXOR(shifted_mask + 1)) - 1
    runs_df = (
        hourly_masks_df.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(59))))
        .filter(F.getbit(run_start_bits, "bit") == 1)
        .select(
            *keys,
            start_minute.alias("opens"),
            (start_minute + run_length - 1).alias("closes"),
        )
    )
    runs_df = runs_df.withColumn(BLOCK_COLUMN, integer_divide("opens", MINUTES_PER_DAY))
    lagged_df = with_preceding_aggregates(
        runs_df, keys, ["opens"], previous=(F.max, "closes")
    )
    gaps_df = lagged_df.select(
        *keys,
        (F.col("previous") + 1).alias("first"),
        (F.col("opens") - 1).alias("last"),
    )
    return gaps_df.filter(F.col("first") <= F.col("last"))


def _find_gaps_with_sources(
    series_df: DataFrame, is_source: Column, leading_only: bool
) -> DataFrame:
    """Return each site's gaps with the minute indexes of the source rows ``before`` and ``after`` them, if any."""
    source_time = F.when(is_source, F.col("local_time"))
    bounds_df = series_df.groupBy("site").agg(
        period_index(day_start(month_start(F.min("local_time"))), MINUTE).alias(
            "first"
        ),
        period_index(F.min(source_time), MINUTE).alias("after"),
        period_index(F.max(source_time), MINUTE).alias("before"),
        period_index(F.max("local_time"), MINUTE).alias("last"),
    )
    null_index = F.lit(None).cast("long")
    leading_gap = F.struct(
        null_index.alias("before"), "first", (F.col("after") - 1).alias("last"), "after"
    )
    trailing_gap = F.struct(
        "before",
        (F.col("before") + 1).alias("first"),
        "last",
        null_index.alias("after"),
    )
    if leading_only:
        return bounds_df.select("site", F.inline(F.array(leading_gap)))
    inner_gaps_df = find_inner_gaps(series_df.filter(is_source), ["site"])
    inner_gaps_df = inner_gaps_df.withColumns(
        {"before": F.col("first") - 1, "after": F.col("last") + 1}
    )
    return bounds_df.select(
        "site", F.inline(F.array(leading_gap, trailing_gap))
    ).unionByName(inner_gaps_df)


def _fill_ranges(method: str, tolerance: int | None) -> list[Column]:
    """Return the ranges of a gap that a method fills. Relies on ``least`` and ``greatest`` ignoring null bounds."""
    before = F.col("before")
    after = F.col("after")
    max_distance = F.lit(tolerance).cast("long")
    midpoint = (
        integer_divide(before + after + 1, 2)
        if method == "nearest"
        else F.lit(None).cast("long")
    )

    def build_range(source: Column, start: Column, end: Column) -> Column:
        return F.struct(
            F.lit(method).alias("method"),
            source.alias("source"),
            start.alias("start"),
            end.alias("end"),
        )

    forward = build_range(
        before, F.col("first"), F.least("last", before + max_distance, midpoint - 1)
    )
    backward = build_range(
        after, F.greatest("first", after - max_distance, midpoint), F.col("last")
    )
    return {"ffill": [forward], "bfill": [backward], "nearest": [forward, backward]}[
        method
    ]


def compute_asof_fills(
    series_df: DataFrame,
    columns: Sequence[str],
    methods: Sequence[str] = FILL_METHODS,
    tolerance: int | None = None,
    leading_only: bool = False,
) -> DataFrame:
    """For each method, return the missing minutes that match a source row, with its ``source_time`` and values.

    A source row has at least one non-null value; its nulls are copied, not filled. A site's grid runs from the start
    of its earliest row's month through its latest row. Only the minutes that get filled are generated.

    Args:
        series_df: Minute-level rows with ``site``, ``local_time`` and the value columns.
        columns: The value columns.
        methods: Any of ``ffill`` (previous source), ``bfill`` (next source) and ``nearest`` (the later one on a tie).
        tolerance: Maximum distance to the source in minutes; ``None`` is unlimited.
        leading_only: Fill only the minutes before a site's first source, which are flagged by ``is_leading``.
    """
    if not methods or not set(methods) <= set(FILL_METHODS):
        raise ValueError(
            f"Fill methods are {', '.join(FILL_METHODS)}; got {list(methods)}."
        )
    is_source = F.coalesce(*columns).isNotNull()
    fill_ranges = F.array(
        *(
            fill_range
            for method in methods
            for fill_range in _fill_ranges(method, tolerance)
        )
    )
    ranges_df = (
        _find_gaps_with_sources(series_df, is_source, leading_only)
        .select(
            "site", F.col("before").isNull().alias("is_leading"), F.inline(fill_ranges)
        )
        .filter(F.col("source").isNotNull() & (F.col("start") <= F.col("end")))
    )
    targets_df = explode_minutes(ranges_df, "start", "end").withColumn(
        "source_time", period_start("source", MINUTE)
    )
    sources_df = series_df.select(
        "site", F.col("local_time").alias("source_time"), *columns
    )
    filled_df = targets_df.join(sources_df, ["site", "source_time"])
    return filled_df.select(
        "site", "method", "local_time", "source_time", "is_leading", *columns
    )


def fill_series(
    series_df: DataFrame,
    columns: Sequence[str],
    method: str,
    tolerance: int | None = None,
    leading_only: bool = False,
) -> DataFrame:
    """Merge one method's :func:`compute_asof_fills` into the series; ``source_time`` is null on all other rows."""
    fills_df = compute_asof_fills(series_df, columns, [method], tolerance, leading_only)
    fills_df = fills_df.select(
        "site", "local_time", "source_time", F.struct(*columns).alias("copied")
    )
    filled_cols = (
        F.coalesce(name, F.col("copied")[name]).alias(name) for name in columns
    )
    return series_df.join(fills_df, ["site", "local_time"], "full").select(
        "site", "local_time", *filled_cols, "source_time"
    )


def interpolate_gaps(series_df: DataFrame, max_minutes: int = 5) -> DataFrame:
    """Return linearly interpolated values per gas for gaps of up to ``max_minutes``; longer gaps are skipped."""
    minutes_df = series_df.withColumn("minute", period_index("local_time", MINUTE))
    blocks_df = with_overlapping_blocks(
        minutes_df, "minute", MINUTES_PER_DAY, before=max_minutes + 1
    ).transform(spread_blocks, series_df)
    window = block_window("site", "gas").orderBy("minute")
    gaps_df = (
        gas_values(blocks_df, BLOCK_COLUMN, IS_OWN_ROW_COLUMN, "minute")
        .withColumns(
            {
                "start": F.lag("minute").over(window),
                "start_value": F.lag("value").over(window),
            }
        )
        .withColumn("gap", F.col("minute") - F.col("start") - 1)
        .filter(F.col(IS_OWN_ROW_COLUMN) & F.col("gap").between(1, max_minutes))
    )
    value_offset = (
        (F.col("value") - F.col("start_value")) * F.col("step") / (F.col("gap") + 1)
    )
    return gaps_df.withColumn("step", F.explode(F.sequence(F.lit(1), "gap"))).select(
        "site",
        "gas",
        period_start(F.col("start") + F.col("step"), MINUTE).alias("local_time"),
        F.col("gap").cast("int").alias("gap_minutes"),
        (F.col("start_value") + value_offset).alias("value"),
    )
