"""Approximate percentiles with bounded rank error, computed from fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.functions.clock import (
    DAY,
    day_of,
    day_start,
    month_of,
    month_start,
    period_index,
)
from tracegrid.operators.blocks import (
    BLOCK_COLUMN,
    IS_OWN_ROW_COLUMN,
    block_window,
    with_overlapping_blocks,
)
from tracegrid.operators.reshape import aggregate_per_gas
from tracegrid.operators.samples import mask_readings, filter_valid_time


def _percentile_columns(percents: Sequence[int]) -> list[Column]:
    return [
        F.get("estimates", i).alias(f"p{percent:02d}")
        for i, percent in enumerate(percents)
    ]


def monthly_percentiles(
    samples: DataFrame, percents: Sequence[int] = (5, 50, 95, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of all readings per site, UTC month and gas, with rank error at most ``1 / accuracy``."""
    quantiles = [percent / 100 for percent in percents]
    monthly_df = aggregate_per_gas(
        mask_readings(filter_valid_time(samples)),
        ["site", month_start("utc_time").alias("month")],
        lambda gas: {
            "n": F.count(gas.reading),
            "estimates": F.percentile_approx(gas.reading, quantiles, accuracy),
        },
    )
    return monthly_df.filter(F.col("n") > 0).select(
        "site",
        month_of("month").alias("month"),
        "gas",
        "n",
        *_percentile_columns(percents),
    )


def daily_digests(series: DataFrame, max_points: int = 100) -> DataFrame:
    """Build a quantile sketch of at most ``max_points`` weighted ``points`` per site, gas and day.

    Each day's sorted values are split into equal-sized chunks, each represented by its middle value. The relative rank
    error is then below ``1 / max_points`` for any union of days.
    """
    daily_df = aggregate_per_gas(
        series,
        [day_of("local_time").alias("day"), "site"],
        lambda gas: {"values": F.sort_array(F.collect_list(gas.avg))},
    )
    n = F.size("values")
    chunk_size = F.ceil(n / max_points).cast("int")

    def build_point(start: Column) -> Column:
        weight = F.least(chunk_size, n - start)
        return F.struct(
            F.get("values", start + (weight / 2).cast("int")).alias("value"),
            weight.alias("weight"),
        )

    points = F.transform(F.sequence(F.lit(0), n - 1, chunk_size), build_point)
    return daily_df.filter(n > 0).select("site", "gas", "day", points.alias("points"))


def trailing_percentiles(
    digests: DataFrame, percents: Sequence[int] = (5, 50, 95), window_days: int = 30
) -> DataFrame:
    """Estimate rolling percentiles over the ``window_days`` days ending on each day, from :func:`daily_digests`."""
    indexed_df = digests.withColumn("day_no", period_index(day_start("day"), DAY))
    trailing_window = (
        block_window("site", "gas").orderBy("day_no").rangeBetween(1 - window_days, 0)
    )
    rolling_df = (
        with_overlapping_blocks(
            indexed_df, "day_no", 6 * window_days, before=window_days - 1
        )
        .withColumn("points", F.collect_list("points").over(trailing_window))
        .filter(IS_OWN_ROW_COLUMN)
        .select(BLOCK_COLUMN, "site", "gas", "day", F.inline(F.flatten("points")))
        .groupBy(BLOCK_COLUMN, "site", "gas", "day")
        .agg(
            F.sum("weight").alias("n"),
            F.percentile(
                "value", [percent / 100 for percent in percents], F.col("weight")
            ).alias("estimates"),
        )
    )
    return rolling_df.select("site", "gas", "day", "n", *_percentile_columns(percents))
