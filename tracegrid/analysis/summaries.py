"""Shared analysis helpers: hourly means and pooling of summary statistics into longer periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracegrid.functions.clock import HOUR, add_hours, period_index, period_start
from tracegrid.functions.numbers import exact_mean
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.operators.reshape import aggregate_per_gas
from tracegrid.variables import CO2, GASES, Gas

# Minimum number of minutes required for a representative hourly mean.
MIN_MINUTES_PER_HOUR = 30


def hourly_means(
    series: DataFrame,
    gases: Sequence[Gas] = GASES,
    min_minutes: int = MIN_MINUTES_PER_HOUR,
    time: str = "local_time",
) -> DataFrame:
    """Compute the ``mean`` per ``site``, ``gas`` and ``hour`` index, for hours with at least ``min_minutes`` values."""
    hourly_df = aggregate_per_gas(
        series,
        ["site", period_index(time, HOUR).alias("hour")],
        lambda gas: {"minutes": F.count(gas.avg), "mean": exact_mean(gas.avg)},
        gases,
    )
    return hourly_df.filter(F.col("minutes") >= min_minutes).drop("minutes")


def hour_start(alias: str = "hour_start", hour_col: str = "hour") -> Column:
    """Convert an hour index to its start timestamp, in a column named ``alias``."""
    return period_start(hour_col, HOUR).alias(alias)


def with_utc_time(series: DataFrame, sites: DataFrame) -> DataFrame:
    """Add a ``utc_time`` column using each site's UTC offset. Unregistered sites are dropped."""
    joined_df = series.join(
        broadcast_if_small(sites.select("site", "utc_offset")), "site"
    )
    return joined_df.withColumn(
        "utc_time", add_hours("local_time", -F.col("utc_offset"))
    )


def utc_hourly_co2(series: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the :func:`hourly_means` of CO2 by UTC hour, so that sites can be compared."""
    return hourly_means(with_utc_time(series, sites), [CO2], time="utc_time").drop(
        "gas"
    )


def pool_summaries(
    summaries: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial ``n``, ``mean`` and ``sd`` summaries into pooled statistics per key, plus any ``extra_aggs``.

    Deviations are measured from the pooled mean to avoid the catastrophic cancellation of a raw sum of squares. All
    rows for a key are processed in one task, so groups must be small, such as the days of a year.
    """
    n, mean = F.col("n"), F.col("mean")
    group_window = Window.partitionBy(*keys)
    with_pooled_mean_df = summaries.withColumn(
        "centre", F.sum(n * mean).over(group_window) / F.sum(n).over(group_window)
    )
    squared_deviations = (
        F.zeroifnull(F.col("sd") ** 2 * (n - 1)) + n * (mean - F.col("centre")) ** 2
    )
    return with_pooled_mean_df.groupBy(*keys).agg(
        F.sum(n).alias("n"),
        F.max("centre").alias("mean"),
        F.sqrt(F.try_divide(F.sum(squared_deviations), F.sum(n) - 1)).alias("sd"),
        *extra_aggs,
    )
