"""Temporal analyses of gas concentrations: period summaries, diurnal cycles and growth rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracegrid.analysis.summaries import pool_summaries
from tracegrid.functions.clock import day_of, month_of, month_start
from tracegrid.functions.numbers import count_distinct_small_ints, sorted_quantile
from tracegrid.operators.reshape import aggregate_per_gas


def daily_summaries(series: DataFrame) -> DataFrame:
    """Compute ``n``, ``mean``, ``sd``, ``lowest`` and ``highest`` per site, gas and local ``day`` with data."""
    daily_df = aggregate_per_gas(
        series,
        ["site", day_of("local_time").alias("day")],
        lambda gas: {
            "n": F.count(gas.avg),
            "mean": F.avg(gas.avg),
            "sd": F.stddev_samp(gas.avg),
            "lowest": F.min(gas.avg),
            "highest": F.max(gas.avg),
        },
    )
    return daily_df.filter(F.col("n") > 0)


def period_summaries(series: DataFrame) -> DataFrame:
    """Compute summary statistics per day, week (starting Monday), month and year, weighting all minutes equally.

    Minute data is aggregated once, by day; longer periods are rolled up from the daily summaries.
    """
    period_starts = {"day": F.col("day")} | {
        period: F.trunc("day", period) for period in ("week", "month", "year")
    }
    period_map = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    daily_df = daily_summaries(series).select(
        "*", F.explode(period_map).alias("period", "period_start")
    )
    min_max_aggs = F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    return pool_summaries(
        daily_df, ["site", "gas", "period", "period_start"], *min_max_aggs
    ).withColumnRenamed("n", "minutes")


def diurnal_cycles(series: DataFrame) -> DataFrame:
    """Compute the mean and exact quartiles per site, gas, month and hour of day.

    Each group has at most 1,860 values, so it is safe to collect into an array.
    """
    hourly_df = aggregate_per_gas(
        series,
        [
            "site",
            month_start("local_time").alias("month"),
            F.hour("local_time").alias("hour_of_day"),
        ],
        lambda gas: {
            "values": F.sort_array(F.collect_list(gas.avg)),
            "days": count_distinct_small_ints(
                F.when(F.col(gas.avg).isNotNull(), F.dayofmonth("local_time"))
            ),
            "mean": F.avg(gas.avg),
        },
    )
    return hourly_df.filter(F.size("values") > 0).select(
        "site",
        "gas",
        month_of("month").alias("month"),
        "hour_of_day",
        F.size("values").cast("long").alias("minutes"),
        "days",
        "mean",
        *(
            sorted_quantile("values", percent / 100).alias(f"p{percent}")
            for percent in (25, 50, 75)
        ),
    )


def growth(series: DataFrame) -> DataFrame:
    """Compute monthly means of daily means, with month-over-month and year-over-year changes.

    A change is null if the month exactly one or twelve months earlier has no data.
    """
    monthly = daily_summaries(series).groupBy(
        "site", "gas", month_start("day").alias("first_day")
    )
    monthly = monthly.agg(F.count("*").alias("days"), F.avg("mean").alias("mean"))
    month_window = Window.partitionBy("site", "gas").orderBy(
        F.year("first_day") * 12 + F.month("first_day")
    )

    def compute_change(lag_months: int) -> Column:
        return F.col("mean") - F.max("mean").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )

    return monthly.select(
        "site",
        "gas",
        month_of("first_day").alias("month"),
        "days",
        "mean",
        compute_change(1).alias("month_change"),
        compute_change(12).alias("year_change"),
    )
