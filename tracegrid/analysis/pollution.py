"""Pollution analyses: peaks, high-CO episodes and gas ratios for source attribution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracegrid.analysis.summaries import hourly_means
from tracegrid.functions.clock import (
    HOUR,
    MINUTE,
    MINUTES_PER_DAY,
    day_of,
    period_index,
    period_start,
)
from tracegrid.operators.blocks import (
    IS_OWN_ROW_COLUMN,
    block_window,
    collapse_runs,
    spread_blocks,
    with_overlapping_blocks,
)
from tracegrid.operators.reshape import aggregate_per_gas
from tracegrid.variables import CH4, CO, CO2, Gas

# CO threshold, in ppm, above which air is considered polluted.
HIGH_CO = 0.3


def _peak_key(column: str) -> Column:
    """Build a sort key struct whose minimum is the highest value, with ties broken by earliest time."""
    return F.when(
        F.col(column).isNotNull(),
        F.struct((-F.col(column)).alias("negated"), "local_time"),
    )


def running_mean_peaks(
    series: DataFrame, window_hours: int = 8, min_hours: int = 6, min_minutes: int = 45
) -> DataFrame:
    """Compute the daily maximum rolling mean of hourly CO, assigning each window to the day its last hour starts."""
    hourly_df = hourly_means(series, [CO], min_minutes)
    rolling_df = (
        hourly_df.withColumn(
            "last_hour",
            F.explode(F.sequence("hour", F.col("hour") + (window_hours - 1))),
        )
        .groupBy("site", "last_hour")
        .agg(F.count("*").alias("hours"), F.avg("mean").alias("mean"))
        .filter(F.col("hours") >= min_hours)
    )
    grouped_by_day = rolling_df.groupBy(
        "site", day_of(period_start("last_hour", HOUR)).alias("day")
    )
    return grouped_by_day.agg(
        F.count("*").alias("windows"), F.max("mean").alias("peak_mean")
    )


def episodes(
    series: DataFrame,
    high_co: float = HIGH_CO,
    max_gap: int = 10,
    min_minutes: int = 15,
) -> DataFrame:
    """Find episodes of at least ``min_minutes`` high-CO minutes, each within ``max_gap`` minutes of the previous one.

    The other gases are averaged over all minutes in the episode. A minute belongs to an episode if the nearest high-CO
    minutes before and after it are at most ``max_gap`` apart. Window functions check this, avoiding a range join.
    """
    is_high = F.col(CO.avg) > high_co
    minutes_df = series.withColumn("minute", period_index("local_time", MINUTE))
    minutes_df = minutes_df.withColumn("high", F.when(is_high, F.col("minute")))
    window = block_window("site").orderBy("minute")
    last_high = F.max("high").over(window.rowsBetween(Window.unboundedPreceding, 0))
    next_high = F.min("high").over(window.rangeBetween(0, max_gap))
    episode_minutes_df = (
        with_overlapping_blocks(minutes_df, "minute", MINUTES_PER_DAY, max_gap, max_gap)
        .transform(spread_blocks, series)
        .withColumn("bridge", next_high - last_high)
        .filter(F.col(IS_OWN_ROW_COLUMN) & (F.col("bridge") <= max_gap))
    )
    aggregations = {
        "high_minutes": (F.sum, F.when(is_high, 1)),
        "peak": (F.min, _peak_key(CO.avg)),
    }
    for gas in (CO2, CH4):
        aggregations[f"{gas.name}_sum"] = (F.sum, F.col(gas.avg))
        aggregations[f"{gas.name}_n"] = (F.sum, F.col(gas.avg).isNotNull().cast("int"))
    episodes_df = collapse_runs(
        episode_minutes_df, ["site"], "local_time", max_gap * MINUTE, aggregations
    )
    return episodes_df.filter(F.col("high_minutes") >= min_minutes).select(
        "site",
        "start_time",
        "end_time",
        "high_minutes",
        (-F.col("peak.negated")).alias("peak_co"),
        F.col("peak.local_time").alias("peak_time"),
        *(
            F.try_divide(f"{gas.name}_sum", f"{gas.name}_n").alias(f"{gas.name}_mean")
            for gas in (CO2, CH4)
        ),
    )


def daily_regressions(series: DataFrame, min_pairs: int = 60) -> DataFrame:
    """Fit least-squares regressions of CO and CH4 on CO2 per site and day; null if either variable is constant."""

    def fit_regression(gas: Gas) -> dict[str, Column]:
        x = F.when(F.col(gas.avg).isNotNull(), F.col(CO2.avg))
        y = F.when(F.col(CO2.avg).isNotNull(), F.col(gas.avg))
        covariance = F.when(
            (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), F.covar_pop(x, y)
        )
        slope = F.try_divide(covariance, F.var_pop(x))
        return {
            "pairs": F.count(x),
            "slope": slope,
            "intercept": F.avg(y) - slope * F.avg(x),
            "r": F.try_divide(covariance, F.sqrt(F.var_pop(x) * F.var_pop(y))),
        }

    daily_df = aggregate_per_gas(
        series, ["site", day_of("local_time").alias("day")], fit_regression, [CO, CH4]
    )
    return daily_df.filter(F.col("pairs") >= min_pairs).select(
        "site", "gas", "day", "pairs", "slope", "intercept", "r"
    )


def peak_days(series: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` days by highest minute mean per site, gas and year. Only daily peaks are ranked."""
    daily_df = aggregate_per_gas(
        series,
        [day_of("local_time").alias("day"), "site"],
        lambda gas: {"peak": F.min(_peak_key(gas.avg))},
    )
    rank = F.row_number().over(
        Window.partitionBy("site", "gas", F.year("day")).orderBy("peak")
    )
    ranked_df = daily_df.filter(F.col("peak").isNotNull()).select(
        "site",
        "gas",
        F.year("day").alias("year"),
        rank.alias("place"),
        F.col("peak.local_time").alias("peak_time"),
        (-F.col("peak.negated")).alias("peak"),
    )
    return ranked_df.filter(F.col("place") <= top_n)
