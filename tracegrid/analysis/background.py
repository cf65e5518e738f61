"""Estimation of background concentration, the slowly varying baseline that excludes local pollution."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracegrid.analysis.summaries import hourly_means
from tracegrid.functions.clock import MINUTE, month_of, month_start, period_index
from tracegrid.functions.numbers import integer_divide, sorted_quantile
from tracegrid.operators.blocks import (
    BLOCK_COLUMN,
    IS_OWN_ROW_COLUMN,
    block_window,
    with_overlapping_blocks,
)
from tracegrid.variables import CO2, GASES

# Block length in half-lives, small enough that weights within a block cannot overflow a double.
_HALF_LIVES_PER_BLOCK = 48

# Number of half-lives after which a weight underflows to zero in double precision.
_HALF_LIVES_TO_ZERO = 1075


def compute_enhancements(
    series: DataFrame, half_window_hours: int = 84, quantile: float = 0.05
) -> DataFrame:
    """Split hourly means into a ``background`` (a centred rolling low quantile) and the ``enhancement`` above it."""
    rolling_window = (
        block_window("site", "gas")
        .orderBy("hour")
        .rangeBetween(-half_window_hours, half_window_hours)
    )
    return (
        with_overlapping_blocks(
            hourly_means(series),
            "hour",
            12 * (half_window_hours + 1),
            half_window_hours,
            half_window_hours,
        )
        .withColumn("window", F.collect_list("mean").over(rolling_window))
        .where(IS_OWN_ROW_COLUMN)
        .withColumn("window", F.sort_array("window"))
        .select(
            "site",
            "gas",
            "hour",
            "mean",
            sorted_quantile("window", quantile).alias("background"),
        )
        .withColumn("enhancement", F.col("mean") - F.col("background"))
    )


def _sigma_clip(values: np.ndarray, num_sigmas: float) -> tuple[int, int, float]:
    remaining, iterations = np.sort(values), 0
    while len(remaining) >= 3 and remaining[0] < remaining[-1]:
        inliers = remaining[
            np.abs(remaining - remaining.mean()) <= num_sigmas * remaining.std(ddof=1)
        ]
        if len(inliers) == len(remaining):
            break
        remaining, iterations = inliers, iterations + 1
    return len(remaining), iterations, remaining.mean()


def sigma_clipped_means(series: DataFrame, num_sigmas: float = 2.5) -> DataFrame:
    """Compute the sigma-clipped monthly mean per site and gas, iteratively removing outliers until none remain.

    A site-month has at most 44,640 minutes, so all of its iterations run within a single task.
    """

    def clip_month(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        values_by_gas = {gas.name: pdf[gas.avg].dropna().to_numpy() for gas in GASES}
        rows = [
            (*key, gas, len(values), *_sigma_clip(values, num_sigmas))
            for gas, values in values_by_gas.items()
            if len(values)
        ]
        return pd.DataFrame(
            rows, columns=["month", "site", "gas", "n", "kept", "rounds", "background"]
        )

    minutes_df = series.select(
        month_start("local_time").alias("month"), "site", *(gas.avg for gas in GASES)
    )
    monthly_df = minutes_df.groupBy("month", "site").applyInPandas(
        clip_month,
        "month date, site string, gas string, n bigint, kept bigint, rounds int, background double",
    )
    return monthly_df.select(
        "site",
        "gas",
        month_of("month").alias("month"),
        "n",
        "kept",
        "rounds",
        "background",
    )


def exponential_smoothing(
    series: DataFrame, column: str = CO2.avg, half_life: int = 30
) -> DataFrame:
    """Compute each site's exponentially weighted moving average, with ``half_life`` in minutes of elapsed time.

    Each value has a fixed weight relative to the start of its block, so the recurrence reduces to two cumulative
    sums. Each block's totals are decayed and carried forward to later blocks until their weight underflows to zero.
    """
    block_size = _HALF_LIVES_PER_BLOCK * half_life
    value = F.col(column)
    weighted_df = (
        series.where(value.isNotNull())
        .select(
            "site",
            "local_time",
            column,
            period_index("local_time", MINUTE).alias("minute"),
        )
        .withColumns(
            {
                BLOCK_COLUMN: integer_divide("minute", block_size),
                "weight": F.pow(2.0, F.col("minute") % block_size / half_life),
            }
        )
        .withColumn("mass", value * F.col("weight"))
    )
    decay = F.pow(0.5, F.col("age") * _HALF_LIVES_PER_BLOCK)
    carryover_df = (
        weighted_df.groupBy(BLOCK_COLUMN, "site")
        .agg(F.sum("weight").alias("weight"), F.sum("mass").alias("mass"))
        .withColumn(
            "age",
            F.explode(
                F.sequence(
                    F.lit(1), F.lit(_HALF_LIVES_TO_ZERO // _HALF_LIVES_PER_BLOCK + 1)
                )
            ),
        )
        .withColumns(
            {BLOCK_COLUMN: F.col(BLOCK_COLUMN) + F.col("age")}
            | {name: F.col(name) * decay for name in ("weight", "mass")}
        )
    )
    preceding_window = (
        block_window("site")
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_weight = F.sum("weight").over(preceding_window)
    prior_weighted_sum = F.sum("mass").over(preceding_window)
    adjustment = F.zeroifnull(
        (prior_weighted_sum - value * prior_weight) / (prior_weight + F.col("weight"))
    )
    smoothed_df = weighted_df.unionByName(
        carryover_df, allowMissingColumns=True
    ).withColumn("smoothed", value + adjustment)
    return smoothed_df.where(value.isNotNull()).select(
        "site", "local_time", column, "smoothed"
    )
