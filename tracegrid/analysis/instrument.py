"""Instrument diagnostics that need full-resolution samples: inlet switching, stability and pooled hourly statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegrid.analysis.summaries import pool_summaries
from tracegrid.functions.clock import HOUR, duration, floor_time, period_index
from tracegrid.functions.numbers import integer_divide
from tracegrid.operators.blocks import (
    BLOCK_COLUMN,
    IS_OWN_ROW_COLUMN,
    continues_run,
    block_window,
    run_start,
    collapse_runs,
    spread_blocks,
    with_overlapping_blocks,
)
from tracegrid.operators.minutes import compute_minute_statistics
from tracegrid.operators.reshape import aggregate_per_gas
from tracegrid.operators.samples import clean_samples_by_minute, clean_samples
from tracegrid.variables import CO2, GASES, Analyzer


def inlet_segments(
    samples: DataFrame, max_gap: int = 60, flush_seconds: int = 30
) -> DataFrame:
    """Group consecutive samples at the same valve position into segments, with the mean CO2 after the flush period.

    Whether a sample is settled depends only on the preceding ``flush_seconds + max_gap`` seconds, so the block overlap
    is sufficient even for a segment that started many blocks earlier.
    """
    valid_df = clean_samples(samples, Analyzer((CO2,), ("MPVPosition",))).filter(
        F.col("mpvposition").isNotNull()
    )
    window = block_window("site").orderBy("utc_time")
    segment_start = run_start(
        window,
        "utc_time",
        continues_run(window, "utc_time", "utc_time", max_gap, ["mpvposition"]),
    )
    annotated_df = (
        with_overlapping_blocks(
            valid_df,
            period_index("utc_time", 1),
            HOUR,
            before=flush_seconds + max_gap + 1,
        )
        .transform(spread_blocks, samples)
        .withColumn(
            "settled",
            F.when(
                F.col("utc_time") - segment_start >= duration(flush_seconds),
                F.col(CO2.reading),
            ),
        )
        .filter(IS_OWN_ROW_COLUMN)
    )
    aggregations = {
        "samples": (F.sum, F.lit(1)),
        "settled_n": (F.sum, F.col("settled").isNotNull().cast("int")),
        "settled_sum": (F.sum, "settled"),
    }
    return collapse_runs(
        annotated_df, ["site"], "utc_time", max_gap, aggregations, same=["mpvposition"]
    ).select(
        "site",
        "start_time",
        "end_time",
        "mpvposition",
        "samples",
        "settled_n",
        F.try_divide("settled_sum", "settled_n").alias("settled_co2"),
    )


def allan_deviations(
    samples: DataFrame, taus: Sequence[int] = (5, 10, 30, 60, 300, 900)
) -> DataFrame:
    """Compute the non-overlapping Allan deviation per site and gas for averaging times of ``taus`` seconds.

    Samples are pre-aggregated once into bins whose width divides every averaging time. Longer bins, and the differences
    between adjacent bins, are then computed within each time block.
    """
    tau_gcd = math.gcd(*taus)
    tau_lcm = math.lcm(*taus)
    binned_df = (
        clean_samples_by_minute(samples, sites=None)
        .groupBy(
            "site",
            "minute",
            (period_index("utc_time", tau_gcd) * tau_gcd).alias("second"),
        )
        .agg(
            *(F.sum(gas.reading).alias(gas.name) for gas in GASES),
            *(F.count(gas.reading).alias(f"{gas.name}_n") for gas in GASES),
        )
    )
    means_df = (
        with_overlapping_blocks(binned_df, "second", 24 * tau_lcm, before=max(taus))
        .transform(spread_blocks, samples)
        .withColumn("tau_seconds", F.explode(F.lit(sorted(set(taus)))))
        .groupBy(
            BLOCK_COLUMN,
            "site",
            "tau_seconds",
            IS_OWN_ROW_COLUMN,
            integer_divide("second", F.col("tau_seconds")).alias("bin"),
        )
        .agg(
            *(
                F.try_divide(F.sum(gas.name), F.sum(f"{gas.name}_n")).alias(gas.name)
                for gas in GASES
            )
        )
    )
    window = block_window("site", "tau_seconds").orderBy("bin")
    is_adjacent = F.col("bin") == F.lag("bin").over(window) + 1
    diffs_df = means_df.withColumns(
        {
            gas.name: F.when(
                is_adjacent, F.col(gas.name) - F.lag(gas.name).over(window)
            )
            for gas in GASES
        }
    )
    deviations_df = aggregate_per_gas(
        diffs_df.filter(IS_OWN_ROW_COLUMN),
        ["site", "tau_seconds"],
        lambda gas: {
            "pairs": F.count(gas.name),
            "deviation": F.sqrt(F.avg(F.col(gas.name) * F.col(gas.name)) / 2),
        },
    )
    return deviations_df.filter(F.col("pairs") >= 2).select(
        "site", "gas", "tau_seconds", "pairs", "deviation"
    )


def pooled_hourly_stats(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the pooled hourly mean and standard deviation of the samples in valid minutes.

    The unweighted means that L1 publishes are included for comparison.
    """
    valid_minutes_df = compute_minute_statistics(samples, sites).filter("passes")
    hourly_df = pool_summaries(
        valid_minutes_df.withColumn("hour_start", floor_time("local_time", HOUR)),
        ["site", "gas", "hour_start"],
        F.count("*").alias("minutes"),
        F.avg("mean").alias("mean_of_means"),
        F.avg("sd").alias("mean_of_sds"),
    )
    hourly_df = hourly_df.select(
        "site",
        "gas",
        "hour_start",
        "minutes",
        "n",
        "mean",
        "sd",
        "mean_of_means",
        "mean_of_sds",
    )
    return hourly_df.withColumnsRenamed(
        {"n": "samples", "mean": "pooled_mean", "sd": "pooled_sd"}
    )
