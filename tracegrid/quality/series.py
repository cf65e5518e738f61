"""Quality checks for the stored 1-minute series: outages, completeness, spikes, stuck values and spot-check samples."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracegrid.functions.clock import (
    MINUTE,
    MINUTES_PER_DAY,
    month_of,
    month_start,
    period_index,
    period_start,
)
from tracegrid.operators.blocks import (
    BLOCK_COLUMN,
    IS_OWN_ROW_COLUMN,
    block_window,
    collapse_runs,
    spread_blocks,
    with_overlapping_blocks,
)
from tracegrid.operators.fill import find_inner_gaps
from tracegrid.operators.grid import explode_minutes
from tracegrid.operators.merge import MONTH_KEY, with_month
from tracegrid.operators.reshape import gas_values, scope_columns
from tracegrid.variables import GASES

# Scale factor from median absolute deviation to standard deviation for normally distributed noise.
MAD_TO_SD = 1.4826

_SPIKE_BLOCK_MINUTES = 7 * MINUTES_PER_DAY


def find_outages(series: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Return gaps of at least ``min_minutes`` in each gas's values, excluding leading and trailing gaps."""
    gaps = find_inner_gaps(gas_values(series), ["site", "gas"]).select(
        "site",
        "gas",
        period_start("first", MINUTE).alias("first_missing"),
        period_start("last", MINUTE).alias("last_missing"),
        (F.col("last") - F.col("first") + 1).alias("minutes"),
    )
    return gaps.filter(F.col("minutes") >= min_minutes)


def compute_completeness(series: DataFrame) -> DataFrame:
    """Compare valid and expected minute counts per site and month, with totals by site, by month and overall."""
    counts = {f"{gas.name}_minutes": F.count(gas.avg) for gas in GASES}
    counts["complete_minutes"] = F.count(sum(F.col(gas.avg) for gas in GASES))
    site_months = series.groupBy("site", month_start("local_time").alias("first_day"))
    site_months = site_months.agg(
        *(count.alias(name) for name, count in counts.items())
    ).withColumns(
        {
            "month": month_of("first_day"),
            "expected": F.dayofmonth(F.last_day("first_day")) * MINUTES_PER_DAY,
        }
    )
    totals = site_months.cube(*MONTH_KEY).agg(
        *(F.sum(name).alias(name) for name in ("expected", *counts))
    )
    complete_ratio = F.col("complete_minutes") / F.col("expected")
    return totals.select(
        *scope_columns(), "expected", *counts, complete_ratio.alias("complete_share")
    )


def _row_medians(windows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the median of each row's non-NaN values. Missing minutes are NaN, which sorts last."""
    sorted_windows = np.sort(windows, axis=1)
    row_indices = np.arange(len(windows))
    return (
        sorted_windows[row_indices, (counts - 1) // 2]
        + sorted_windows[row_indices, counts // 2]
    ) / 2


def spikes(
    series: DataFrame, reach: int = 15, min_values: int = 15, deviations: float = 5
) -> DataFrame:
    """Detect outliers with a Hampel filter, using a rolling median over ``reach`` minutes on either side.

    Distance from the median is scaled by the median absolute deviation, ``mad``, which is robust to the spike itself.
    Spark has no rolling median and would rebuild every window as a list, so each block's windows are sorted as one
    NumPy matrix.
    """

    def detect_block_spikes(key: tuple, block: pa.Table) -> pa.Table:
        first_minute = key[0].as_py() * _SPIKE_BLOCK_MINUTES
        spike_tables = []
        for gas in GASES:
            dense_values = np.full(_SPIKE_BLOCK_MINUTES + 2 * reach, np.nan)
            dense_values[block["minute"].to_numpy() - first_minute + reach] = block[
                gas.avg
            ].to_numpy()
            windows = sliding_window_view(dense_values, 2 * reach + 1)
            valid_indices = np.flatnonzero(~np.isnan(windows[:, reach]))
            windows = windows[valid_indices]
            counts = np.count_nonzero(~np.isnan(windows), axis=1)
            median = _row_medians(windows, counts)
            distances = np.abs(windows - median[:, None])
            mad = _row_medians(distances, counts)
            is_spike = (
                (counts >= min_values)
                & (mad > 0)
                & (distances[:, reach] > deviations * MAD_TO_SD * mad)
            )
            metrics = {
                "minute": first_minute + valid_indices,
                "value": windows[:, reach],
                "window_median": median,
                "mad": mad,
            }
            labels = {
                "site": pa.repeat(key[1], len(valid_indices)),
                "gas": pa.repeat(gas.name, len(valid_indices)),
            }
            spike_tables.append(pa.table(labels | metrics).filter(is_spike))
        return pa.concat_tables(spike_tables)

    minutes = series.select(
        "site",
        period_index("local_time", MINUTE).alias("minute"),
        *(gas.avg for gas in GASES),
    )
    blocks = with_overlapping_blocks(
        minutes, "minute", _SPIKE_BLOCK_MINUTES, reach, reach
    )
    blocks = spread_blocks(blocks, series).groupBy(BLOCK_COLUMN, "site")
    schema = "site string, gas string, minute bigint, value double, window_median double, mad double"
    flagged = blocks.applyInArrow(detect_block_spikes, schema).withColumn(
        "minute", period_start("minute", MINUTE)
    )
    return flagged.withColumnRenamed("minute", "local_time")


def stuck_runs(series: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Return runs of at least ``min_minutes`` (and at least two) consecutive minutes with an identical value."""
    window = block_window("site").orderBy("local_time")

    def keep_if_repeated(name: str) -> Column:
        return F.when(
            F.col(name).isin(F.lag(name).over(window), F.lead(name).over(window)),
            F.col(name),
        )

    # Prefilter to the few values that equal an adjacent value, since only those can be part of a run.
    blocks = with_overlapping_blocks(
        series, period_index("local_time", MINUTE), MINUTES_PER_DAY, before=1, after=1
    )
    candidates = (
        spread_blocks(blocks, series)
        .withColumns({gas.avg: keep_if_repeated(gas.avg) for gas in GASES})
        .filter(IS_OWN_ROW_COLUMN)
    )
    values = gas_values(candidates, BLOCK_COLUMN)
    constant_runs = collapse_runs(
        values,
        ["site", "gas"],
        "local_time",
        MINUTE,
        {"minutes": (F.sum, F.lit(1))},
        same=["value"],
    )
    long_runs = constant_runs.filter(F.col("minutes") >= min_minutes)
    return long_runs.select("site", "gas", "start_time", "end_time", "minutes", "value")


def mask_spikes_and_stuck_runs(series: DataFrame) -> DataFrame:
    """Set a gas's mean and SD to null in the minutes flagged by :func:`spikes` or :func:`stuck_runs`."""
    join_keys = ["site", "local_time"]
    stuck_minutes = explode_minutes(
        stuck_runs(series),
        period_index("start_time", MINUTE),
        period_index("end_time", MINUTE),
    )
    flags = (
        spikes(series)
        .select(*join_keys, "gas")
        .unionByName(stuck_minutes.select(*join_keys, "gas"))
    )
    flagged = series.join(
        flags.groupBy(*join_keys).agg(F.collect_set("gas").alias("flagged")),
        join_keys,
        "left",
    )
    masked_columns = {
        name: F.when(F.array_contains("flagged", gas.name), None).otherwise(F.col(name))
        for gas in GASES
        for name in (gas.avg, gas.sd)
    }
    return flagged.withColumns(masked_columns).drop("flagged")


def sample_for_inspection(
    series: DataFrame, per_month: int = 50, seed: int = 1
) -> DataFrame:
    """Sample CO2 minutes uniformly without replacement, stratified by site and month.

    Rows are ranked by a hash of seed, site and time, so the sample is deterministic across input orders and retries.
    """
    population = with_month(series.filter(F.col("co2_avg").isNotNull())).select(
        *MONTH_KEY, "local_time", "co2_avg"
    )
    stratum_window = Window.partitionBy(*MONTH_KEY)
    hash_rank = F.row_number().over(
        stratum_window.orderBy(
            F.xxhash64(F.lit(seed), "site", "local_time"), "local_time"
        )
    )
    sampled = population.withColumn("lot", hash_rank).filter(F.col("lot") <= per_month)
    stratum_sizes = population.groupBy(*MONTH_KEY).agg(
        F.count("*").alias("stratum_size")
    )
    draw_no = F.row_number().over(stratum_window.orderBy("local_time")).alias("draw_no")
    return sampled.join(stratum_sizes, MONTH_KEY).select(
        *MONTH_KEY, draw_no, "stratum_size", "local_time", "co2_avg"
    )
