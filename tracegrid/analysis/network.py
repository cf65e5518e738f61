"""Cross-site comparisons, aligned on UTC hours.

Each hour has at most one value per registered site, so group sizes are bounded by the number of registered sites.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracegrid.analysis.summaries import hour_start, with_utc_time, utc_hourly_co2
from tracegrid.functions.clock import HOUR, floor_time
from tracegrid.functions.numbers import integer_divide
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.operators.reshape import aggregate_per_gas
from tracegrid.operators.rollup import null_below_min_count
from tracegrid.session import get_shuffle_partitions

HOURS_PER_BLOCK = 1000
SITES_PER_TILE = 64

_BLOCK_SCHEMA = (
    "site_a string, site_b string, state string, hours bigint, diff_sum double, diff_squares double, products double, "
    "mean_a double, squares_a double, least_a double, greatest_a double, "
    "mean_b double, squares_b double, least_b double, greatest_b double"
)


def exchange_series(
    series: DataFrame, sites: DataFrame, catalog: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Compute UTC hourly means of each site's published gases, in long format with units.

    ``mean`` and ``sd`` are null for hours below the minimum count threshold.
    """
    hours = aggregate_per_gas(
        with_utc_time(series, sites),
        ["site", floor_time("utc_time", HOUR).alias("utc_hour")],
        lambda gas: {
            "variable": F.lit(gas.variables[0]),
            "minutes": F.count(gas.avg),
            "mean": F.avg(gas.avg),
            "sd": F.stddev_samp(gas.avg),
        },
    )
    return (
        hours.where(F.col("minutes") > 0)
        .join(
            broadcast_if_small(catalog.where(F.col("stage") == "L0")),
            ["site", "variable"],
        )
        .join(
            broadcast_if_small(thresholds.where(F.col("freq") == 60)),
            "variable",
            "left",
        )
        .withColumns(
            {
                name: null_below_min_count(name, "minutes", "min_count")
                for name in ("mean", "sd")
            }
        )
        .select("site", "variable", "utc_hour", "unit", "minutes", "mean", "sd")
    )


def network_anomalies(
    series: DataFrame, sites: DataFrame, min_sites: int = 3
) -> DataFrame:
    """Compute the deviation of each site's hourly CO2 from the exact median across all sites for that hour."""
    hours = utc_hourly_co2(series, sites).withColumnRenamed("mean", "co2")
    hour_window = Window.partitionBy("hour")
    with_median_df = hours.select(
        "site",
        hour_start("utc_hour"),
        "co2",
        F.count("*").over(hour_window).alias("site_count"),
        F.median("co2").over(hour_window).alias("network_median"),
    )
    anomaly = F.col("co2") - F.col("network_median")
    return with_median_df.where(F.col("site_count") >= min_sites).withColumn(
        "anomaly", anomaly
    )


def _pairwise_moments(
    site_values: np.ndarray, other_values: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute moments of ``site_values`` against each row of ``other_values``, skipping hours where either is NaN."""
    diff = site_values - other_values
    both_valid = ~np.isnan(diff)
    moments = {
        "hours": both_valid.sum(1),
        "diff_sum": np.nansum(diff, 1),
        "diff_squares": np.nansum(diff**2, 1),
    }
    centred = {}
    for side, values in {
        "a": np.where(both_valid, site_values, np.nan),
        "b": np.where(both_valid, other_values, np.nan),
    }.items():
        moments[f"mean_{side}"] = np.nanmean(values, 1)
        centred[side] = values - moments[f"mean_{side}"][:, None]
        moments[f"squares_{side}"] = np.nansum(centred[side] ** 2, 1)
        moments[f"least_{side}"], moments[f"greatest_{side}"] = np.nanmin(
            values, 1
        ), np.nanmax(values, 1)
    return moments | {"products": np.nansum(centred["a"] * centred["b"], 1)}


def _block_moments(key: tuple, hours: pd.DataFrame) -> pd.DataFrame:
    """Return one row of moments per site pair with overlapping hours, for one time block and one tile pair."""
    state, _, low_tile, high_tile = key
    matrix = hours.pivot(
        index=["site", "tile"], columns="hour", values="mean"
    ).sort_index()
    site_names, tiles = (
        matrix.index.get_level_values(level).to_numpy() for level in ("site", "tile")
    )
    values = matrix.to_numpy()
    frames = []
    for i, site_values in enumerate(values):
        pair_mask = (np.arange(len(site_names)) > i) & (
            tiles == low_tile + high_tile - tiles[i]
        )
        pair_mask &= ~np.isnan(values + site_values).all(axis=1)
        key_columns = {
            "site_a": site_names[i],
            "site_b": site_names[pair_mask],
            "state": state,
        }
        frames.append(
            pd.DataFrame(
                key_columns | _pairwise_moments(site_values, values[pair_mask])
            )
        )
    return pd.concat(frames)


def _assign_tile_pairs(descriptions: DataFrame) -> DataFrame:
    """Assign each site a ``tile`` within its state, and emit one row per tile pair ``(low, high)`` containing it."""
    state_window = Window.partitionBy("state")
    site_states_df = descriptions.select("site", "state").dropna()
    tiled_df = site_states_df.withColumn(
        "tile",
        integer_divide(
            F.row_number().over(state_window.orderBy("site")) - 1, SITES_PER_TILE
        ),
    )
    with_max_tile_df = tiled_df.withColumn("last", F.max("tile").over(state_window))
    tile_pairs_df = with_max_tile_df.select(
        *tiled_df.columns, F.explode(F.sequence(F.lit(0), "last")).alias("other")
    )
    return tile_pairs_df.withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    ).drop("other")


def pairwise_agreement(
    series: DataFrame, sites: DataFrame, descriptions: DataFrame, min_hours: int = 3
) -> DataFrame:
    """Compute the bias, RMS difference and correlation of hourly CO2 for every pair of sites in the same state.

    A self-join on hour would emit every pair once per hour. Instead, each time block is pivoted to a matrix and reduced
    to one row of moments per site pair, and Spark merges the partial results. Each state's sites are split into tiles
    and each group compares two tiles, so the work is distributed however many sites a state has.
    """
    hours = utc_hourly_co2(series, sites).join(
        broadcast_if_small(_assign_tile_pairs(descriptions)), "site"
    )
    partition_keys = ["state", "block", "low", "high"]
    hours = hours.withColumn("block", integer_divide("hour", HOURS_PER_BLOCK))
    spread = hours.repartition(
        get_shuffle_partitions(series.sparkSession), *partition_keys
    )
    block_moments_df = spread.groupBy(*partition_keys).applyInPandas(
        _block_moments, _BLOCK_SCHEMA
    )

    pair_keys = ["site_a", "site_b", "state"]
    n = F.col("hours")
    pair_window = Window.partitionBy(*pair_keys)
    mean_shifts = {
        f"shift_{side}": F.col(f"mean_{side}")
        - F.sum(n * F.col(f"mean_{side}")).over(pair_window)
        / F.sum(n).over(pair_window)
        for side in "ab"
    }

    def pool_moment(moment: str, left: str, right: str) -> Column:
        return F.sum(
            F.col(moment) + n * F.col(f"shift_{left}") * F.col(f"shift_{right}")
        )

    both_vary = (F.min("least_a") < F.max("greatest_a")) & (
        F.min("least_b") < F.max("greatest_b")
    )
    spread = F.sqrt(
        pool_moment("squares_a", "a", "a") * pool_moment("squares_b", "b", "b")
    )
    correlation = F.try_divide(pool_moment("products", "a", "b"), spread)
    grouped_by_pair = block_moments_df.withColumns(mean_shifts).groupBy(*pair_keys)
    return grouped_by_pair.agg(
        F.sum(n).alias("hours"),
        (F.sum("diff_sum") / F.sum(n)).alias("mean_diff"),
        F.sqrt(F.sum("diff_squares") / F.sum(n)).alias("rms_diff"),
        F.when(both_vary, correlation).alias("r"),
    ).where(n >= min_hours)
