"""Site levels with the network's common hourly signal removed: a two-way fixed-effects model.

Eliminating the hour effects leaves one linear equation per site. The system is solved by matrix-free conjugate
gradients: each iteration is one Spark pass over the hours, and only vectors with one entry per registered site are
collected to the driver. The same passes run label propagation to find the connected components of sites.
"""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracegrid.analysis.summaries import utc_hourly_co2
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.storage import materialize

# The levels have converged when no site's mean residual exceeds this fraction of the highest level.
_TOLERANCE = 1e-12


def _count_hours_by_site_set(shared_hours: DataFrame, sites: pd.Series) -> DataFrame:
    """Count the ``hours`` of each distinct set of co-reporting sites, identified by their indices (``places``)."""
    site_indices = pa.table(
        {"site": sites, "place": np.arange(len(sites), dtype=np.int32)}
    )
    indexed = shared_hours.join(
        broadcast_if_small(shared_hours.sparkSession.createDataFrame(site_indices)),
        "site",
    )
    sites_by_hour = indexed.groupBy("hour").agg(
        F.sort_array(F.collect_list("place")).alias("places")
    )
    return materialize(
        sites_by_hour.groupBy("places").agg(F.count("*").alias("hours")), "rosters"
    )


def _run_level_iteration(
    site_sets: DataFrame, levels: np.ndarray, components: np.ndarray
) -> pd.DataFrame:
    """Compute one matrix-vector product and one label propagation step.

    Returns, per site, its summed deviation from each hour's mean level (``excess``) and the smallest component label
    in its site sets (``group``). Each row holds all sites of an hour, so only partial sums per site are shuffled.
    """

    def lookup_site_values(vector: np.ndarray, element_type: str) -> Column:
        entries = F.from_json(
            F.lit(json.dumps(vector.tolist())), f"array<{element_type}>"
        )
        return F.transform("places", lambda site_idx: entries[site_idx])

    min_component = F.array_min(lookup_site_values(components, "bigint"))
    df = site_sets.withColumns(
        {"level": lookup_site_values(levels, "double"), "group": min_component}
    )
    df = df.withColumn(
        "mean_level",
        F.aggregate("level", F.lit(0.0), lambda acc, x: acc + x) / F.size("level"),
    )
    exploded = df.select(
        "hours", "group", "mean_level", F.inline(F.arrays_zip("places", "level"))
    )
    excess = F.sum(F.col("hours") * (F.col("level") - F.col("mean_level")))
    site_totals = exploded.groupBy(F.col("places").alias("place")).agg(
        excess.alias("excess"), F.min("group").alias("group")
    )
    return site_totals.toArrow().sort_by("place").to_pandas()


def _solve_relative_levels(
    shared_hours: DataFrame, sites: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the site levels, up to an additive constant per connected component, and each site's component label."""
    site_sets = _count_hours_by_site_set(shared_hours, sites["site"])
    hours = sites["hours"].to_numpy()
    residual = sites["excess"].to_numpy()
    tolerance = _TOLERANCE * sites["plain_mean"].abs().max()
    levels = np.zeros(len(sites))
    components = np.arange(len(sites))
    direction = residual / hours
    sq_norm = residual @ (residual / hours)
    levels_converged = np.abs(direction).max() <= tolerance
    components_converged = False
    while not (levels_converged and components_converged):
        result = _run_level_iteration(site_sets, direction, components)
        min_labels = result["group"].to_numpy()
        components_converged = np.array_equal(min_labels, components)
        components = min_labels[min_labels]
        if not levels_converged:
            matvec = result["excess"].to_numpy()
            step_size = sq_norm / (direction @ matvec)
            levels = levels + step_size * direction
            residual = residual - step_size * matvec
            sq_norm, prev_sq_norm = residual @ (residual / hours), sq_norm
            direction = residual / hours + sq_norm / prev_sq_norm * direction
            levels_converged = not (np.abs(residual / hours) > tolerance).any()
    return levels, components


def estimate_site_levels(series: DataFrame, site_registry: DataFrame) -> DataFrame:
    """Return each site's estimated CO2 level and unadjusted mean over the UTC hours it shares with another site.

    Hour effects are constrained to average zero within each connected component, which makes the levels identifiable.
    """
    hour_window = Window.partitionBy("hour")
    hourly = utc_hourly_co2(series, site_registry).withColumns(
        {
            "sites": F.count("*").over(hour_window),
            "hour_mean": F.avg("mean").over(hour_window),
        }
    )
    shared_hours = materialize(hourly.where(F.col("sites") >= 2), "shared-hours")
    site_stats = shared_hours.groupBy("site").agg(
        F.count("*").alias("hours"),
        F.avg("mean").alias("plain_mean"),
        F.sum(F.col("mean") - F.col("hour_mean")).alias("excess"),
        F.sum(1 / F.col("sites")).alias("share"),
        F.sum(F.col("mean") / F.col("sites")).alias("share_of_means"),
    )
    sites = site_stats.toArrow().sort_by("site").to_pandas()
    if sites.empty:
        return site_stats.select(
            "site", "hours", "plain_mean", F.col("plain_mean").alias("site_level")
        )

    levels, components = _solve_relative_levels(shared_hours, sites)
    hour_effect_sums = (
        (sites["share_of_means"] - sites["share"] * levels)
        .groupby(components)
        .transform("sum")
    )
    sites["site_level"] = levels + hour_effect_sums / sites["share"].groupby(
        components
    ).transform("sum")
    return series.sparkSession.createDataFrame(
        pa.table(sites[["site", "hours", "plain_mean", "site_level"]])
    )
