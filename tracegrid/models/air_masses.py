"""Air mass classification by k-means clustering of standardised hourly gas concentrations.

k-means needs many initialisations to be reliable. All runs iterate together, so each iteration is one Spark aggregation
over all points, and only centroids are collected to the driver. Sampling is hash-based and sums use fixed-point
integers, so the result is reproducible and independent of partitioning.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.analysis.summaries import MIN_MINUTES_PER_HOUR
from tracegrid.functions.clock import HOUR, floor_time
from tracegrid.functions.numbers import exact_mean
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.storage import materialize, save
from tracegrid.variables import GASES

FEATURE_COLUMNS = [f"z_{gas.name}" for gas in GASES]

_NUM_INITS = 16

# Iteration stops when no run reduces its cost by more than this fraction.
_TOLERANCE = 1e-3

_FIXED_POINT_SCALE = 2.0**20


def _standardise_hourly_means(series: DataFrame) -> DataFrame:
    hourly = (
        series.dropna(subset=[gas.avg for gas in GASES])
        .groupBy("site", floor_time("local_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("minutes"),
            *(exact_mean(gas.avg).alias(f"z_{gas.name}") for gas in GASES),
        )
    )
    hourly = materialize(
        hourly.filter(F.col("minutes") >= MIN_MINUTES_PER_HOUR), "hourly-mix"
    )
    site_stats = hourly.groupBy("site").agg(
        *(F.avg(name).alias(f"{name}_mean") for name in FEATURE_COLUMNS),
        *(
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).alias(f"{name}_sd")
            for name in FEATURE_COLUMNS
        ),
    )
    z_scores = {
        name: F.zeroifnull((F.col(name) - F.col(f"{name}_mean")) / F.col(f"{name}_sd"))
        for name in FEATURE_COLUMNS
    }
    return (
        hourly.join(broadcast_if_small(site_stats), "site")
        .withColumns(z_scores)
        .select("site", "hour_start", *FEATURE_COLUMNS)
    )


def _assign_nearest_centroid(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return a row per point and run (``start``) with the nearest ``cluster_id`` and its squared ``distance``."""
    # Parsing the centroids from JSON keeps them out of the generated code, so Spark reuses it in every iteration.
    centroids_col = F.from_json(
        F.lit(json.dumps(centroids.tolist())), "array<array<array<double>>>"
    )
    df = points.select("*", F.posexplode(centroids_col).alias("start", "centres"))

    def squared_distance(cluster_id: int) -> Column:
        diffs = (
            F.col(name) - F.col("centres")[cluster_id][axis]
            for axis, name in enumerate(FEATURE_COLUMNS)
        )
        return sum(diff * diff for diff in diffs)

    df = df.withColumn(
        "distances", F.array(*map(squared_distance, range(centroids.shape[1])))
    )
    df = df.withColumn("distance", F.array_min("distances"))
    return df.withColumn(
        "cluster_id", (F.array_position("distances", F.col("distance")) - 1).cast("int")
    )


def _init_centroids(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Initialise all runs with k-means++, weighting points by squared distance to the nearest chosen centroid."""
    centroids = np.zeros((_NUM_INITS, num_clusters, len(FEATURE_COLUMNS)))
    for cluster_id in range(num_clusters):
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64("site", "hour_start", "start", F.lit(cluster_id)), 12
            )
            + 0.5
        ) / 2.0**52
        # Weighted sampling: maximising weight / Exp(1) selects a point with probability proportional to its weight.
        sampling_key = (F.col("distance") if cluster_id else F.lit(1.0)) / -F.log(
            uniform
        )
        candidates = _assign_nearest_centroid(
            points, centroids[:, : max(cluster_id, 1)]
        ).withColumn("ticket", sampling_key)
        for run, *centroid in (
            candidates.groupBy("start")
            .agg(*(F.max_by(name, "ticket") for name in FEATURE_COLUMNS))
            .collect()
        ):
            centroids[run, cluster_id] = centroid
    return centroids


def _fit_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm to convergence from every initialisation and return the lowest-cost centroids."""
    sum_exprs = [
        F.sum(F.rint(F.col(name) * _FIXED_POINT_SCALE).cast("long"))
        / _FIXED_POINT_SCALE
        for name in ("distance", *FEATURE_COLUMNS)
    ]
    costs = np.full(len(centroids), np.inf)
    active_runs = np.arange(len(centroids))
    while len(active_runs):
        prev_costs, costs[active_runs] = costs[active_runs], 0
        cluster_stats = (
            _assign_nearest_centroid(points, centroids[active_runs])
            .groupBy("start", "cluster_id")
            .agg(F.count("*"), *sum_exprs)
        )
        for (
            active_idx,
            cluster_id,
            cluster_size,
            cost,
            *feature_sums,
        ) in cluster_stats.collect():
            centroids[active_runs[active_idx], cluster_id] = (
                np.array(feature_sums) / cluster_size
            )
            costs[active_runs[active_idx]] += cost
        active_runs = active_runs[costs[active_runs] < prev_costs * (1 - _TOLERANCE)]
    return centroids[costs.argmin()]


def cluster_hours(
    series: DataFrame, output_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Assign each hour to a cluster, numbered cleanest air first. Writes the centroids to ``<output_dir>/centres``."""
    points = materialize(_standardise_hourly_means(series), "points")
    centroids = _fit_centroids(points, _init_centroids(points, num_clusters))
    centroids = centroids[np.argsort(centroids.sum(axis=1))]
    table = pa.table(
        {
            "cluster_id": np.arange(len(centroids), dtype=np.int32),
            **dict(zip(FEATURE_COLUMNS, centroids.T)),
        }
    )
    save(series.sparkSession.createDataFrame(table), f"{output_dir}/centres")
    return _assign_nearest_centroid(points, centroids[None]).select(
        *points.columns, "cluster_id"
    )
