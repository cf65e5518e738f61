"""Huber regression of each site's hourly CO2, giving a linear trend that is robust to episodes and leaks.

Each iteration is one Spark aggregation over the unconverged sites, so series of any length stay distributed. An
iteration evaluates several candidate steps and keeps the best. They range from the Newton step, which is exact once the
outliers are known, to the iteratively reweighted least squares (IRLS) step, which always reduces the loss.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.analysis.summaries import hour_start, hourly_means
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.storage import materialize
from tracegrid.variables import CO2

# Fraction of the outliers' IRLS weight included in the Hessian for each candidate step.
_DAMPING_FACTORS = [1.0, 0.3, 0.1, 1e-2, 1e-3, 1e-4, 1e-6, 1e-11]

# A site has converged when the unweighted and time-weighted means of its clipped residuals are within this many ppm of 0.
_TOLERANCE = 1e-10

_SITE_COLUMNS = ["site", "hours", "first", "last"]


def _line_struct(level: Column, rise: Column) -> Column:
    """Represent a line by its value at a site's first hour and its total change by the last hour."""
    return F.struct(level.alias("level"), rise.alias("rise"))


def _loss_and_derivatives(delta: float) -> list[Column]:
    """Return aggregates for the Huber loss, its negative gradient (``pull``) and its Hessian.

    The Hessian is split into inlier (``near``) and outlier (``far``) terms. The numeric suffix of each name is the
    power of the normalized time ``x`` that weights the sum.
    """
    x, abs_residual = F.col("x"), F.abs("residual")
    clipped = F.greatest(F.least("residual", F.lit(delta)), F.lit(-delta))
    inlier_weight = (abs_residual <= delta).cast("double")
    outlier_weight = F.when(abs_residual > delta, delta / abs_residual).otherwise(0.0)
    summands = {
        "loss": clipped * (F.col("residual") - clipped / 2),
        "pull0": clipped,
        "pull1": clipped * x,
    }
    for name, weight in (("near", inlier_weight), ("far", outlier_weight)):
        summands |= {
            f"{name}0": weight,
            f"{name}1": weight * x,
            f"{name}2": weight * x * x,
        }
    return [F.sum(value).alias(name) for name, value in summands.items()]


def _damped_newton_step(damping: Column) -> Column:
    """Return the line after one damped Newton step, solving the 2x2 system of the Hessian and the gradient."""
    h0, h1, h2 = (
        F.col(f"near{power}") + damping * F.col(f"far{power}") for power in range(3)
    )
    g0, g1 = F.col("pull0"), F.col("pull1")
    determinant = F.greatest(h0 * h2 - h1 * h1, F.lit(1e-100))
    return _line_struct(
        F.col("level") + (h2 * g0 - h1 * g1) / determinant,
        F.col("rise") + (h0 * g1 - h1 * g0) / determinant,
    )


def _init_from_least_squares(points_df: DataFrame) -> DataFrame:
    slope = F.regr_slope("mean", "hour")
    ols_line = _line_struct(
        F.avg("mean") + slope * (F.min("hour") - F.avg("hour")),
        slope * (F.max("hour") - F.min("hour")),
    )
    return points_df.groupBy("site").agg(
        F.count("*").alias("hours"),
        F.min("hour").alias("first"),
        F.max("hour").alias("last"),
        F.array(ols_line).alias("trials"),
        F.lit(math.inf).alias("loss"),
    )


def _run_huber_iteration(
    points_df: DataFrame, state_df: DataFrame, delta: float
) -> DataFrame:
    """Return each site's best candidate line, a convergence flag (``settled``) and the next candidates (``trials``)."""
    normalized_time = (F.col("hour") - F.col("first")) / (
        F.col("last") - F.col("first")
    )
    evaluated_df = (
        points_df.join(
            broadcast_if_small(
                state_df.select(
                    *_SITE_COLUMNS, "trials", F.col("loss").alias("to_beat")
                )
            ),
            "site",
        )
        .select(
            *_SITE_COLUMNS,
            "to_beat",
            "mean",
            normalized_time.alias("x"),
            F.inline("trials"),
        )
        .withColumn(
            "residual", F.col("mean") - F.col("level") - F.col("rise") * F.col("x")
        )
        .groupBy(*_SITE_COLUMNS, "to_beat", "level", "rise")
        .agg(*_loss_and_derivatives(delta))
    )
    best_df = (
        evaluated_df.groupBy("site")
        .agg(F.min_by(F.struct("*"), "loss").alias("best"))
        .select("best.*")
    )
    is_stationary = F.greatest(F.abs("pull0"), F.abs("pull1")) <= _TOLERANCE * F.col(
        "hours"
    )
    next_candidates = F.array_distinct(
        F.transform(F.lit(_DAMPING_FACTORS), _damped_newton_step)
    )
    return best_df.withColumns(
        {
            "settled": is_stationary | (F.col("loss") >= F.col("to_beat")),
            "trials": next_candidates,
        }
    )


def fit_huber_trends(
    series_df: DataFrame, delta: float = 2.0, min_hours: int = 6
) -> DataFrame:
    """Fit a line per site by minimizing Huber loss with threshold ``delta`` ppm; return its start and end levels."""
    points_df = materialize(hourly_means(series_df, [CO2]).drop("gas"), "hourly-co2")
    unconverged_df = _init_from_least_squares(points_df).filter(
        F.col("hours") >= min_hours
    )
    converged_dfs = []
    while not converged_dfs or not unconverged_df.isEmpty():
        state_df = materialize(
            _run_huber_iteration(points_df, unconverged_df, delta), "huber-pass"
        )
        converged_dfs.append(state_df.filter("settled"))
        unconverged_df = state_df.filter(~F.col("settled"))

    return reduce(DataFrame.unionByName, converged_dfs).select(
        "site",
        "hours",
        hour_start("first_hour", "first"),
        hour_start("last_hour", "last"),
        F.col("level").alias("start_level"),
        (F.col("level") + F.col("rise")).alias("end_level"),
    )
