"""Long-term trend, seasonal cycle and growth rate, following Thoning, Tans and Komhyr (1989).

Daily baselines are fitted with a quadratic and up to three annual harmonics, depending on data coverage. The
residuals are smoothed and added back, so that the final curve also captures interannual variation.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.analysis.summaries import MIN_MINUTES_PER_HOUR, hourly_means
from tracegrid.functions.clock import DAY, day_of, period_start
from tracegrid.functions.numbers import count_distinct_small_ints, integer_divide
from tracegrid.models.regression import (
    fitted_value,
    harmonic_terms,
    fit_least_squares,
    slope_covariance,
    slope_of,
)
from tracegrid.operators.blocks import (
    IS_OWN_ROW_COLUMN,
    block_window,
    with_overlapping_blocks,
)
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.storage import materialize, save

DAYS_PER_YEAR = 365.25

# Minimum series length in years needed to separate the linear and quadratic terms from seasonality.
MIN_YEARS_FOR_SLOPE = 0.9
MIN_YEARS_FOR_CURVATURE = 3

# Minimum number of distinct calendar months needed to fit each annual harmonic.
MIN_MONTHS_FOR_HARMONIC = {1: 6, 2: 9, 3: 12}

_SERIES_KEY = ["site", "gas"]


def _compute_daily_baselines(series_df: DataFrame, min_minutes: int) -> DataFrame:
    """Return the daily median of hourly means, which is robust to transient plumes, with per-series coverage stats."""
    daily_df = hourly_means(series_df, min_minutes=min_minutes).groupBy(
        *_SERIES_KEY, integer_divide("hour", 24).alias("day_no")
    )
    daily_df = daily_df.agg(F.median("mean").alias("observed")).withColumn(
        "day", day_of(period_start("day_no", DAY))
    )
    daily_df = materialize(daily_df, "daily-baselines")
    coverage_df = daily_df.groupBy(*_SERIES_KEY).agg(
        F.avg("day_no").alias("middle"),
        ((F.max("day_no") - F.min("day_no")) / DAYS_PER_YEAR).alias("span"),
        count_distinct_small_ints(F.month("day")).alias("months_of_year"),
    )
    years = (F.col("day_no") - F.col("middle")) / DAYS_PER_YEAR
    return daily_df.join(broadcast_if_small(coverage_df), _SERIES_KEY).withColumn(
        "years", years
    )


def _decompose(daily_df: DataFrame, path: str) -> DataFrame:
    """Fit the daily baselines and return the fitted components. Terms without enough coverage are set to zero."""
    years = F.col("years")
    has_slope = F.col("span") >= MIN_YEARS_FOR_SLOPE
    has_curvature = F.col("span") >= MIN_YEARS_FOR_CURVATURE
    seasonal_terms = {
        name: F.when(F.col("months_of_year") >= min_months, term).otherwise(0)
        for harmonic, min_months in MIN_MONTHS_FOR_HARMONIC.items()
        for name, term in harmonic_terms(
            F.col("day_no") / DAYS_PER_YEAR, harmonic
        ).items()
    }
    terms = {
        "linear": F.when(has_slope, years).otherwise(0),
        "quadratic": F.when(has_curvature, years * years).otherwise(0),
        **seasonal_terms,
    }
    features_df = daily_df.withColumns(terms)
    fits_df = save(
        fit_least_squares(
            features_df, [*_SERIES_KEY, "middle"], list(terms), "observed"
        ),
        path,
    )

    growth_rate = slope_of("linear") + 2 * years * slope_of("quadratic")
    growth_variance = (
        slope_covariance("linear", "linear")
        + 4 * years * slope_covariance("linear", "quadratic")
        + 4 * years * years * slope_covariance("quadratic", "quadratic")
    )
    fitted = fitted_value(list(terms))
    seasonal = sum(slope_of(name) * F.col(name) for name in seasonal_terms)
    is_supported = {"slope": has_slope, "curvature": has_curvature}
    is_supported |= {
        f"harmonic {k}": F.col("months_of_year") >= min_months
        for k, min_months in MIN_MONTHS_FOR_HARMONIC.items()
    }
    return features_df.join(broadcast_if_small(fits_df), _SERIES_KEY).select(
        *_SERIES_KEY,
        F.concat_ws(
            ", ",
            F.lit("level"),
            *(F.when(condition, name) for name, condition in is_supported.items()),
        ).alias("model"),
        "day_no",
        "day",
        "observed",
        (fitted - seasonal).alias("trend"),
        F.when(is_supported["harmonic 1"], seasonal).alias("seasonal"),
        (F.col("observed") - fitted).alias("residual"),
        F.when(has_slope, growth_rate).alias("growth_rate"),
        F.when(has_slope, F.sqrt(growth_variance)).alias("growth_error"),
    )


def _with_smoothed_residual(daily_df: DataFrame, fwhm_days: int) -> DataFrame:
    """Add the Gaussian-smoothed residual (full width at half maximum ``fwhm_days``) and the previous day's residual."""
    radius = math.ceil(1.5 * fwhm_days)
    window = block_window(*_SERIES_KEY).orderBy("day_no")
    neighbours = F.collect_list(F.struct("day_no", "residual")).over(
        window.rangeBetween(-radius, radius)
    )

    def accumulate(acc: Column, neighbour: Column) -> Column:
        weight = F.pow(
            0.5, (2 * (neighbour["day_no"] - F.col("day_no")) / fwhm_days) ** 2
        )
        return F.array(acc[0] + weight * neighbour["residual"], acc[1] + weight)

    return (
        with_overlapping_blocks(daily_df, "day_no", 8 * radius, radius, radius)
        .withColumns(
            {
                "nearby": neighbours,
                "day_before": F.max("residual").over(window.rangeBetween(-1, -1)),
            }
        )
        .filter(IS_OWN_ROW_COLUMN)
        .withColumn(
            "smoothed_residual",
            F.aggregate(
                "nearby", F.lit([0.0, 0.0]), accumulate, lambda acc: acc[0] / acc[1]
            ),
        )
        .select(*daily_df.columns, "smoothed_residual", "day_before")
    )


def _compute_error_inflation(daily_df: DataFrame) -> DataFrame:
    """Return each series' standard error inflation factor, based on the lag-1 autocorrelation of its residuals."""
    autocorr = F.try_divide(
        F.sum(F.col("residual") * F.col("day_before")), F.sum(F.col("residual") ** 2)
    )
    clipped_autocorr = F.least(F.greatest(autocorr, F.lit(0.0)), F.lit(0.99))
    return daily_df.groupBy(*_SERIES_KEY).agg(
        F.sqrt((1 + clipped_autocorr) / (1 - clipped_autocorr)).alias("widening")
    )


def fit_seasonal_curves(
    series_df: DataFrame,
    output_dir: str,
    smoothing_days: int = 80,
    min_minutes: int = MIN_MINUTES_PER_HOUR,
) -> DataFrame:
    """Decompose each day's ``observed`` baseline into ``trend``, ``seasonal`` and ``smoothed_residual``.

    ``curve`` is their sum. ``growth_rate`` is the trend's slope in ppm/year and ``growth_error`` its standard error.
    ``model`` lists the terms the series has enough data for. Unsupported outputs are null: the growth rate without a
    slope, its error without residual degrees of freedom, and ``seasonal`` without a harmonic, in which case ``trend``
    may include seasonal variation. Hours with fewer than ``min_minutes`` values are excluded. The fitted coefficients
    are written to ``<output_dir>/coefficients``.
    """
    components_df = _decompose(
        _compute_daily_baselines(series_df, min_minutes), f"{output_dir}/coefficients"
    )
    daily_df = materialize(
        _with_smoothed_residual(components_df, smoothing_days), "seasonal-curves"
    )
    return daily_df.join(
        broadcast_if_small(_compute_error_inflation(daily_df)), _SERIES_KEY
    ).select(
        *_SERIES_KEY,
        "day",
        "observed",
        "trend",
        "seasonal",
        "smoothed_residual",
        (F.col("trend") + F.zeroifnull("seasonal") + F.col("smoothed_residual")).alias(
            "curve"
        ),
        "growth_rate",
        (F.col("growth_error") * F.col("widening")).alias("growth_error"),
        "model",
    )
