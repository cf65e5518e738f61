"""Expected hourly levels, modelled as a linear trend plus a harmonic daily cycle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegrid.analysis.summaries import hour_start, hourly_means
from tracegrid.functions.clock import HOUR, period_start
from tracegrid.functions.numbers import count_distinct_small_ints
from tracegrid.models.regression import fitted_value, harmonic_terms, fit_least_squares
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.storage import materialize, save

_SERIES_KEY = ["site", "gas"]


def fit_daily_cycles(
    series: DataFrame, output_dir: str, min_hours_of_day: int = 12
) -> DataFrame:
    """Fit a trend and two daily harmonics to the hourly means of each site and gas that covers enough of the day.

    Returns the ``observed`` and ``fitted`` value for each hour. Writes the fits to ``<output_dir>/coefficients``.
    """
    hourly = materialize(hourly_means(series), "hourly-means")
    hour_of_day = F.col("hour") % 24
    coverage = hourly.groupBy(*_SERIES_KEY).agg(
        F.min("hour").alias("first"),
        count_distinct_small_ints(hour_of_day).alias("seen"),
    )
    eligible_series = broadcast_if_small(
        coverage.filter(F.col("seen") >= min_hours_of_day)
    )

    # Measure time from the start of each series to avoid losing precision on large hour indices.
    terms = {
        "elapsed_hours": F.col("hour") - F.col("first"),
        **harmonic_terms(hour_of_day / 24, 1, 2),
    }
    features = hourly.join(eligible_series, _SERIES_KEY).withColumns(
        {**terms, "first_hour": period_start("first", HOUR)}
    )
    coefficients = save(
        fit_least_squares(features, [*_SERIES_KEY, "first_hour"], list(terms), "mean"),
        f"{output_dir}/coefficients",
    )
    return features.join(broadcast_if_small(coefficients), _SERIES_KEY).select(
        *_SERIES_KEY,
        hour_start(),
        F.col("mean").alias("observed"),
        fitted_value(list(terms)).alias("fitted"),
    )
