"""Next-hour CO2 forecasting and imputation of missing CH4.

Each job writes its ``model`` and a ``report`` of its error on held-out rows to the given output directory.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracegrid.analysis.summaries import MIN_MINUTES_PER_HOUR, hour_start
from tracegrid.functions.clock import HOUR, day_of, period_index
from tracegrid.functions.numbers import exact_mean, integer_divide, round_scaled
from tracegrid.models.regression import (
    compute_rmse_report,
    harmonic_terms,
    fit_global_model,
)
from tracegrid.operators.blocks import BLOCK_COLUMN, with_row_number
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.storage import materialize, save
from tracegrid.variables import CH4, CO, CO2

# Far finer than any analyzer's precision, but coarse enough to hide floating-point noise from Spark's summation order.
ESTIMATE_DECIMALS = 6

_HOURS_PER_BLOCK = 1000


def _build_forecast_features(series: DataFrame) -> DataFrame:
    """Join each hour's ``actual`` mean with lagged features from the previous hour."""
    end_of_hour_co2 = F.when(F.minute("local_time") >= 55, F.col(CO2.avg))
    mean = exact_mean(CO2.avg)
    hourly = series.groupBy("site", period_index("local_time", HOUR).alias("hour")).agg(
        F.count(CO2.avg).alias("minutes"),
        mean.alias("previous"),
        (F.median(CO2.avg) - mean).alias("skew"),
        F.zeroifnull(F.median(end_of_hour_co2) - mean).alias("drift"),
    )
    hourly = materialize(
        hourly.filter(F.col("minutes") >= MIN_MINUTES_PER_HOUR), "hourly-co2"
    )
    actuals = hourly.select("site", "hour", F.col("previous").alias("actual"))
    return actuals.join(hourly.withColumn("hour", F.col("hour") + 1), ["site", "hour"])


def forecast_co2(series: DataFrame, output_dir: str) -> DataFrame:
    """Forecast CO2 one hour ahead for the latest 25% of each site's hours, training on the earlier ones.

    The hourly change is regressed on the time of day and on the previous hour's ``drift`` (end-of-hour level minus
    mean) and ``skew`` (median minus mean, which captures transient plumes). One model is pooled across all sites, so
    sites with a short history benefit from the others' data.
    """
    examples = _build_forecast_features(series).withColumn(
        BLOCK_COLUMN, integer_divide("hour", _HOURS_PER_BLOCK)
    )
    numbered = materialize(
        with_row_number(examples, ["site"], ["hour"], "example_no"), "examples"
    )
    site_counts = numbered.groupBy("site").agg(F.count("*").alias("examples"))
    harmonics = harmonic_terms(F.col("hour") % 24 / 24, 1, 2)
    examples = numbered.join(broadcast_if_small(site_counts), "site").withColumns(
        harmonics
    )

    is_test = F.col("example_no") > F.col("examples") - integer_divide("examples", 4)
    train_df = examples.filter(~is_test).withColumn(
        "change", F.col("actual") - F.col("previous")
    )
    predicted_change = fit_global_model(
        train_df,
        ["drift", "skew", *harmonics],
        "change",
        f"{output_dir}/model",
        ridge=30,
    )
    predicted = round_scaled(
        F.col("previous") + predicted_change, ESTIMATE_DECIMALS
    ).alias("predicted")
    forecasts = examples.filter(is_test).select(
        "site", hour_start(), "previous", "actual", predicted
    )
    save(compute_rmse_report(forecasts, baseline="previous"), f"{output_dir}/report")
    return forecasts


def impute_methane(series: DataFrame, output_dir: str) -> DataFrame:
    """Estimate CH4 where it is missing, and in hours of day divisible by five, which are held out as a test set.

    Deviations of CH4 from its daily mean are regressed on those of CO, CO2 and water. The daily mean tracks calibration
    changes; a day without training rows falls back to the site mean. Estimates are written to
    ``<output_dir>/estimates`` and never mixed with the measurements.
    """
    predictors = [CO.avg, CO2.avg, "h2o"]
    columns = [*predictors, CH4.avg]
    split = (
        F.when(F.col(CH4.avg).isNull(), "gap")
        .when(F.hour("local_time") % 5 == 0, "test")
        .otherwise("train")
    )
    readings = series.filter(F.col(CO2.avg).isNotNull()).withColumns(
        {"kind": split, "day": day_of("local_time")}
    )
    is_training = F.col("kind") == "train"

    daily_totals = readings.groupBy("site", "day").agg(
        *(F.sum(F.when(is_training, F.col(name))).alias(name) for name in columns),
        *(
            F.count(F.when(is_training, F.col(name))).alias(f"{name}_n")
            for name in columns
        ),
    )
    site_window = Window.partitionBy("site")
    site_means = {
        name: F.try_divide(
            F.sum(name).over(site_window), F.sum(f"{name}_n").over(site_window)
        )
        for name in columns
    }
    daily_means = daily_totals.select(
        "site",
        "day",
        site_means[CH4.avg].alias("site_mean"),
        *(
            F.coalesce(F.try_divide(name, f"{name}_n"), site_means[name]).alias(
                f"{name}_level"
            )
            for name in columns
        ),
    )
    daily_means = materialize(
        daily_means.filter(F.col("site_mean").isNotNull()), "daily-levels"
    )
    deviations = readings.join(
        broadcast_if_small(daily_means), ["site", "day"]
    ).withColumns(
        {
            f"{name}_departure": F.zeroifnull(F.col(name) - F.col(f"{name}_level"))
            for name in columns
        }
    )

    terms = [f"{name}_departure" for name in predictors]
    predicted_deviation = fit_global_model(
        deviations.filter(is_training),
        terms,
        f"{CH4.avg}_departure",
        f"{output_dir}/model",
    )
    predicted = round_scaled(
        F.col(f"{CH4.avg}_level") + predicted_deviation, ESTIMATE_DECIMALS
    )
    estimates = deviations.filter(~is_training).select(
        "site",
        "local_time",
        "kind",
        F.col(CH4.avg).alias("actual"),
        predicted.alias("predicted"),
        "site_mean",
    )
    saved_estimates = save(estimates, f"{output_dir}/estimates")
    save(
        compute_rmse_report(saved_estimates, baseline="site_mean"),
        f"{output_dir}/report",
    )
    return saved_estimates.drop("site_mean")
