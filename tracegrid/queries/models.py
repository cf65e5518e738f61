"""Queries that fit models to the L0 series."""

from pyspark.sql import DataFrame, SparkSession

from tracegrid.models.air_masses import cluster_hours
from tracegrid.models.apportionment import apportion_sources
from tracegrid.models.daily_cycle import fit_daily_cycles
from tracegrid.models.estimates import forecast_co2, impute_methane
from tracegrid.models.faults import score_gas_mix, score_hours
from tracegrid.models.levels import estimate_site_levels
from tracegrid.models.seasons import fit_seasonal_curves
from tracegrid.models.segments import find_steady_segments
from tracegrid.models.trend import fit_huber_trends
from tracegrid.queries.trial import QueryContext
from tracegrid.sources.tables import Dataset


def robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each site's CO2 trend with Huber regression to limit the influence of pollution episodes and leaks."""
    return fit_huber_trends(Dataset(spark, data_dir)["l0_minutes"])


def level_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each site's CH4 series at level shifts into segments of constant level."""
    return find_steady_segments(Dataset(spark, data_dir)["l0_minutes"])


def comparable_site_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate CO2 levels that are comparable across sites with different outages."""
    dataset = Dataset(spark, data_dir)
    return estimate_site_levels(dataset["l0_minutes"], dataset["sites"])


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend and a smooth daily cycle, and return the expected level for each hour."""
    ctx = QueryContext(spark, data_dir)
    return fit_daily_cycles(ctx["l0_minutes"], ctx.workspace("daily-cycle"))


def seasonal_baseline_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily baselines into trend, seasonality and smoothed residual, with the growth rate and its error."""
    ctx = QueryContext(spark, data_dir)
    return fit_seasonal_curves(ctx["l0_minutes"], ctx.workspace("seasonal-curve"))


def seasonal_history_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the seasonal baseline curves to the historical minutes, which span enough time to show seasonality.

    A historical day may contain only a few minutes, so every hour with data is included.
    """
    ctx = QueryContext(spark, data_dir)
    return fit_seasonal_curves(
        ctx["l0_history"], ctx.workspace("history-curve"), min_minutes=1
    )


def forecast_hourly_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast CO2 one hour ahead for the most recent 25% of each site's hours."""
    ctx = QueryContext(spark, data_dir)
    return forecast_co2(ctx["l0_minutes"], ctx.workspace("forecast"))


def impute_ch4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute CH4 from the other gases for missing and held-out minutes."""
    ctx = QueryContext(spark, data_dir)
    return impute_methane(ctx["l0_minutes"], ctx.workspace("imputation"))


def cluster_air_masses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the network's hourly observations into four air mass types."""
    ctx = QueryContext(spark, data_dir)
    return cluster_hours(ctx["l0_minutes"], ctx.workspace("air-masses"))


def classify_faulty_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour for instrument faults with a classifier trained on operator labels."""
    ctx = QueryContext(spark, data_dir)
    return score_hours(ctx["l0_minutes"], ctx["hour_reviews"], ctx.workspace("faults"))


def gas_mix_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for the gas mix of each complete minute, relative to its site."""
    return score_gas_mix(Dataset(spark, data_dir)["l0_minutes"])


def source_apportionment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion hourly enhancements among traffic, respiration and gas leaks."""
    ctx = QueryContext(spark, data_dir)
    return apportion_sources(ctx["l0_minutes"], ctx.workspace("sources"))
