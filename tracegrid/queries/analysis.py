"""Statistical analysis queries over the gas measurements."""

from pyspark.sql import DataFrame, SparkSession

from tracegrid.analysis import (
    background,
    cycles,
    instrument,
    network,
    percentiles,
    pollution,
)
from tracegrid.analysis.summaries import hour_start
from tracegrid.operators.merge import with_month
from tracegrid.queries.trial import QueryContext
from tracegrid.sinks.tables import write_table
from tracegrid.sources.tables import Dataset
from tracegrid.storage import save


def valve_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive samples from the same inlet, with the mean CO2 after flushing."""
    return instrument.inlet_segments(Dataset(spark, data_dir)["raw_samples"])


def allan_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Allan deviation of each site's readings by averaging time."""
    return instrument.allan_deviations(Dataset(spark, data_dir)["raw_samples"])


def hourly_pooled_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled hourly means and standard deviations, alongside unweighted means of the minute statistics."""
    dataset = Dataset(spark, data_dir)
    return instrument.pooled_hourly_stats(dataset["raw_samples"], dataset["sites"])


def calendar_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and range per day, week, month and year."""
    return cycles.period_summaries(Dataset(spark, data_dir)["l0_minutes"])


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical diurnal cycle per site and month."""
    return cycles.diurnal_cycles(Dataset(spark, data_dir)["l0_minutes"])


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly means with their month-over-month and year-over-year changes."""
    return cycles.growth(Dataset(spark, data_dir)["l0_minutes"])


def co_running_mean_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily maximum of the 8-hour rolling mean of CO."""
    return pollution.running_mean_peaks(Dataset(spark, data_dir)["l0_minutes"])


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained high-CO episodes and summarize the other gases during each one."""
    return pollution.episodes(Dataset(spark, data_dir)["l0_minutes"])


def emission_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily ratios of CO and CH4 to CO2 by regression."""
    return pollution.daily_regressions(Dataset(spark, data_dir)["l0_minutes"])


def top_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five days by peak minute value per site, gas and year."""
    return pollution.peak_days(Dataset(spark, data_dir)["l0_minutes"])


def background_enhancement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose hourly means into a weekly background and the enhancement above it."""
    hourly_df = background.compute_enhancements(Dataset(spark, data_dir)["l0_minutes"])
    return hourly_df.select(
        "site", "gas", hour_start(), "mean", "background", "enhancement"
    )


def clipped_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly background levels, using sigma clipping to exclude polluted and faulty minutes."""
    return background.sigma_clipped_means(Dataset(spark, data_dir)["l0_minutes"])


def smoothed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth CO2 with a 30-minute half-life, across gaps and month boundaries."""
    return background.exponential_smoothing(Dataset(spark, data_dir)["l0_minutes"])


def approx_sample_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly percentiles of the full-resolution readings."""
    return percentiles.monthly_percentiles(Dataset(spark, data_dir)["raw_samples"])


def approx_trailing_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate trailing 30-day percentile bands from persisted daily digests."""
    ctx = QueryContext(spark, data_dir)
    digests_df = save(
        percentiles.daily_digests(ctx["l0_minutes"]),
        f"{ctx.workspace('percentiles')}/digests",
    )
    return percentiles.trailing_percentiles(digests_df)


def hourly_utc_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sites' thresholded hourly means in UTC for data exchange, partitioned by variable and month."""
    ctx = QueryContext(spark, data_dir)
    hourly_df = network.exchange_series(
        ctx["l0_minutes"], ctx["sites"], ctx["site_variables"], ctx["thresholds"]
    )
    df = with_month(hourly_df, "utc_hour")
    output_dir = ctx.workspace("exchange")
    return write_table(
        df, output_dir, ["variable", "month"], ["site", "utc_hour"], ["month", "site"]
    ).drop("month")


def network_hourly_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's CO2 with the network median for the same hour."""
    dataset = Dataset(spark, data_dir)
    return network.network_anomalies(dataset["l0_minutes"], dataset["sites"])


def site_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of hourly CO2 between sites in the same state."""
    dataset = Dataset(spark, data_dir)
    return network.pairwise_agreement(
        dataset["l0_minutes"], dataset["sites"], dataset["site_descriptions"]
    )
