"""Data quality queries for logs, samples, stored series and configuration."""

from pyspark.sql import DataFrame, SparkSession

from tracegrid.operators.fill import interpolate_gaps
from tracegrid.operators.merge import with_month
from tracegrid.quality import archive, duplicates, logs, losses, series, state, timing
from tracegrid.sources.tables import Dataset


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log's lines by category: complete, too short, too long or with an unparseable timestamp."""
    return logs.audit_files(Dataset(spark, data_dir)["raw_logs"])


def log_header_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: logs in which a site's columns were added, removed or reordered."""
    return logs.find_header_changes(Dataset(spark, data_dir)["raw_logs"])


def overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of source files from the same site with overlapping time ranges."""
    return duplicates.find_file_overlaps(Dataset(spark, data_dir)["raw_samples"])


def duplicate_time_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate timestamps, the line that deduplication keeps, and whether the values conflict."""
    return duplicates.find_duplicate_times(Dataset(spark, data_dir)["raw_samples"])


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct readings and covered minutes, to assess duplication before a rebuild."""
    return duplicates.estimate_coverage(Dataset(spark, data_dir)["raw_samples"])


def sample_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """At which step each site's samples are lost on the way to a minute mean."""
    dataset = Dataset(spark, data_dir)
    return losses.compute_loss_funnel(dataset["raw_samples"], dataset["sites"])


def gate_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and the overall mean for alternative minimum sample count thresholds."""
    return losses.sweep_thresholds(Dataset(spark, data_dir)["raw_samples"])


def late_samples_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and the samples that the next publish would drop as older than the watermark."""
    dataset = Dataset(spark, data_dir)
    return losses.summarize_late_samples(
        dataset["raw_samples"],
        dataset["sites"],
        with_month(dataset["l0_minutes"]),
        dataset["ledger"],
    )


def sampling_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each analyzer's daily sampling interval and gaps."""
    return timing.compute_cadence(Dataset(spark, data_dir)["raw_samples"])


def clock_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backward clock jumps within source files."""
    return timing.find_backward_steps(Dataset(spark, data_dir)["raw_samples"])


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of five minutes or more per site and gas."""
    return series.find_outages(Dataset(spark, data_dir)["l0_minutes"])


def completeness_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness per site and month, with totals."""
    return series.compute_completeness(Dataset(spark, data_dir)["l0_minutes"])


def spike_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minute means that are outliers relative to their neighbours."""
    return series.spikes(Dataset(spark, data_dir)["l0_minutes"])


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which an analyzer's output was stuck at a constant value."""
    return series.stuck_runs(Dataset(spark, data_dir)["l0_minutes"])


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 50 minutes per site and month for manual review."""
    return series.sample_for_inspection(Dataset(spark, data_dir)["l0_minutes"])


def interpolate_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate gaps of up to five minutes."""
    return interpolate_gaps(Dataset(spark, data_dir)["l0_minutes"])


def published_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each published L0 file for missing, unparseable, short, duplicate and misplaced lines."""
    return archive.audit_series_files(Dataset(spark, data_dir)["published_lines"])


def site_config_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report configuration problems for the sites that send samples."""
    dataset = Dataset(spark, data_dir)
    return state.find_configuration_problems(
        dataset["raw_samples"],
        dataset["sites"],
        dataset["site_descriptions"],
        dataset["site_variables"],
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each site's L0 watermark with the stored data."""
    dataset = Dataset(spark, data_dir)
    return state.reconcile_ledger(dataset["ledger"], dataset["l0_minutes"])


def l1_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the stored L1 CO2 means would change if they were recomputed."""
    dataset = Dataset(spark, data_dir)
    return state.compute_l1_revisions(dataset["l1_stored"], dataset["l0_minutes"])
