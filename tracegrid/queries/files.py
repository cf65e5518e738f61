"""Queries that read raw logs and published files, and write exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegrid.operators.catalog import get_raw_variables, get_reported_variables
from tracegrid.operators.merge import with_month
from tracegrid.operators.rollup import compute_bucket_means
from tracegrid.plans.ingest import Landing, import_published, report_published
from tracegrid.quality.archive import compare_exports
from tracegrid.queries.trial import QueryContext
from tracegrid.session import run_concurrently
from tracegrid.sources.logs import (
    extract_header,
    build_log_format,
    unpivot_fields,
    to_wide_readings,
)
from tracegrid.sources.published import (
    summarize_published_months,
    read_progress_records,
    read_series_lines,
)
from tracegrid.sources.tables import Dataset
from tracegrid.sources.text import FileSelection, FileTree
from tracegrid.storage import materialize


def ingest_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log directory into a typed sample table, quarantining malformed lines."""
    ctx = QueryContext(spark, data_dir)
    landing = Landing(spark, f"{ctx.workspace('ingest')}/landing")
    landing.load(ctx.log_tree())
    return landing.samples()


def select_log_files(
    spark: SparkSession,
    data_dir: str,
    include: tuple[str, ...] = ("202403", "202404"),
    exclude: str = "backup",
) -> DataFrame:
    """List the logs whose path contains an ``include`` term but not ``exclude``, with their character counts."""
    selection = FileSelection(include, exclude)
    logs_df = Dataset(spark, data_dir)["raw_logs"].filter(
        selection.matches(F.col("site"), F.col("path"))
    )
    return logs_df.select(
        "path", "site", F.length("content").cast("long").alias("chars")
    )


def scan_log_fields(
    spark: SparkSession, data_dir: str, skip_lines: tuple[int, ...] = (2, 3)
) -> DataFrame:
    """Unpivot all log fields to long format as strings, keyed by header name."""
    return unpivot_fields(
        FileTree(spark, QueryContext(spark, data_dir).log_tree()).lines(
            build_log_format(skip_lines)
        )
    )


def site_variable_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each site's raw variables that are enabled and present in its logs, in column order and with units."""
    dataset = Dataset(spark, data_dir)
    return get_reported_variables(
        dataset["raw_logs"].withColumn("header", extract_header("content")),
        dataset["site_variables"],
    )


def project_site_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all logs into a wide table with one column per raw catalog variable, null where disabled for a site."""
    ctx = QueryContext(spark, data_dir)
    catalog_df = ctx["site_variables"]
    return to_wide_readings(
        FileTree(spark, ctx.log_tree()).lines(build_log_format()),
        get_raw_variables(catalog_df),
        catalog_df,
    )


def import_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the progress record files in the published directory into ledger entries."""
    return read_progress_records(spark, QueryContext(spark, data_dir).published_tree())


def import_published_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the published monthly files into a single typed table."""
    ctx = QueryContext(spark, data_dir)
    return import_published(spark, ctx.published_tree(), ctx.workspace("import")).drop(
        "month"
    )


def earliest_published_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's earliest published L0 month, parsed from the file names."""
    return summarize_published_months(Dataset(spark, data_dir)["published_lines"])


def missing_report_files(
    spark: SparkSession, data_dir: str, omit_valve: bool = False
) -> DataFrame:
    """Write a daily missing-data report next to each published file and return the counts."""
    ctx = QueryContext(spark, data_dir)
    return report_published(spark, ctx.published_tree(), ctx.letterhead(), omit_valve)


def l0_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored L0 series as annotated monthly files, then read back and return their lines."""
    ctx = QueryContext(spark, data_dir)
    exporter = ctx.exporter()
    exporter.write_series(with_month(ctx["l0_minutes"]), "L0")
    return exporter.read_back().drop("folder")


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published files with the stored L0 series to find the months to export or import."""
    ctx = QueryContext(spark, data_dir)
    return compare_exports(
        ctx["l0_minutes"], read_series_lines(spark, ctx.published_tree())
    )


def l1_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the L1 means to one directory per resolution, with reports, then read back the series lines."""
    ctx = QueryContext(spark, data_dir)
    means_df = materialize(
        compute_bucket_means(with_month(ctx["l0_minutes"]), ctx["thresholds"]),
        "l1-means",
    )
    exporter = ctx.exporter()
    run_concurrently(
        spark,
        lambda: exporter.write_series(means_df, "L1"),
        lambda: exporter.write_reports(means_df, "L1"),
    )
    return exporter.read_back()
