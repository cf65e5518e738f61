"""Queries that compute and publish the downsampled L1 means."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.operators.marks import get_due_months
from tracegrid.operators.merge import (
    MONTH_KEY,
    STORED,
    with_month,
    with_origin,
    with_time_rank,
)
from tracegrid.operators.minutes import aggregate_raw_samples
from tracegrid.operators.precision import compute_modal_precision
from tracegrid.operators.rollup import compute_bucket_means, compute_gas_bucket_means
from tracegrid.plans.l0 import LogScope, MonthRange, reprocess_l0
from tracegrid.plans.l1 import append_minutes, build_l1, refresh_l1, run_l1
from tracegrid.plans.levels import publish_all_variables, unpivot_published_values
from tracegrid.quality.series import mask_spikes_and_stuck_runs
from tracegrid.queries.trial import QueryContext
from tracegrid.sinks.tables import write_table
from tracegrid.sources.tables import Dataset
from tracegrid.storage import materialize
from tracegrid.variables import DEFAULT_ANALYZER


def l1_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate L0 to 1, 5, 10, 30 and 60-minute means, apply thresholds and round to each month's precision."""
    ctx = QueryContext(spark, data_dir)
    return build_l1(ctx["l0_minutes"], ctx["thresholds"], ctx.workspace("l1")).drop(
        "month"
    )


def l1_screened_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five L1 resolutions after masking spikes and stuck values."""
    dataset = Dataset(spark, data_dir)
    screened_df = materialize(
        mask_spikes_and_stuck_runs(dataset["l0_minutes"]), "screened"
    )
    return compute_bucket_means(with_month(screened_df), dataset["thresholds"]).drop(
        "month"
    )


def l1_publish_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental L1 job end to end and return the updated L1 table with each row's ``origin``."""
    ctx = QueryContext(spark, data_dir)
    store = ctx.store(l0=ctx["l0_minutes"], l1=ctx["l1_stored"], ledger=ctx["ledger"])
    recomputed_df = run_l1(store, ctx["thresholds"]).entries
    return with_origin(store.l1.read(), recomputed_df).drop("month")


def l1_refresh_stale(
    spark: SparkSession, data_dir: str, chosen: str = "2023-03"
) -> DataFrame:
    """Reprocess L0, recompute the stale and ``chosen`` L1 months, and return all L1 rows with their ``origin``."""
    ctx = QueryContext(spark, data_dir)
    log_dir, store = ctx.log_tree_and_store(
        l0=ctx["l0_minutes"], l1=ctx["l1_stored"], ledger=ctx["ledger"]
    )
    store = replace(store, places=None)
    reprocess_l0(
        LogScope(log_dir, months=MonthRange("2024-03", "2024-08"), exclude="backup"),
        ctx.network(),
        store,
    )
    reasons_df = refresh_l1(
        store, ctx["thresholds"], MonthRange(chosen, chosen), rounding=False
    ).staged["reasons"]
    origin = (
        F.when(F.col("stale"), "stale")
        .when(~F.col("stale"), "chosen")
        .otherwise(STORED)
    )
    l1_df = store.l1.read()
    return (
        l1_df.join(broadcast_if_small(reasons_df), MONTH_KEY, "left")
        .withColumn("origin", origin)
        .drop("month", "stale")
    )


def publish_catalog_variables(
    spark: SparkSession, data_dir: str, l1_reports: bool = False
) -> DataFrame:
    """Publish each site's enabled variables at L0 and L1, and return the unrounded values in long format."""
    ctx = QueryContext(spark, data_dir)
    store = replace(ctx.store(), places=None)
    exporter = replace(ctx.exporter(), l1_reports=l1_reports)
    scope = LogScope(ctx.log_tree())
    network, store = publish_all_variables(
        scope, ctx.network(), ctx["thresholds"], store, exporter
    )
    return unpivot_published_values(store, network.catalog)


def l1_append_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new minutes to the stored 1-minute series and return the affected months, keeping overlapping rows."""
    ctx = QueryContext(spark, data_dir)
    store = ctx.store(
        l1=ctx["l1_stored"].filter(F.col("freq") == 1), ledger=ctx["ledger"]
    )
    return with_time_rank(append_minutes(ctx["l0_minutes"], store).rows.drop("freq"))


def l1_from_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw samples to thresholded minute means and then to all five resolutions in a single pass."""
    ctx = QueryContext(spark, data_dir)
    minutes_df = aggregate_raw_samples(ctx["raw_samples"], ctx["sites"])
    means_df = compute_gas_bucket_means(with_month(minutes_df), ctx["thresholds"])
    return write_table(
        means_df, ctx.workspace("l1"), ["freq", *MONTH_KEY], ["local_time"], MONTH_KEY
    ).drop("month")


def pending_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each site's months that are due for L1 processing, with their stored L0 minute counts."""
    dataset = Dataset(spark, data_dir)
    counts_df = (
        with_month(dataset["l0_minutes"])
        .groupBy(*MONTH_KEY)
        .agg(F.count("*").alias("stored_minutes"))
    )
    return (
        get_due_months(dataset["ledger"], counts_df)
        .join(counts_df, MONTH_KEY, "left")
        .fillna({"stored_minutes": 0})
    )


def column_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common number of decimal places per site, month and variable."""
    return compute_modal_precision(
        with_month(Dataset(spark, data_dir)["l0_minutes"]), DEFAULT_ANALYZER.l0_columns
    )
