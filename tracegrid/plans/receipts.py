"""Summaries of completed publications, read back from the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.operators.marks import get_checkpoints
from tracegrid.operators.merge import (
    REASON_BEFORE_CHECKPOINT,
    BOTH,
    MONTH_KEY,
    with_month,
)
from tracegrid.plans.publish import Publication, Store
from tracegrid.sinks.exports import DEFAULT_TOPIC, report_file_name, series_file_name
from tracegrid.storage import materialize


def summarize_written_months(
    store: Store, months: DataFrame, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Return each written month's file names, time range, valid minutes per gas, mean CO2 and site checkpoint."""
    month_stats = (
        store.l0.read_partitions(months)
        .groupBy(*MONTH_KEY)
        .agg(
            F.count("*").alias("minutes"),
            F.min("local_time").alias("first_time"),
            F.max("local_time").alias("last_time"),
            *(
                F.count(gas.avg).alias(f"{gas.name}_minutes")
                for gas in store.analyzer.gases
            ),
            F.avg("co2_avg").alias("co2_mean"),
        )
    )
    file_name = series_file_name("L0", topic)
    summary = month_stats.join(get_checkpoints(store.ledger.read(), "L0"), "site")
    metric_columns = summary.drop(*MONTH_KEY).columns
    return summary.select(
        *MONTH_KEY,
        file_name.alias("file_name"),
        report_file_name(file_name).alias("report_name"),
        *metric_columns,
    )


def summarize_all_runs(store: Store) -> DataFrame:
    """Return :func:`summarize_written_months` for all runs, with counts of ``publications`` and ``dropped`` samples."""
    entries = with_month(store.own_entries(), "last_time")
    publication_counts = entries.groupBy(*MONTH_KEY).agg(
        F.count("*").alias("publications")
    )
    late_samples = store.quarantine.read().filter(
        F.col("reason") == REASON_BEFORE_CHECKPOINT
    )
    dropped_counts = late_samples.groupBy(*MONTH_KEY).agg(F.count("*").alias("dropped"))
    months = summarize_written_months(store, entries).join(
        publication_counts, MONTH_KEY
    )
    return months.join(dropped_counts, MONTH_KEY, "left").fillna({"dropped": 0})


def summarize_ledger_entries(publication: Publication) -> DataFrame:
    """Summarize each new ledger entry: the site's checkpoint before and after, the row count and the merged minutes."""
    store = publication.store
    is_current_run = (
        F.col("run_id") == publication.entries.agg(F.max("run_id")).scalar()
    )
    ledger = store.ledger.read().filter(F.col("level") == "L0")
    checkpoints = ledger.withColumn("is_own", is_current_run).groupBy("site")
    checkpoints = checkpoints.agg(
        F.max(F.when(~F.col("is_own"), F.col("last_time"))).alias("mark_before"),
        F.max("last_time").alias("mark_after"),
    )
    new_entries = with_month(ledger.filter(is_current_run), "last_time").select(
        *MONTH_KEY, "last_time"
    )

    merged_minutes = publication.rows.filter(F.col("origin") == BOTH).select(
        "site", "local_time", "origin"
    )
    month_stats = (
        store.l0.read_partitions(publication.entries)
        .join(merged_minutes, ["site", "local_time"], "left")
        .groupBy(*MONTH_KEY)
        .agg(
            F.count("*").alias("minutes"),
            F.count("origin").alias("merged_minutes"),
            F.avg(F.when(F.col("origin").isNotNull(), F.col("co2_avg"))).alias(
                "merged_co2"
            ),
        )
    )
    return new_entries.join(checkpoints, "site").join(month_stats, MONTH_KEY)


def read_all_levels(store: Store) -> DataFrame:
    """Return all stored L0 and L1 rows with their ``level`` and the site's checkpoint (``mark``) for that level."""
    l0 = store.l0.read().withColumns({"level": F.lit("L0"), "freq": F.lit(1)})
    all_levels = l0.unionByName(
        store.l1.read().withColumn("level", F.lit("L1")), allowMissingColumns=True
    )
    checkpoints = (
        store.ledger.read()
        .groupBy("site", "level")
        .agg(F.max("last_time").alias("mark"))
    )
    joined = all_levels.join(
        broadcast_if_small(materialize(checkpoints, "marks")), ["site", "level"], "left"
    )
    return joined.select(
        "site", "level", "freq", "local_time", *store.analyzer.l0_columns, "mark"
    )
