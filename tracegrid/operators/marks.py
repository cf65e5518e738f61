"""Checkpoints (high-water marks) that track how far each site has been published and which months are due.

The ledger permanently keeps one entry per written month. A checkpoint is the maximum time across those entries, so
neither a backfill nor a duplicate entry can move it backwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegrid.functions.clock import month_of, month_sequence
from tracegrid.variables import Level


def get_checkpoints(ledger: DataFrame, level: Level) -> DataFrame:
    """Return the checkpoint (``mark``) of each site with entries at ``level``, or null if none of them has a time."""
    return (
        ledger.filter(F.col("level") == level)
        .groupBy("site")
        .agg(F.max("last_time").alias("mark"))
    )


def get_resume_points(intake: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the time range and resume point (``mark``) of each site with usable samples.

    The resume point is the site's L0 checkpoint, falling back to its oldest sample time.
    """
    time_ranges = intake.filter(F.col("oldest").isNotNull()).join(
        get_checkpoints(ledger, "L0"), "site", "left"
    )
    return time_ranges.select(
        "site",
        "oldest",
        "youngest",
        F.col("mark").isNotNull().alias("has_mark"),
        F.coalesce("mark", "oldest").alias("mark"),
    )


def get_due_months(ledger: DataFrame, l0_months: DataFrame) -> DataFrame:
    """Return the ``site`` and ``month`` pairs whose L1 means are due, including months without data.

    The range starts at the month of the L1 checkpoint, or the site's oldest L0 month if there is none, and runs
    through the month of the L0 checkpoint.
    """
    oldest_months = l0_months.groupBy("site").agg(
        F.min("month").cast("timestamp_ntz").alias("oldest")
    )
    bounds = (
        get_checkpoints(ledger, "L0")
        .join(
            get_checkpoints(ledger, "L1").withColumnRenamed("mark", "l1_mark"),
            "site",
            "left",
        )
        .join(oldest_months, "site", "left")
    )
    due = bounds.select(
        "site",
        F.explode(month_sequence(F.coalesce("l1_mark", "oldest"), "mark")).alias(
            "first_day"
        ),
    )
    return due.select("site", month_of("first_day").alias("month"))


def get_sites_without_l1_checkpoint(ledger: DataFrame) -> DataFrame:
    """Return the sites with an L0 checkpoint but no L1 checkpoint, which must start from their oldest L0 month."""
    return (
        get_checkpoints(ledger, "L0")
        .dropna()
        .join(get_checkpoints(ledger, "L1").dropna(), "site", "left_anti")
    )


def with_staleness(l0_months: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a ``stale`` flag per site and month: true if L1 was never written or L0 was written more recently."""
    last_run = {
        level: F.max(F.when(F.col("level") == level, F.col("run_id")))
        for level in ("L0", "L1")
    }
    entries = ledger.dropna(subset="last_time").groupBy(
        "site", month_of("last_time").alias("month")
    )
    staleness = entries.agg(
        (
            last_run["L1"].isNull()
            | F.coalesce(last_run["L0"] > last_run["L1"], F.lit(False))
        ).alias("stale")
    )
    return l0_months.join(staleness, ["site", "month"], "left").fillna({"stale": True})
