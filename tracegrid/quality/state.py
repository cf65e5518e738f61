"""Validation of configuration and stored state, to run before publishing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegrid.functions.clock import MINUTE, floor_time, period_index
from tracegrid.functions.numbers import null_if_missing
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.operators.marks import get_checkpoints
from tracegrid.operators.merge import with_month
from tracegrid.storage import materialize
from tracegrid.variables import GASES_ONLY_ANALYZER, DEFAULT_ANALYZER

_DESCRIPTION_FIELDS = ("name", "state", "north", "west", "masl", "ut")


def find_configuration_problems(
    samples: DataFrame, sites: DataFrame, descriptions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per configuration problem for each site with samples.

    An unregistered site is reported only as ``unregistered``.
    """
    readings = [
        variable for variable in DEFAULT_ANALYZER.log_variables if variable != "species"
    ]
    unreported_variables = F.array_compact(
        F.array(
            *(
                F.when(F.count(null_if_missing(name.lower())) == 0, name)
                for name in readings
            )
        )
    )
    active_sites = samples.groupBy("site").agg(
        F.count("*").alias("sample_rows"), unreported_variables.alias("silent")
    )
    enabled_by_site = (
        catalog.filter(F.col("stage") == "raw")
        .groupBy("site")
        .agg(F.collect_set("variable").alias("enabled"))
    )
    for lookup in (
        sites,
        descriptions.withColumn("described", F.lit(True)),
        enabled_by_site,
    ):
        active_sites = active_sites.join(broadcast_if_small(lookup), "site", "left")

    enabled_variables = F.coalesce("enabled", F.array())
    hours_behind_utc = F.when(
        F.col("ut").rlike(r"\A\d+(\.\d+)?\z"), F.col("ut").cast("double")
    )
    checks = {
        "no_height": F.col("height").isNull(),
        "no_description": F.col("described").isNull(),
        "incomplete_description": F.col("described")
        & F.concat(*_DESCRIPTION_FIELDS).isNull(),
        "offset_mismatch": F.col("ut").isNotNull()
        & ~hours_behind_utc.eqNullSafe(-F.col("utc_offset")),
        "required_not_enabled": F.size(
            F.array_except(F.lit(GASES_ONLY_ANALYZER.log_variables), enabled_variables)
        )
        > 0,
        "enabled_not_reported": F.arrays_overlap("silent", enabled_variables),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(failed, problem) for problem, failed in checks.items()))
    )
    problems = F.when(F.col("utc_offset").isNull(), F.lit(["unregistered"])).otherwise(
        failed_checks
    )
    return active_sites.select(
        "site", F.explode(problems).alias("problem"), "sample_rows"
    )


def reconcile_ledger(ledger: DataFrame, series: DataFrame) -> DataFrame:
    """Compare each site's L0 checkpoint with its latest stored minute.

    A checkpoint that is ``behind`` indicates an interrupted run; one that is ``ahead`` indicates data loss.
    """
    checkpoints = materialize(get_checkpoints(ledger, "L0"), "marks")
    checkpoint = F.col("mark")
    latest_time = F.col("newest")
    stored_stats = (
        series.join(broadcast_if_small(checkpoints), "site", "left")
        .groupBy("site")
        .agg(
            F.max("local_time").alias("newest"),
            F.count_if(checkpoint.isNull() | (F.col("local_time") > checkpoint)).alias(
                "rows_after_mark"
            ),
        )
    )
    status = (
        F.when(latest_time.isNull(), "no_data")
        .when(checkpoint.isNull(), "no_mark")
        .when(checkpoint < latest_time, "behind")
        .when(checkpoint > latest_time, "ahead")
        .otherwise("in_step")
    )
    compared = checkpoints.join(stored_stats, "site", "full").fillna(
        {"rows_after_mark": 0}
    )
    return compared.select(
        "site", "mark", "newest", status.alias("status"), "rows_after_mark"
    )


def compute_l1_revisions(
    stored: DataFrame, series: DataFrame, column: str = "co2_avg"
) -> DataFrame:
    """Compare the stored L1 means with means recomputed from the current L0 series, per site, frequency and month."""
    bucket_key = ["site", "freq", "local_time"]
    versions = stored.groupBy(*bucket_key, column).count()
    stored_means = versions.groupBy(*bucket_key).agg(
        F.avg(column).alias("old"), (F.sum("count") > 1).alias("is_repeated")
    )

    # Exploding each bucket into its minutes keeps this an equi-join, even for unaligned buckets.
    first_minute = period_index("local_time", MINUTE) + (
        floor_time("local_time", MINUTE) < F.col("local_time")
    ).cast("int")
    bucket_minutes = stored_means.withColumn(
        "minute", F.explode(F.sequence(first_minute, first_minute + F.col("freq") - 1))
    )
    minutes = series.select(
        "site", period_index("local_time", MINUTE).alias("minute"), column
    )
    changes = (
        bucket_minutes.join(minutes, ["minute", "site"], "left")
        .groupBy(*bucket_key, "is_repeated")
        .agg((F.avg(column) - F.max("old")).alias("change"))
    )
    return (
        with_month(changes)
        .groupBy("site", "freq", "month")
        .agg(
            F.count("*").alias("buckets"),
            F.count_if("is_repeated").alias("repeated"),
            F.count("change").alias("compared"),
            F.avg("change").alias("mean_change"),
            F.max(F.abs("change")).alias("max_abs_change"),
        )
    )
