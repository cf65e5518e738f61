"""Reports on which samples are dropped before publication, and why."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.functions.clock import (
    DAY,
    MINUTE,
    floor_time,
    seconds_between,
    period_index,
)
from tracegrid.operators.grid import build_month_spans
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.operators.marks import get_resume_points
from tracegrid.operators.merge import MONTH_KEY, with_cutoff, with_month
from tracegrid.operators.minutes import compute_minute_statistics
from tracegrid.operators.reshape import aggregate_per_gas
from tracegrid.operators.samples import (
    first_in_read_order,
    fresh_reading,
    with_local_time,
    summarize_site_intake,
    filter_valid_time,
)
from tracegrid.variables import GASES, GASES_ONLY_ANALYZER, Gas


def compute_loss_funnel(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Count rows per site and gas by the first step that drops them. The categories sum to ``total``."""
    # Rows with a null timestamp form one group per site, both here and in the per-minute aggregation.
    per_time = samples.groupBy("utc_time", "site").agg(
        F.count("*").alias("rows"),
        first_in_read_order("species", *GASES_ONLY_ANALYZER.readings).alias("first"),
    )
    deduplicated = per_time.withColumn(
        "first", F.when(F.col("utc_time").isNotNull(), F.col("first"))
    ).select("*", "first.*")
    minutes = deduplicated.groupBy(
        "site", period_index("utc_time", MINUTE).alias("minute")
    ).agg(
        F.sum("rows").alias("rows"),
        F.count("utc_time").alias("kept"),
        *(
            F.count_if(F.col("species").isin(*gas.species)).alias(f"{gas.name}_turns")
            for gas in GASES
        ),
        *(F.count(fresh_reading(gas)).alias(f"{gas.name}_values") for gas in GASES),
    )

    def build_funnel_aggregates(gas: Gas) -> dict[str, Column]:
        species_count = F.col(f"{gas.name}_turns")
        value_count = F.col(f"{gas.name}_values")
        no_time_count = F.when(F.col("minute").isNull(), F.col("rows")).otherwise(0)
        used_count = F.when(value_count >= gas.min_samples, value_count).otherwise(0)
        counts = {
            "total": F.col("rows"),
            "no_time": no_time_count,
            "duplicates": F.col("rows") - no_time_count - F.col("kept"),
            "wrong_species": F.col("kept") - species_count,
            "missing_value": species_count - value_count,
            "gated": value_count - used_count,
            "used": used_count,
        }
        return {name: F.sum(count) for name, count in counts.items()}

    funnel = aggregate_per_gas(minutes, ["site"], build_funnel_aggregates)
    is_registered = F.col("utc_offset").isNotNull().cast("long")
    return funnel.join(broadcast_if_small(sites), "site", "left").select(
        "site",
        "gas",
        "total",
        (F.col("total") * (1 - is_registered)).alias("unknown_site"),
        *(
            (F.col(name) * is_registered).alias(name)
            for name in funnel.drop("site", "gas", "total").columns
        ),
    )


def sweep_thresholds(
    samples: DataFrame, min_counts: Sequence[int] = (1, 10, 15, 20, 25, 30, 35, 40)
) -> DataFrame:
    """Count the sampled minutes that meet each candidate threshold and average their means, per site and gas."""
    minutes = compute_minute_statistics(samples, sites=None)
    # Minutes with the same sample count pass or fail together, so only this histogram is exploded by threshold.
    histogram = minutes.groupBy("site", "gas", "n").agg(
        F.count("*").alias("minutes"), F.sum("mean").alias("means")
    )
    meets_threshold = F.col("n") >= F.col("min_count")
    passing_minutes = F.sum(F.when(meets_threshold, F.col("minutes")).otherwise(0))
    return (
        histogram.withColumn("min_count", F.explode(F.lit(sorted(set(min_counts)))))
        .groupBy("site", "gas", "min_count")
        .agg(
            F.sum("minutes").alias("sampled_minutes"),
            passing_minutes.alias("passing_minutes"),
            F.try_divide(
                F.sum(F.when(meets_threshold, F.col("means"))), passing_minutes
            ).alias("mean"),
        )
    )


def summarize_late_samples(
    samples: DataFrame, sites: DataFrame, stored: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Report arrival delays and the samples that publishing from the checkpoint would drop, per site and local month.

    ``stored`` is the stored L0 series with its ``month``. A month with many dropped samples should be reprocessed.
    """
    arrivals = (
        filter_valid_time(samples)
        .groupBy("utc_time", "site")
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    delay = seconds_between("utc_time", "arrived_at")
    minutes = (
        with_local_time(arrivals, sites)
        .groupBy("site", floor_time("local_time", MINUTE).alias("local_time"))
        .agg(
            F.count("*").alias("samples"),
            F.count_if(delay > DAY).alias("over_a_day"),
            F.max(delay).alias("delay"),
        )
    )
    months = with_cutoff(
        build_month_spans(
            get_resume_points(summarize_site_intake(samples, sites), ledger)
        ),
        stored,
    )
    return (
        with_month(minutes)
        .join(months, MONTH_KEY)
        .groupBy(*MONTH_KEY, "month_stored", "mark")
        .agg(
            F.sum("samples").alias("samples"),
            F.sum(
                F.when(
                    F.col("local_time") < F.col("cutoff"), F.col("samples")
                ).otherwise(0)
            ).alias("dropped"),
            F.sum("over_a_day").alias("over_a_day"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
