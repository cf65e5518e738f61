"""Clean full-resolution samples: deduplicate, mask stale and missing readings, and convert to local time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.functions.clock import (
    HOUR,
    MINUTE,
    add_hours,
    floor_time,
    month_of,
    period_index,
)
from tracegrid.functions.numbers import null_if_missing
from tracegrid.operators.blocks import BLOCK_COLUMN, with_row_number
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.session import get_shuffle_partitions, estimate_num_partitions
from tracegrid.variables import GASES_ONLY_ANALYZER, Analyzer, Gas

READ_ORDER = ("source_file", "line_no")

REASON_NO_TIME = "no readable time"
REASON_UNREGISTERED = "unregistered site"

# A minute with up to this many rows is never treated as skewed. Far more indicates a stuck clock or mass duplication.
MIN_SKEWED_MINUTE_ROWS = 10_000


def fresh_reading(gas: Gas) -> Column:
    """Return the gas reading if ``species`` marks it as freshly measured and it is not missing, otherwise null."""
    return F.when(F.col("species").isin(*gas.species), null_if_missing(gas.reading))


def mask_readings(
    samples: DataFrame, analyzer: Analyzer = GASES_ONLY_ANALYZER
) -> DataFrame:
    """Set stale and missing readings to null. A null or unknown species nulls every gas but keeps the row.

    Auxiliary columns that are absent from the input are added as nulls.
    """
    gas_exprs = {gas.reading: fresh_reading(gas) for gas in analyzer.gases}
    columns = samples.columns
    null_value = F.lit(None).cast("double")
    aux_exprs = {
        name: null_if_missing(name) if name in columns else null_value
        for name in analyzer.auxiliary_columns
    }
    return samples.withColumns(gas_exprs | aux_exprs)


def filter_valid_time(samples: DataFrame) -> DataFrame:
    """Keep the samples whose timestamp was parsed successfully."""
    return samples.filter(F.col("utc_time").isNotNull())


def distinct_lines(samples: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate rows by source file, line number and any ``extra_keys``. Triggers a count.

    Most lines are unique, so map-side deduplication would hold a whole input split in memory for little gain. After
    the shuffle, each task holds one row for each of a bounded number of lines, however often they were delivered.
    """
    return samples.repartition(
        estimate_num_partitions(samples), *READ_ORDER
    ).dropDuplicates([*READ_ORDER, *extra_keys])


def first_in_read_order(*columns: str) -> Column:
    """Return an aggregate expression for the first row by file and line, as a struct that includes ``columns``."""
    return F.min(F.struct(*READ_ORDER, *columns))


def deduplicate_by_time(samples: DataFrame, *derived_keys: str) -> DataFrame:
    """Keep the first sample by file and line for each site and timestamp, even if a later one has more values.

    Using an aggregate removes duplicates map-side, so a stuck clock or a repeatedly delivered file does not overload
    a task. Pass any time-derived columns that the samples are partitioned by as ``derived_keys``.
    """
    # Put the timestamp first in the key because the first sort column is the cheapest to compare.
    key = ["utc_time", "site", *derived_keys]
    value_columns = samples.drop(*key, *READ_ORDER).columns
    return (
        filter_valid_time(samples)
        .groupBy(*key)
        .agg(first_in_read_order(*value_columns).alias("first"))
        .select(*key, "first.*")
    )


def _select_masked_readings(
    samples: DataFrame, analyzer: Analyzer, *extra_columns: Column | str
) -> DataFrame:
    return mask_readings(samples, analyzer).select(
        "site", "utc_time", *READ_ORDER, *analyzer.readings, *extra_columns
    )


def clean_samples(
    samples: DataFrame, analyzer: Analyzer = GASES_ONLY_ANALYZER
) -> DataFrame:
    """Mask stale and missing readings and deduplicate by site and timestamp."""
    return deduplicate_by_time(_select_masked_readings(samples, analyzer)).drop(
        *READ_ORDER
    )


def _exceeds_skew_limit(counts: DataFrame, peak_column: str, total_column: str) -> bool:
    limit = F.greatest(
        F.sum(total_column) / get_shuffle_partitions(counts.sparkSession) / 4,
        F.lit(MIN_SKEWED_MINUTE_ROWS),
    )
    return bool(counts.agg(F.max(peak_column) > limit).first()[0])


def has_skewed_minute(samples: DataFrame) -> bool:
    """Return whether the row count of any single site and minute is large enough to cause skew.

    The limit is a quarter of an average shuffle partition, and at least ``MIN_SKEWED_MINUTE_ROWS``. Triggers a count
    over two columns.
    """
    return _exceeds_skew_limit(
        filter_valid_time(samples)
        .groupBy("site", period_index("utc_time", MINUTE))
        .count(),
        "count",
        "count",
    )


def is_intake_skewed(intake: DataFrame) -> bool:
    """Run the :func:`has_skewed_minute` check on a stored :func:`summarize_site_intake` result to avoid a rescan."""
    return _exceeds_skew_limit(intake, "busiest_minute", "samples")


def clean_samples_by_minute(
    samples: DataFrame,
    sites: DataFrame | None,
    analyzer: Analyzer = GASES_ONLY_ANALYZER,
    is_skewed: bool | None = None,
) -> DataFrame:
    """Clean samples like :func:`clean_samples` and add ``minute``, in local time if ``sites`` is given or else in UTC.

    One shuffle by site and minute serves both the deduplication and a downstream aggregation by minute. Skewed input
    is deduplicated first, at the cost of an extra shuffle. If ``is_skewed`` is ``None``, skew is checked eagerly.
    """
    if is_skewed is None:
        is_skewed = has_skewed_minute(samples)
    df, time_column = (
        (samples, "utc_time")
        if sites is None
        else (with_local_time(samples, sites), "local_time")
    )
    masked = _select_masked_readings(
        filter_valid_time(df), analyzer, floor_time(time_column, MINUTE).alias("minute")
    )
    return deduplicate_by_time(
        masked if is_skewed else masked.repartition("site", "minute"), "minute"
    ).drop(*READ_ORDER)


def with_local_time(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the site's inlet ``height`` and the ``local_time``. Samples from unregistered sites are dropped."""
    site_lookup = broadcast_if_small(sites.select("site", "height", "utc_offset"))
    localized = samples.join(site_lookup, "site").withColumn(
        "local_time", add_hours("utc_time", "utc_offset")
    )
    return localized.drop("utc_offset")


def with_rejection_reason(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, which is null for valid samples. An existing reason takes precedence."""
    site_lookup = broadcast_if_small(
        sites.select("site", F.lit(True).alias("registered"))
    )
    reason = F.when(F.col("registered").isNull(), REASON_UNREGISTERED).when(
        F.col("utc_time").isNull(), REASON_NO_TIME
    )
    if "reason" in samples.columns:
        reason = F.coalesce("reason", reason)
    return (
        samples.join(site_lookup, "site", "left")
        .withColumn("reason", reason)
        .drop("registered")
    )


def summarize_site_intake(
    samples: DataFrame, sites: DataFrame, by_minute: bool = False
) -> DataFrame:
    """Return each site's total ``samples``, its ``unregistered`` and ``no_time`` counts, and its time range.

    ``oldest`` and ``youngest`` are local times, and null for a site without usable samples. With ``by_minute``, the
    same scan also computes ``busiest_minute``, the site's highest per-minute sample count. Only two columns are read.
    """
    totals = samples.groupBy(
        "site", *([period_index("utc_time", MINUTE)] if by_minute else [])
    ).agg(
        F.count("*").alias("samples"),
        F.count("utc_time").alias("timed"),
        F.min("utc_time").alias("oldest"),
        F.max("utc_time").alias("youngest"),
    )
    if by_minute:
        agg_fns = {"samples": F.sum, "timed": F.sum, "oldest": F.min, "youngest": F.max}
        totals = totals.groupBy("site").agg(
            *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()),
            F.max("timed").alias("busiest_minute"),
        )
    is_registered = F.col("utc_offset").isNotNull()
    return totals.join(broadcast_if_small(sites), "site", "left").select(
        "site",
        "samples",
        F.when(is_registered, 0).otherwise(F.col("samples")).alias("unregistered"),
        F.when(is_registered, F.col("samples") - F.col("timed"))
        .otherwise(0)
        .alias("no_time"),
        add_hours("oldest", "utc_offset").alias("oldest"),
        add_hours("youngest", "utc_offset").alias("youngest"),
        *(["busiest_minute"] if by_minute else []),
    )


def with_monthly_sample_number(samples: DataFrame) -> DataFrame:
    """Add the local ``month`` and ``sample_no``, a 1-based row number per site and month in time order.

    The result is range-partitioned by site and time.
    """
    blocked = samples.withColumns(
        {
            "month": month_of("local_time"),
            BLOCK_COLUMN: period_index("local_time", HOUR),
        }
    )
    return with_row_number(
        blocked, ["site", "month"], ["local_time"], "sample_no", in_ranges=True
    ).drop(BLOCK_COLUMN)


def rank_files_by_arrival(samples: DataFrame) -> DataFrame:
    """Number each site's source files (``file_no``) by first arrival and then name, and add their count (``files``)."""
    files = samples.groupBy("site", "source_file").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    blocked = files.withColumn(BLOCK_COLUMN, period_index("arrived_at", HOUR))
    numbered = with_row_number(
        blocked, ["site"], ["arrived_at", "source_file"], "file_no"
    ).drop(BLOCK_COLUMN)
    return numbered.join(
        files.groupBy("site").agg(F.count("arrived_at").alias("files")), "site"
    )
