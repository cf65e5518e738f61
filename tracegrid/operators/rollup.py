"""Downsample the 1-minute series to means over coarser time buckets (L1)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tracegrid.functions.clock import (
    MINUTE,
    MINUTES_PER_DAY,
    period_index,
    period_start,
)
from tracegrid.functions.numbers import (
    ColumnOrName,
    as_column,
    to_fixed_point,
    integer_divide,
    rounded_mean,
)
from tracegrid.operators.grid import pad_gaps
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.operators.merge import MONTH_KEY
from tracegrid.operators.precision import compute_monthly_scales
from tracegrid.session import get_shuffle_partitions
from tracegrid.variables import GASES, L1_FREQUENCIES, DEFAULT_ANALYZER, Analyzer


def with_min_counts(
    buckets: DataFrame,
    thresholds: DataFrame,
    variables: Sequence[str],
    freq: int | None = None,
    analyzer: Analyzer = DEFAULT_ANALYZER,
) -> DataFrame:
    """Add ``<column>_minimum`` for each variable: the number of minutes required for a valid mean.

    Thresholds are looked up for ``freq`` if given, otherwise for each row's ``freq`` column.
    """
    min_counts = thresholds.groupBy("freq").agg(
        *(
            F.max(F.when(F.col("variable") == name, F.col("min_count"))).alias(
                f"{analyzer.column(name)}_minimum"
            )
            for name in variables
        )
    )
    if freq is None:
        return buckets.join(broadcast_if_small(min_counts), "freq", "left")
    min_counts_struct = (
        min_counts.filter(F.col("freq") == freq).select(F.struct("*")).scalar()
    )
    return buckets.withColumn("minimums", min_counts_struct).select(
        *buckets.columns, "minimums.*"
    )


def null_below_min_count(
    value: ColumnOrName, count: ColumnOrName, min_count: ColumnOrName
) -> Column:
    """Return ``value`` if ``count`` is at least ``min_count``, otherwise null. A null minimum disables the check."""
    return F.when(as_column(count) >= F.zeroifnull(min_count), as_column(value))


def _repartition_by_month(series: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition by site and month. A month has at most 44,640 minutes, so large sites do not cause skew.

    This shuffle runs before the rows are exploded and is reused for aggregation, precision inference, gap filling and
    writing by month. Spark only reuses an exchange between branches with identical filters, so the not-null filter
    implied by a join on site and month is applied explicitly.
    """
    minutes = series.select(*MONTH_KEY, "local_time", *columns)
    filtered = minutes.filter(F.col("site").isNotNull() & F.col("month").isNotNull())
    return filtered.repartition(get_shuffle_partitions(series.sparkSession), *MONTH_KEY)


def _group_by_bucket(minutes: DataFrame, frequencies: Sequence[int]) -> GroupedData:
    """Explode each minute into one row per frequency and group by frequency, site, month and time bucket."""
    if any(freq <= 0 or MINUTES_PER_DAY % freq for freq in frequencies):
        raise ValueError(
            f"Bucket lengths must divide a day, unlike some of {list(frequencies)}."
        )
    return (
        minutes.withColumn("minute", period_index("local_time", MINUTE))
        .withColumn("freq", F.explode(F.lit(sorted(set(frequencies)))))
        .groupBy(
            "freq", *MONTH_KEY, integer_divide("minute", F.col("freq")).alias("bucket")
        )
    )


def _bucket_start() -> Column:
    return period_start(F.col("bucket") * F.col("freq"), MINUTE).alias("local_time")


def compute_bucket_means(
    series: DataFrame,
    thresholds: DataFrame,
    frequencies: Sequence[int] = L1_FREQUENCIES,
    analyzer: Analyzer = DEFAULT_ANALYZER,
    rounding: bool = True,
) -> DataFrame:
    """Compute L1, the unweighted mean of each column per bucket, from an L0 series with a ``month`` column.

    Means below the minimum count in ``thresholds`` are null. Each month's buckets run from its first row to its last,
    including empty ones. With ``rounding``, the exact decimal mean is rounded to the column's precision in that site
    and month, so a month's result never depends on which other months are in the batch.
    """
    columns = analyzer.l1_columns
    minutes = _repartition_by_month(series, columns)
    value_columns = (
        to_fixed_point(name).alias(name) if rounding else name for name in columns
    )
    totals = _group_by_bucket(
        minutes.select(*MONTH_KEY, "local_time", *value_columns), frequencies
    ).agg(
        *(F.sum(name).alias(name) for name in columns),
        *(F.count(name).alias(f"{name}_count") for name in columns),
    )
    totals = with_min_counts(
        totals, thresholds, analyzer.l1_variables, analyzer=analyzer
    )
    if rounding:
        totals = totals.join(
            compute_monthly_scales(minutes, columns).hint("shuffle_hash"),
            MONTH_KEY,
            "left",
        )

    def build_mean(name: str) -> Column:
        count_column = f"{name}_count"
        value = (
            rounded_mean(name, count_column, f"{name}_scale")
            if rounding
            else F.try_divide(name, count_column)
        )
        return null_below_min_count(value, count_column, f"{name}_minimum").alias(name)

    means = totals.select("freq", *MONTH_KEY, "bucket", *map(build_mean, columns))
    return pad_gaps(means, ["freq", *MONTH_KEY], "bucket").select(
        "site", "freq", _bucket_start(), *columns, "month"
    )


def compute_gas_bucket_means(
    series: DataFrame,
    thresholds: DataFrame,
    frequencies: Sequence[int] = L1_FREQUENCIES,
) -> DataFrame:
    """Compute unrounded gas means and their minute counts for buckets with at least one gas value.

    Means below the minimum count in ``thresholds`` are null.
    """
    columns = [gas.avg for gas in GASES]
    valid_minutes = _repartition_by_month(
        series.dropna(how="all", subset=columns), columns
    )
    buckets = _group_by_bucket(valid_minutes, frequencies).agg(
        *(F.count(gas.avg).alias(f"{gas.name}_minutes") for gas in GASES),
        *(F.avg(name).alias(name) for name in columns),
    )
    return with_min_counts(
        buckets, thresholds, [gas.variables[0] for gas in GASES]
    ).select(
        "site",
        "freq",
        _bucket_start(),
        *(f"{gas.name}_minutes" for gas in GASES),
        *(
            null_below_min_count(
                gas.avg, f"{gas.name}_minutes", f"{gas.avg}_minimum"
            ).alias(gas.avg)
            for gas in GASES
        ),
        "month",
    )
