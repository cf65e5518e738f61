"""Data quality checks for the published files that downstream users receive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.functions.clock import month_of
from tracegrid.operators.lookup import broadcast_if_fits
from tracegrid.operators.merge import MONTH_KEY, round_values, with_month
from tracegrid.sources.published import (
    FIRST_DATA_LINE,
    HEADER_LINE,
    SERIES_FORMAT,
    parse_minutes,
    series_file_pattern,
    with_line_time,
)
from tracegrid.storage import materialize
from tracegrid.variables import DEFAULT_ANALYZER, Analyzer


def _pack_values_by_key(
    df: DataFrame, columns: Sequence[str], array_name: str, *extra_columns: str
) -> DataFrame:
    return df.dropna(subset="local_time").select(
        "local_time", "site", F.array(*columns).alias(array_name), *extra_columns
    )


def compare_exports(
    series: DataFrame, lines: DataFrame, analyzer: Analyzer = DEFAULT_ANALYZER
) -> DataFrame:
    """Reconcile the lines of exported files with the stored series, per site and month.

    Each published line is counted as ``matching``, ``changed`` or ``not_stored``; ``not_exported`` counts stored
    minutes with no published line. All variables present in a line's file are compared at the published precision.
    """
    columns = analyzer.l0_columns
    stored = F.col("stored")
    published = F.col("published")
    present_indices = (
        F.when(F.array_contains("header", name), index)
        for index, name in enumerate(analyzer.l0_variables)
    )
    exported = materialize(
        parse_minutes(
            lines, analyzer, F.array_compact(F.array(*present_indices)).alias("slots")
        ),
        "lines",
    )

    def differs_at(index: Column) -> Column:
        return ~F.get(stored, index).eqNullSafe(F.get(published, index))

    status = (
        F.when(published.isNull(), "not_exported")
        .when(stored.isNull(), "not_stored")
        .when(F.exists("slots", differs_at), "changed")
        .otherwise("matching")
    )
    minutes = (
        _pack_values_by_key(round_values(series, columns), columns, "stored")
        .join(
            _pack_values_by_key(exported, columns, "published", "slots"),
            ["local_time", "site"],
            "full",
        )
        .withColumn("verdict", status)
    )
    statuses = ("matching", "changed", "not_exported", "not_stored")
    counts = (F.count_if(F.col("verdict") == name).alias(name) for name in statuses)
    return with_month(minutes).groupBy(*MONTH_KEY).agg(*counts)


def audit_series_files(lines: DataFrame) -> DataFrame:
    """Count the missing and malformed lines in each archived L0 file, given its numbered lines.

    ``lost_lines`` counts missing line numbers. Among the ``data_lines``, ``unreadable`` counts those with no valid
    timestamp, ``short`` those with too few fields, and ``repeats`` those with a duplicate timestamp. ``strays`` counts
    the timestamps outside the month in the file name.
    """
    file_key = ["site", "file_name"]
    series_lines = lines.filter(F.col("file_name").rlike(series_file_pattern("L0")))
    header_lines = series_lines.filter(F.col("line_no") == HEADER_LINE)
    headers = materialize(
        header_lines.select(
            *file_key, SERIES_FORMAT.split(F.col("line")).alias("header")
        ),
        "headers",
    )
    is_data = F.col("line_no") >= FIRST_DATA_LINE
    counts_by_time = (
        with_line_time(series_lines.join(broadcast_if_fits(headers), file_key, "left"))
        .groupBy(*file_key, F.when(is_data, F.col("local_time")).alias("time"))
        .agg(
            F.count("*").alias("lines"),
            F.max("line_no").alias("last_line"),
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & (F.size("fields") < F.array_size("header"))).alias(
                "short"
            ),
        )
    )
    readable_count = F.sum(
        F.when(F.col("time").isNotNull(), F.col("data_lines")).otherwise(0)
    )
    return counts_by_time.groupBy(*file_key).agg(
        (F.max("last_line") + 1 - F.sum("lines")).alias("lost_lines"),
        F.sum("data_lines").alias("data_lines"),
        (F.sum("data_lines") - readable_count).alias("unreadable"),
        F.sum("short").alias("short"),
        (readable_count - F.count("time")).alias("repeats"),
        F.count_if(~F.col("file_name").startswith(month_of("time"))).alias("strays"),
    )
