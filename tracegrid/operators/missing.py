"""Count missing minutes per day.

A complete day has 1,440 values. Minutes below the minimum sample count, minutes without a row and the remainder of a
partial day all count as missing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegrid.functions.clock import MINUTES_PER_DAY, day_of
from tracegrid.operators.grid import pad_gaps
from tracegrid.operators.merge import MONTH_KEY, with_month
from tracegrid.variables import GASES, DEFAULT_ANALYZER, Analyzer


def get_unreported_variables(
    analyzer: Analyzer = DEFAULT_ANALYZER, omit_valve: bool = False
) -> list[str]:
    """Return the variables excluded from reports because they add no coverage information."""
    valve_variables = ["MPVPosition"] if omit_valve else []
    return [*(gas.variables[1] for gas in analyzer.gases), "Height", *valve_variables]


def count_present_per_day(series: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-null values per ``site``, ``month`` and ``day``. Days without rows are omitted."""
    grouped = series.groupBy("site", day_of("local_time").alias("day"))
    return with_month(
        grouped.agg(*(F.count(name).alias(name) for name in columns)), "day"
    )


def to_missing_counts(
    present_counts: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Convert daily non-null counts to missing-minute counts for every day from each group's first to its last."""
    daily_counts = pad_gaps(present_counts, keys, "day")
    return daily_counts.withColumns(
        {name: MINUTES_PER_DAY - F.zeroifnull(name) for name in columns}
    )


def count_missing_per_day(series: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's missing minutes per site, month and day, from each month's first row to its last."""
    return to_missing_counts(count_present_per_day(series, columns), MONTH_KEY, columns)


def select_gas_report(missing_counts: DataFrame) -> DataFrame:
    """Select the gas columns of a daily report, renamed to ``<gas>_missing``."""
    return missing_counts.select(
        "site", "day", *(F.col(gas.avg).alias(f"{gas.name}_missing") for gas in GASES)
    )
