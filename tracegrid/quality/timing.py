"""Checks of each analyzer's sampling cadence and timestamp order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegrid.functions.clock import HOUR, day_of, seconds_between, period_index
from tracegrid.functions.numbers import integer_divide
from tracegrid.operators.blocks import BLOCK_COLUMN, with_preceding_aggregates
from tracegrid.operators.samples import READ_ORDER, distinct_lines, filter_valid_time

LINES_PER_BLOCK = 50_000


def compute_cadence(samples: DataFrame, pause_seconds: int = 60) -> DataFrame:
    """Compute the median and maximum interval between distinct timestamps and the pause count, per site and UTC day.

    The median is exact. Spark keeps one counter per distinct interval, and since the intervals must fit within a day,
    there are at most about 400,000 distinct values.
    """
    timestamps = (
        filter_valid_time(samples)
        .select("site", "utc_time")
        .distinct()
        .withColumn(BLOCK_COLUMN, period_index("utc_time", HOUR))
    )
    lagged = with_preceding_aggregates(
        timestamps, ["site"], ["utc_time"], previous=(F.max, "utc_time")
    )
    return (
        lagged.withColumn("step", seconds_between("previous", "utc_time"))
        .groupBy("site", day_of("utc_time").alias("day"))
        .agg(
            F.count("*").alias("samples"),
            F.median("step").alias("median_step"),
            F.max("step").alias("max_step"),
            F.count_if(F.col("step") > pause_seconds).alias("pauses"),
        )
    )


def find_backward_steps(samples: DataFrame) -> DataFrame:
    """Return out-of-order lines, whose timestamp is earlier than the previous valid timestamp in the same file."""
    lines = distinct_lines(
        filter_valid_time(samples).select("site", *READ_ORDER, "utc_time"),
        "site",
        "utc_time",
    )
    lines = with_preceding_aggregates(
        lines.withColumn(BLOCK_COLUMN, integer_divide("line_no", LINES_PER_BLOCK)),
        ["site", "source_file"],
        ["line_no"],
        previous=(F.max, F.struct("line_no", "utc_time")),
    )
    return lines.filter(F.col("utc_time") < F.col("previous.utc_time")).select(
        "site",
        *READ_ORDER,
        "utc_time",
        F.col("previous.utc_time").alias("previous_time"),
        seconds_between("utc_time", "previous.utc_time").alias("seconds_back"),
    )
