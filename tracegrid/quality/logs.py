"""Audits of whole log files, given as rows with ``path``, ``site``, ``arrived_at`` and ``content``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.functions.clock import HOUR, period_index
from tracegrid.operators.blocks import BLOCK_COLUMN, with_preceding_aggregates
from tracegrid.operators.catalog import TIME_FIELDS
from tracegrid.operators.samples import REASON_NO_TIME
from tracegrid.sources.logs import (
    TOO_MANY_FIELDS_REASON,
    extract_header,
    build_log_format,
    with_rejection_reason,
)
from tracegrid.sources.text import explode_lines
from tracegrid.storage import materialize
from tracegrid.variables import GASES_ONLY_ANALYZER


def audit_files(logs: DataFrame) -> DataFrame:
    """Count each file's data lines by mutually exclusive category and report the time range of its valid lines."""
    lines = explode_lines(logs, build_log_format())
    is_data = (F.col("line_no") > F.col("header_no")) & (F.size("fields") > 0)
    length_category = F.when(F.size("fields") < F.size("header"), "short").otherwise(
        "full"
    )
    category = F.when(is_data, F.coalesce("reason", length_category))
    valid_time = F.when(is_data & F.col("reason").isNull(), F.col("utc_time"))

    header = F.when(F.col("line_no") == F.col("header_no"), F.col("header"))
    missing_fields = F.array_except(
        F.lit([*TIME_FIELDS, *GASES_ONLY_ANALYZER.log_variables]), header
    )
    return (
        with_rejection_reason(lines)
        .groupBy("path", "site")
        .agg(
            F.zeroifnull(F.max(F.array_size(header))).alias("header_fields"),
            (F.count_if(F.array_size(missing_fields) == 0) > 0).alias("has_required"),
            F.count_if(category == TOO_MANY_FIELDS_REASON).alias("long_lines"),
            F.count_if(category == REASON_NO_TIME).alias("bad_time_lines"),
            F.count_if(category == "short").alias("short_lines"),
            F.count_if(category == "full").alias("full_lines"),
            F.min(valid_time).alias("first_time"),
            F.max(valid_time).alias("last_time"),
        )
    )


def find_header_changes(logs: DataFrame) -> DataFrame:
    """Detect schema drift: files whose header names or order differ from the site's previously received file."""

    def format_difference(header: str, other_header: str) -> Column:
        return F.array_join(F.sort_array(F.array_except(header, other_header)), " ")

    headers = materialize(
        logs.select(
            "site", "path", "arrived_at", extract_header("content").alias("header")
        ),
        "headers",
    )
    headers = headers.filter(F.size("header") > 0).withColumn(
        BLOCK_COLUMN, period_index("arrived_at", HOUR)
    )
    return (
        with_preceding_aggregates(
            headers,
            ["site"],
            ["arrived_at", "path"],
            previous=(F.max, F.struct("arrived_at", "path", "header")),
        )
        .filter(F.col("header") != F.col("previous.header"))
        .select(
            "path",
            "site",
            F.col("previous.path").alias("previous_path"),
            format_difference("header", "previous.header").alias("added"),
            format_difference("previous.header", "header").alias("removed"),
        )
    )
