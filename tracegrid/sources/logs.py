"""Parse whitespace-delimited analyzer logs, resolving fields by name from each file's header."""

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.functions.clock import parse_time
from tracegrid.functions.numbers import MISSING_CODES, null_if_missing, parse_decimal
from tracegrid.operators.catalog import mask_disabled_readings
from tracegrid.operators.samples import REASON_NO_TIME
from tracegrid.sources.text import LineFormat
from tracegrid.storage import materialize
from tracegrid.variables import DEFAULT_ANALYZER, Analyzer

TOO_MANY_FIELDS_REASON = "more fields than the header"

# Tokens that represent a missing value.
NULL_TOKENS = ("NAN", "NaN", "nan", "NA", "N/A", "null", "NULL")

_SEPARATORS = " \t\r"


def split_fields(line: Column) -> Column:
    """Split a log line into an array of fields."""
    return F.regexp_extract_all(line, F.lit(f"[^{_SEPARATORS}]+"), 0)


def extract_header(content_col: str) -> Column:
    """Extract a log's header fields without splitting the remaining lines. The array is empty for a blank log."""
    return split_fields(F.regexp_extract(content_col, f"[^{_SEPARATORS}\n][^\n]*", 0))


def build_log_format(skip_lines: Sequence[int] = ()) -> LineFormat:
    """Build a log format that skips blank lines and the line numbers in ``skip_lines``."""

    def should_read_line(line: Column, line_no: Column) -> Column:
        has_fields = line.rlike(f"[^{_SEPARATORS}]")
        return has_fields & ~line_no.isin(*skip_lines) if skip_lines else has_fields

    return LineFormat(should_read_line, split_fields)


def get_field_by_name(name: str) -> Column:
    """Return the element of ``fields`` at the first occurrence of ``name`` in ``header``; null if either lacks it."""
    return F.get("fields", (F.array_position("header", name) - 1).cast("int"))


def with_numeric_columns(
    lines_df: DataFrame,
    variables: Sequence[str],
    analyzer: Analyzer,
    missing_codes: Sequence[float] = MISSING_CODES,
) -> DataFrame:
    """Add a double column per variable, null unless the field is a finite decimal not in ``missing_codes``.

    Each step is a separate projection so that no field is looked up or parsed twice.
    """
    field_exprs = {
        analyzer.column(variable): get_field_by_name(variable) for variable in variables
    }
    return (
        lines_df.withColumns(field_exprs)
        .withColumns({name: parse_decimal(name) for name in field_exprs})
        .withColumns(
            {name: null_if_missing(name, missing_codes) for name in field_exprs}
        )
    )


def with_rejection_reason(
    lines_df: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Add ``fields``, ``utc_time`` and a rejection ``reason``, which is null for valid lines."""
    raw_date = get_field_by_name("DATE")
    date = F.coalesce(
        *(F.try_to_date(raw_date, pattern).cast("string") for pattern in date_formats),
        raw_date,
    )
    # Unlike concat_ws, concat propagates nulls, so a date without a time is not parsed as midnight.
    timestamp_str = F.concat(date, F.lit(" "), get_field_by_name("TIME"))
    reason = F.when(F.size("fields") > F.size("header"), TOO_MANY_FIELDS_REASON).when(
        F.col("utc_time").isNull(), REASON_NO_TIME
    )
    return (
        lines_df.withColumn("fields", split_fields(F.col("line")))
        .withColumn("utc_time", timestamp_str)
        .withColumn("utc_time", parse_time("utc_time", fractions=True))
        .withColumn("reason", reason)
    )


def parse_samples(
    lines_df: DataFrame, analyzer: Analyzer = DEFAULT_ANALYZER
) -> DataFrame:
    """Parse each data line into a typed sample. Rejected lines are retained with their ``reason``."""
    validated_df = with_rejection_reason(lines_df, analyzer.date_formats)
    samples_df = with_numeric_columns(
        validated_df, analyzer.log_variables, analyzer
    ).withColumnRenamed("path", "source_file")
    return samples_df.select(
        "site",
        "source_file",
        "line_no",
        "utc_time",
        "species",
        *analyzer.readings,
        "reason",
    )


def to_wide_readings(
    lines_df: DataFrame, variables: Sequence[str], catalog_df: DataFrame | None = None
) -> DataFrame:
    """Combine the valid lines of logs with differing headers into a wide table with a double column per variable.

    If ``catalog_df`` is given, a variable is null for sites that have not enabled it. Column names are the lowercased
    variable names, suffixed with ``_2``, ``_3`` and so on to resolve collisions.
    """
    analyzer = Analyzer(
        gases=(),
        auxiliaries=(),
        extras=tuple(name for name in variables if name != "species"),
    )
    readings_df = (
        materialize(parse_samples(lines_df, analyzer), "readings")
        .filter(F.col("reason").isNull())
        .drop("reason")
    )
    if catalog_df is not None:
        readings_df = mask_disabled_readings(readings_df, catalog_df, analyzer)
    column_names = readings_df.drop(*analyzer.readings).columns
    for base_name in map(str.lower, analyzer.extras):
        suffixed_names = (f"{base_name}_{suffix}" for suffix in count(2))
        column_names.append(
            next(
                name
                for name in chain([base_name], suffixed_names)
                if name not in column_names
            )
        )
    return readings_df.toDF(*column_names)


def unpivot_fields(lines_df: DataFrame) -> DataFrame:
    """Unpivot to one row per line and header name with the raw field text, preserving undeclared variables.

    Lines with more fields than the header are dropped. ``token`` is null for absent trailing fields, null tokens and
    missing-value codes.
    """
    header_if_valid = F.when(F.size("fields") <= F.size("header"), F.col("header"))
    exploded_df = (
        lines_df.withColumn("fields", split_fields(F.col("line")))
        .select(
            "path",
            "line_no",
            "fields",
            F.posexplode(header_if_valid).alias("position", "variable"),
        )
        .withColumn("token", F.get("fields", F.col("position")))
    )
    token = F.col("token")
    is_missing = token.isin(*NULL_TOKENS) | (
        token.startswith("-") & parse_decimal(token).isin(*MISSING_CODES)
    )
    return exploded_df.select(
        "path",
        "line_no",
        (F.col("position") + 1).alias("field_no"),
        "variable",
        F.when(is_missing, None).otherwise(token).alias("token"),
    )
