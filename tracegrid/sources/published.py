"""Read published monthly files: a six-line banner, a header row, a units row, then comma-separated minute records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegrid.functions.clock import day_of, parse_time
from tracegrid.functions.numbers import ColumnOrName, null_if_missing, parse_decimal
from tracegrid.sources.logs import get_field_by_name, with_numeric_columns
from tracegrid.sources.text import FileSelection, LineFormat, FileTree
from tracegrid.variables import DEFAULT_ANALYZER, Analyzer, Level

# Zero-based line numbers of the header row and the first data row.
HEADER_LINE = 6
FIRST_DATA_LINE = 8

TIME = "Time"

# Directory name for the 60-minute means; other resolutions use names like "5min".
HOURLY_FOLDER = "Hora"
_L1_FOLDER_PATTERN = rf"\A[^/]+/L1/(?:(\d{{1,4}})min|{HOURLY_FOLDER})/"

# The only missing-value code used in published files.
MISSING_CODES = (-9999.0,)


def _strip_carriage_return(line: ColumnOrName) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


SERIES_FORMAT = LineFormat(
    counts=lambda _, line_no: (line_no == HEADER_LINE) | (line_no >= FIRST_DATA_LINE),
    split=lambda line: F.split(_strip_carriage_return(line), ","),
)


def _series_name_prefix_pattern(level: Level) -> str:
    """Return a regex prefix that matches file names containing the level, excluding ``STAT`` reports."""
    return rf"(?s)\A(?=.*{level})(?!.*STAT)"


def series_file_pattern(level: Level) -> str:
    """Return the regex that matches the names of a level's series files."""
    return _series_name_prefix_pattern(level) + r".*\.dat\z"


def with_line_time(lines_df: DataFrame) -> DataFrame:
    """Split each ``line`` into ``fields`` and add ``local_time``, located via ``header`` and null if unparseable."""
    return (
        lines_df.withColumn("fields", SERIES_FORMAT.split(F.col("line")))
        .withColumn("local_time", get_field_by_name(TIME))
        .withColumn("local_time", parse_time("local_time"))
    )


def read_series_lines(
    spark: SparkSession, root_dir: str, level: Level = "L0"
) -> DataFrame:
    """Read the data lines of a level's series files and apply :func:`with_line_time`.

    L1 files are identified by their directory, which also determines ``freq``, because site names may contain any
    text. Reports, progress records and notes in the same directories are not opened.
    """
    selection = FileSelection(
        name_pattern=series_file_pattern(level),
        location_pattern=rf"\A(?!{_L1_FOLDER_PATTERN})",
    )
    freq = 1
    if level == "L1":
        selection = FileSelection(
            name_pattern=r"\.dat\z", location_pattern=_L1_FOLDER_PATTERN
        )
        freq = F.coalesce(
            F.regexp_extract("location", _L1_FOLDER_PATTERN, 1).try_cast("int"),
            F.lit(60),
        )
    return with_line_time(
        FileTree(spark, root_dir, selection).lines(SERIES_FORMAT)
    ).withColumn("freq", F.lit(freq))


def parse_minutes(
    lines_df: DataFrame,
    analyzer: Analyzer = DEFAULT_ANALYZER,
    *passthrough_cols: ColumnOrName,
) -> DataFrame:
    """Parse series file lines into typed minute records.

    Duplicate timestamps are retained, as are lines without a valid timestamp, whose raw text goes in ``rejected``.
    """
    rejected_line = F.when(F.col("local_time").isNull(), F.col("line")).alias(
        "rejected"
    )
    parsed_df = with_numeric_columns(
        lines_df, analyzer.l0_variables, analyzer, MISSING_CODES
    )
    return parsed_df.select(
        "site",
        "file_name",
        "line_no",
        "local_time",
        *analyzer.l0_columns,
        rejected_line,
        *passthrough_cols,
    )


def count_values_per_day(
    lines_df: DataFrame, excluded_variables: Sequence[str]
) -> DataFrame:
    """Count non-missing numbers as ``values`` per file, day and variable, using each file's own header.

    ``position`` is the variable's index in the header. ``Time`` is included with a count of zero so that a file's days
    appear in the result even if no other variable is counted.
    """
    exploded_df = lines_df.select(
        "site",
        "location",
        day_of("local_time").alias("day"),
        "header",
        "fields",
        F.posexplode(F.when(F.col("local_time").isNotNull(), F.col("header"))).alias(
            "position", "variable"
        ),
    )
    is_first_occurrence = (
        F.array_position("header", F.col("variable")) == F.col("position") + 1
    )
    return (
        exploded_df.filter(
            is_first_occurrence & ~F.col("variable").isin(*excluded_variables)
        )
        .withColumn("value", parse_decimal(F.get("fields", F.col("position"))))
        .groupBy("site", "location", "position", "variable", "day")
        .agg(F.count(null_if_missing("value", MISSING_CODES)).alias("values"))
    )


def read_progress_records(spark: SparkSession, root_dir: str) -> DataFrame:
    """Read ledger entries from the per-site progress files ``<site>_record.txt`` and ``<site>_record_L1.txt``.

    Each file has a title followed by one timestamp per line. Other lines are ignored. All entries get ``run_id`` 0.
    """
    line_format = LineFormat(
        counts=lambda _, line_no: line_no >= 0, split=SERIES_FORMAT.split
    )
    lines_df = FileTree(
        spark, root_dir, FileSelection(name_pattern=r"_record(_L1)?\.txt\z")
    ).lines(line_format)
    entries_df = lines_df.select(
        "site",
        F.when(F.col("location").endswith("_L1.txt"), "L1")
        .otherwise("L0")
        .alias("level"),
        parse_time(_strip_carriage_return("line"), fractions=True).alias("last_time"),
        F.lit(0).cast("long").alias("run_id"),
    )
    return entries_df.dropna(subset="last_time")


def summarize_published_months(files_df: DataFrame, level: Level = "L0") -> DataFrame:
    """Return each site's earliest published month and monthly file count, derived from ``file_name`` only."""
    file_name = F.col("file_name")
    monthly_files_df = files_df.filter(
        file_name.rlike(_series_name_prefix_pattern(level) + r"\d{4}-(0[1-9]|1[0-2])")
    )
    file_names_df = monthly_files_df.select("site", "file_name").distinct()
    return file_names_df.groupBy("site").agg(
        F.min(F.substring(file_name, 1, 7)).alias("first_month"),
        F.count("*").alias("files"),
    )
