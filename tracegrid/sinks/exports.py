"""Annotated text exports: monthly series files and their daily missing-data reports.

Each site's files are laid out under the export directory as follows::

    <site>/L0/2024-03-SITE_L0_gei.dat
    <site>/L0/2024-03-SITE_L0_gei_STAT.csv
    <site>/L1/<resolution>/2024-03-SITE_L1_gei.dat
    <site>/L1/stat/2024-03-SITE_L1_gei_STAT.csv
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracegrid.functions.numbers import ColumnOrName, format_decimals
from tracegrid.functions.paths import name_to_location
from tracegrid.operators.catalog import get_column_layouts
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.operators.merge import MONTH_KEY, round_values
from tracegrid.operators.missing import count_missing_per_day, get_unreported_variables
from tracegrid.sinks.text import partition_and_sort_by_file, printable, write_text
from tracegrid.sources.published import HOURLY_FOLDER, TIME
from tracegrid.sources.text import FileSelection, FileTree, split_lines
from tracegrid.variables import (
    PUBLISHED_DECIMAL_PLACES,
    DEFAULT_ANALYZER,
    Analyzer,
    Level,
)

DEFAULT_NETWORK = "Example Observatory Network"
DEFAULT_TOPIC = "gei"

# Constants defined by the published file format.
TIME_UNIT = "yyyy-mm-dd HH:MM:SS"
SERIES_LABEL = "Greenhouse Gas data"
REPORT_LABEL = "Missing data"
MISSING_TEXT = "null"
REPORT_FOLDER = "stat"


def series_file_name(level: Level, topic: str) -> Column:
    """Build the series file name from a row's ``site`` and ``month``."""
    return F.concat(
        "month", F.lit("-"), F.upper("site"), F.lit(f"_{level}_{topic}.dat")
    )


def report_file_name(series_file: ColumnOrName) -> Column:
    """Derive a report's file name or path from that of its series file."""
    return F.regexp_replace(series_file, r"\.dat\z", "_STAT.csv")


@dataclass(frozen=True)
class FileFormat:
    """Specifies how rows are serialized to one type of annotated file.

    Attributes:
        file_key: Columns that identify a file; must include ``site``.
        order: Timestamp or date column used as the sort key and as the first field of each line.
        location: File path relative to the output directory.
        label: Description of the data in the metadata header.
        headings: Column header lines, written between the metadata header and the data.
        cells: Fields written after the ``order`` column on each line, if any.
        repeats: Whether a file may contain duplicate ``order`` values.
    """

    file_key: Sequence[str]
    order: str
    location: Column
    label: str
    headings: Sequence[Column]
    cells: Column
    repeats: bool = False


@dataclass(frozen=True)
class AnnotatedFileWriter:
    """Writes text files that start with a six-line site metadata header."""

    descriptions: DataFrame
    network: str = DEFAULT_NETWORK

    def _banner(self, label: str) -> list[Column]:
        def format_line(template: str, *columns: str) -> Column:
            return F.format_string(
                template, *(F.coalesce(column, F.lit("")) for column in columns)
            )

        return [
            F.lit(self.network),
            format_line("%s (%s), %s", "name", "site", "state"),
            format_line("Lat %s N, Lon %s W, Alt %s masl", "north", "west", "masl"),
            format_line("Time UTC-%sh", "ut"),
            F.lit(label),
            F.lit(" "),
        ]

    def write(
        self,
        df: DataFrame,
        file_format: FileFormat,
        output_dir: str,
        layout_df: DataFrame | None = None,
    ) -> None:
        """Write the headers, then one line per row. ``layout_df`` adds per-site columns used by ``file_format``.

        Only the values are shuffled; the text is rendered in the task that writes it.
        """
        window = Window.partitionBy(*file_format.file_key).orderBy(file_format.order)
        boundary_flags = {
            "opens": F.lag(file_format.order).over(window).isNull(),
            "closes": F.lead(file_format.order).over(window).isNull(),
        }
        df = partition_and_sort_by_file(
            df, file_format.file_key, file_format.order
        ).withColumns(boundary_flags)
        for lookup_df in (self.descriptions, layout_df):
            if lookup_df is not None:
                df = df.join(broadcast_if_small(lookup_df), "site", "left")
        header = F.concat_ws(
            "\n",
            *map(printable, [*self._banner(file_format.label), *file_format.headings]),
        )
        line = F.concat_ws(
            ",", F.col(file_format.order).cast("string"), file_format.cells
        )
        chunks_df = df.select(
            *file_format.file_key,
            file_format.order,
            F.when(F.col("closes"), file_format.location).alias("location"),
            F.concat_ws("\n", F.when(F.col("opens"), header), line, F.lit("")).alias(
                "text"
            ),
            (F.col("closes").cast("int") - F.col("opens").cast("int")).alias("end"),
        )
        # Spark optimizes away this second shuffle unless a lookup table was too large to broadcast.
        write_text(
            partition_and_sort_by_file(
                chunks_df,
                file_format.file_key,
                file_format.order,
                *(["end"] if file_format.repeats else []),
            ),
            output_dir,
        )

    def write_file_reports(self, missing_df: DataFrame, output_dir: str) -> None:
        """Write a report next to each series file, from missing-value counts per file, day and variable."""
        count_struct = F.when(
            F.col("variable") != TIME, F.struct("position", "variable", "missing")
        )
        grouped_by_day = missing_df.groupBy(
            "site", F.col("location").alias("series"), "day"
        )
        file_format = FileFormat(
            file_key=["site", "series"],
            order="day",
            location=report_file_name("series"),
            label=REPORT_LABEL,
            headings=[F.concat_ws(",", F.lit(TIME), "counts.variable")],
            cells=F.col("counts.missing").cast("array<string>"),
        )
        self.write(
            grouped_by_day.agg(
                F.sort_array(F.collect_list(count_struct)).alias("counts")
            ),
            file_format,
            output_dir,
        )


def _select_site_columns(columns: Sequence[str]) -> Column:
    """Return an array of the columns indexed by the site's ``slots``, in that order, or null if it has no slots."""
    values = F.array(*columns)
    # Adding zero normalizes -0.0 to 0.0.
    return F.transform("slots", lambda index: F.get(values, index) + 0)


@dataclass(frozen=True)
class Exporter:
    """Exports series that have a ``month`` column, using the variables and units in each site's catalog.

    Each file holds one site and month (at most 44,640 lines), so writes run in parallel regardless of site skew.

    Attributes:
        folder: Root directory of the export.
        letterhead: File writer that adds the site metadata headers.
        catalog: Enabled variables per site.
        topic: File name suffix.
        analyzer: Defines the columns of a series.
        omit_valve: Whether to exclude the valve position from reports.
        l1_reports: Whether publishing L1 also writes missing-data reports; publishing L0 always does.
        places: Number of decimal places to round to; ``None`` keeps full precision.
    """

    folder: str
    letterhead: AnnotatedFileWriter
    catalog: DataFrame
    topic: str = DEFAULT_TOPIC
    analyzer: Analyzer = DEFAULT_ANALYZER
    omit_valve: bool = False
    l1_reports: bool = True
    places: int | None = PUBLISHED_DECIMAL_PLACES

    def write_series(self, series_df: DataFrame, level: Level) -> None:
        """Write one file per site and month (and per resolution for L1), rounded to the published precision."""
        variables = self.analyzer.variables(level)
        columns = [self.analyzer.column(variable) for variable in variables]
        file_key, subdir = MONTH_KEY, F.lit("L0")
        if level == "L1":
            file_key = [*MONTH_KEY, "freq"]
            subdir = F.when(F.col("freq") == 60, f"L1/{HOURLY_FOLDER}").otherwise(
                F.format_string("L1/%dmin", "freq")
            )
        file_format = FileFormat(
            file_key=file_key,
            order="local_time",
            location=name_to_location(
                "site", subdir, series_file_name(level, self.topic)
            ),
            label=SERIES_LABEL,
            headings=[
                F.concat_ws(",", F.lit(TIME), "names"),
                F.concat_ws(",", F.lit(TIME_UNIT), "units"),
            ],
            cells=format_decimals(_select_site_columns(columns), MISSING_TEXT),
            repeats=level == "L1",
        )
        rounded_df = round_values(series_df, columns, self.places)
        self.letterhead.write(
            rounded_df,
            file_format,
            self.folder,
            get_column_layouts(self.catalog, level, variables),
        )

    def write_reports(self, series_df: DataFrame, level: Level) -> None:
        """Write a missing-data report for each 1-minute file: next to it for L0, in a separate directory for L1."""
        omitted_variables = get_unreported_variables(self.analyzer, self.omit_valve)
        variables = [
            variable
            for variable in self.analyzer.variables(level)
            if variable not in omitted_variables
        ]
        columns = [self.analyzer.column(variable) for variable in variables]
        minutes_df, subdir = series_df, "L0"
        if level == "L1":
            minutes_df = series_df.filter(F.col("freq") == 1)
            subdir = f"L1/{REPORT_FOLDER}"
        file_format = FileFormat(
            file_key=MONTH_KEY,
            order="day",
            location=name_to_location(
                "site",
                F.lit(subdir),
                report_file_name(series_file_name(level, self.topic)),
            ),
            label=REPORT_LABEL,
            headings=[F.concat_ws(",", F.lit(TIME), "names")],
            cells=_select_site_columns(columns).cast("array<string>"),
        )
        layout_df = get_column_layouts(self.catalog, level, variables)
        self.letterhead.write(
            count_missing_per_day(minutes_df, columns),
            file_format,
            self.folder,
            layout_df,
        )

    def read_back(self) -> DataFrame:
        """Read the exported series files as one row per line: ``site, folder, file_name, line_no, line``."""
        files_df = FileTree(
            self.catalog.sparkSession,
            self.folder,
            FileSelection(name_pattern=r"\.dat\z"),
        ).files()
        files_df = files_df.withColumn(
            "folder", F.split_part("location", F.lit("/"), F.lit(-2))
        )
        lines_df = files_df.select(
            "site",
            "folder",
            "file_name",
            F.posexplode(split_lines("content")).alias("line_no", "line"),
        )
        return lines_df.withColumn("line_no", F.col("line_no").cast("long"))
