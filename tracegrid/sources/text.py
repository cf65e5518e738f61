"""Read directory trees of Latin-1 text files in which each file has its own header.

Spark's CSV source cannot align differing headers by name or provide line numbers. These readers return one row per
data line, with the file's ``location`` relative to the root, its ``site``, ``path`` and ``file_name``, its ``header``
as an array of names, the zero-based ``line_no``, and the ``line``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracegrid.functions.paths import (
    name_from_location,
    path_from_location,
    site_from_location,
    site_from_folder,
)
from tracegrid.session import get_shuffle_partitions
from tracegrid.sources.files import (
    list_files,
    list_top_level_entries,
    read_split_content,
)
from tracegrid.storage import Location, materialize

ENCODING = "ISO-8859-1"

# Input split size. Each split extends to the next line boundary, so the size never affects the result.
SPLIT_BYTES = 8 * 1024 * 1024
_SPLITS_PER_TASK = 16

_FILE_HEADER_SCHEMA = "struct<line_no: bigint, names: array<string>>"
SPLIT_SCHEMA = f"location string, size bigint, start bigint, end bigint, first_line bigint, file_header {_FILE_HEADER_SCHEMA}"

# Matches the location of a temporary file that this library is still writing.
_TEMP_FILE_PATTERN = r"\A\.[0-9a-f]{32}\.draft\z"


@dataclass(frozen=True)
class FileSelection:
    """Filters that determine which files to read.

    Attributes:
        include: Case-sensitive substrings, at least one of which must appear in the path. Empty matches all files.
        exclude: A case-insensitive substring that must not appear in the path.
        sites: The sites to read. Empty matches all sites.
        name_pattern: A regex that must be found in the file name.
        location_pattern: A regex that must be found in the file's location, which starts at the site directory.
    """

    include: Sequence[str] | str = ()
    exclude: str | None = None
    sites: Sequence[str] = ()
    name_pattern: str | None = None
    location_pattern: str | None = None

    def matches(self, site: Column, path: Column) -> Column:
        """Return a predicate that applies the ``include``, ``exclude`` and ``sites`` filters."""
        include_terms = (
            [self.include] if isinstance(self.include, str) else self.include
        )
        conditions = []
        if include_terms:
            conditions.append(reduce(or_, map(path.contains, include_terms)))
        if self.exclude:
            conditions.append(~F.lower(path).contains(self.exclude.lower()))
        if self.sites:
            conditions.append(site.isin(*self.sites))
        return reduce(and_, conditions, F.lit(True))


ALL_FILES = FileSelection()


@dataclass(frozen=True)
class LineFormat:
    """Line filtering and splitting rules for a text file format.

    Attributes:
        counts: Predicate on a line and its number that selects the lines to read. The first match is the header.
        split: Function that splits a line into fields.
    """

    counts: Callable[[Column, Column], Column]
    split: Callable[[Column], Column]


def split_lines(content_col: str) -> Column:
    """Split text into an array of lines. A trailing newline does not produce an extra empty line."""
    return F.regexp_extract_all(content_col, F.lit(r"(?d)(?!\z)(.*)\n?"), 1)


def explode_lines(files_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Explode each file's ``content`` into one row per line, adding its ``header`` and header line number ``header_no``.

    An empty file produces a single row with a null ``line``.
    """

    def find_header_position(lines: Column) -> Column:
        return F.nullifzero(
            F.array_position(F.transform(lines, line_format.counts), True)
        )

    # The header is almost always in the first few lines, so check those before scanning the whole file.
    header_position = F.coalesce(
        find_header_position(F.slice("lines", 1, 16)),
        find_header_position(F.col("lines")),
    )
    with_header_df = (
        files_df.withColumn("lines", split_lines("content"))
        .withColumn("header_no", (header_position - 1).cast("int"))
        .withColumn("header", line_format.split(F.get("lines", F.col("header_no"))))
    )
    # With an inner explode, Spark would split each text two more times to check that the array is non-empty.
    return with_header_df.select(
        "*", F.posexplode_outer("lines").alias("line_no", "line")
    ).drop("content", "lines")


def with_path_columns(files_df: DataFrame) -> DataFrame:
    """Add the ``site``, ``path`` and ``file_name`` columns derived from ``location``."""
    path_cols = {
        "site": site_from_location("location"),
        "path": path_from_location("location"),
        "file_name": name_from_location("location"),
    }
    return files_df.withColumns(path_cols)


@dataclass(frozen=True)
class FileTree:
    """A recursive reader for the selected files under a directory with one top-level subdirectory per site.

    Files are filtered by location, so excluded files are never opened. If no file matches, the result is empty.
    Contents are decoded as Latin-1 regardless of file name or size: hidden files are included, and nothing is
    decompressed or stripped.
    """

    spark: SparkSession
    folder: str
    selection: FileSelection = ALL_FILES
    split_bytes: int = SPLIT_BYTES

    def listing(self) -> DataFrame:
        """Return the ``location``, ``size`` and ``modified`` time of each selected file."""
        root_uri, selection = self._root(), self.selection
        entries = [
            entry
            for entry in list_top_level_entries(root_uri)
            if not selection.sites or site_from_folder(entry[0]) in selection.sites
        ]
        files_df = list_files(self.spark, root_uri, entries).filter(
            ~F.col("location").rlike(_TEMP_FILE_PATTERN)
        )
        for column, pattern in (
            (name_from_location("location"), selection.name_pattern),
            (F.col("location"), selection.location_pattern),
        ):
            files_df = files_df.filter(column.rlike(pattern)) if pattern else files_df
        return files_df.filter(
            selection.matches(
                site_from_location("location"), path_from_location("location")
            )
        )

    def files(self) -> DataFrame:
        """Return one row per file with its full ``content``. Use only for files of bounded size."""
        files_df = self.listing().repartition(
            get_shuffle_partitions(self.spark), "location"
        )
        content_df = self._with_text(
            files_df.withColumns({"start": F.lit(0), "end": F.col("size")})
        )
        return with_path_columns(content_df).select(
            "location", "site", "path", "file_name", "content"
        )

    def lines(
        self, line_format: LineFormat, files_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the data lines of all selected files, or of ``files_df``, a materialized subset of :meth:`listing`."""
        files_df = (
            materialize(self.listing(), "files") if files_df is None else files_df
        )
        return self.read_splits(self.splits(files_df, line_format), line_format)

    def splits(self, files_df: DataFrame, line_format: LineFormat) -> DataFrame:
        """Divide the files of a materialized :meth:`listing` into independent splits, distributed across tasks.

        To be read independently, each split of a multi-split file carries its ``first_line`` number, the file's header
        and the header's line number.
        """
        total_bytes, max_file_bytes = files_df.agg(
            F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))
        ).first()
        start_offsets = F.sequence(
            F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(self.split_bytes)
        )
        splits_df = files_df.select(
            "location", "size", F.explode(start_offsets).alias("start")
        )
        splits_df = splits_df.withColumn("end", F.col("start") + self.split_bytes)
        is_multi_split = F.col("size") > self.split_bytes
        null_header = F.lit(None).cast(_FILE_HEADER_SCHEMA)
        planned_df = splits_df.filter(~is_multi_split).withColumns(
            {"first_line": F.lit(0).cast("long"), "file_header": null_header}
        )
        if max_file_bytes > self.split_bytes:
            planned_df = planned_df.unionByName(
                self._with_context(splits_df.filter(is_multi_split), line_format)
            )
        num_partitions = max(
            total_bytes // (_SPLITS_PER_TASK * SPLIT_BYTES),
            self.spark.sparkContext.defaultParallelism,
        )
        return planned_df.repartition(num_partitions, "location", "start")

    def read_splits(self, splits_df: DataFrame, line_format: LineFormat) -> DataFrame:
        """Read the data lines for a batch or streaming DataFrame of :meth:`splits`."""
        line_no = F.col("first_line") + F.col("line_no")
        header_expr = {"header": F.coalesce("file_header.names", "header")}
        lines_df = explode_lines(
            with_path_columns(self._with_text(splits_df)), line_format
        ).withColumns({"line_no": line_no, **header_expr})
        is_after_header = F.col("line_no") > F.coalesce(
            "file_header.line_no", "header_no"
        )
        data_lines_df = lines_df.filter(
            is_after_header & line_format.counts(F.col("line"), F.col("line_no"))
        )
        return data_lines_df.select(
            "location", "site", "path", "file_name", "header", "line_no", "line"
        )

    def _root(self) -> str:
        return Location(self.spark, self.folder).arrow_uri()

    def _with_text(self, splits_df: DataFrame) -> DataFrame:
        return read_split_content(splits_df, self._root()).withColumn(
            "content", F.decode("content", ENCODING)
        )

    def _with_context(self, splits_df: DataFrame, line_format: LineFormat) -> DataFrame:
        """Add ``first_line`` and ``file_header`` to each split, shuffling only metadata rather than file contents."""
        content_df = self._with_text(
            splits_df.repartition(
                get_shuffle_partitions(self.spark), "location", "start"
            )
        )
        line_counts_df = content_df.select(
            *splits_df.columns, F.size(split_lines("content")).alias("lines")
        )
        line_offset = F.sum("lines").over(
            Window.partitionBy("location").orderBy("start")
        ) - F.col("lines")
        offsets_df = materialize(
            line_counts_df.select(*splits_df.columns, line_offset.alias("first_line")),
            "splits",
        )

        def find_headers(candidate_splits_df: DataFrame) -> DataFrame:
            lines_df = self._with_text(
                candidate_splits_df.repartition(
                    get_shuffle_partitions(self.spark), "location", "start"
                )
            )
            lines_df = lines_df.select(
                "location",
                "first_line",
                F.posexplode(split_lines("content")).alias("place", "line"),
            )
            lines_df = lines_df.withColumn(
                "line_no", F.col("first_line") + F.col("place")
            )
            header_names = line_format.split(F.min_by("line", "line_no"))
            header = F.struct(
                F.min("line_no").alias("line_no"), header_names.alias("names")
            )
            filtered_df = lines_df.filter(
                line_format.counts(F.col("line"), F.col("line_no"))
            )
            return materialize(
                filtered_df.groupBy("location").agg(header.alias("file_header")),
                "headers",
            )

        first_split_headers_df = find_headers(offsets_df.filter(F.col("start") == 0))
        return offsets_df.join(
            first_split_headers_df.unionByName(
                find_headers(
                    offsets_df.join(first_split_headers_df, "location", "left_anti")
                )
            ),
            "location",
        )
