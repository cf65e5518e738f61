"""Restore files archived in tables to directory trees."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracegrid.functions.paths import path_to_location, name_to_location
from tracegrid.sinks.text import partition_and_sort_by_file, printable, write_text


def unpack_logs(logs_df: DataFrame, output_dir: str) -> None:
    """Write each log's ``content`` to its ``path``, without a shuffle."""
    write_text(
        logs_df.select(
            path_to_location("site", "path").alias("location"),
            F.col("content").alias("text"),
        ),
        output_dir,
    )


def unpack_published(lines_df: DataFrame, output_dir: str) -> None:
    """Write numbered lines to ``<site>/L0/<file_name>``, leaving missing lines blank to preserve line numbers."""
    file_key = ["site", "file_name"]
    window = Window.partitionBy(*file_key).orderBy("line_no")
    num_missing_lines = F.coalesce(
        F.col("line_no") - F.col("previous") - 1, "line_no"
    ).cast("int")
    location = name_to_location("site", F.lit("L0"), "file_name")
    chunks_df = (
        partition_and_sort_by_file(lines_df, file_key, "line_no")
        .withColumns(
            {
                "previous": F.lag("line_no").over(window),
                "following": F.lead("line_no").over(window),
            }
        )
        .select(
            F.when(F.col("following").isNull(), location).alias("location"),
            F.concat(
                F.repeat(F.lit("\n"), num_missing_lines), printable("line"), F.lit("\n")
            ).alias("text"),
        )
    )
    write_text(chunks_df, output_dir)
