"""List directory trees and read raw file contents on the executors.

Spark's file sources list a tree in a single process, skip names that start with ``_`` or ``.``, and interpret contents
based on the file name and leading bytes. These functions include every file and return its bytes unmodified.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from tracegrid.session import get_shuffle_partitions

LISTING_SCHEMA = "location string, size bigint, modified timestamp_ntz"
_ENTRY_ARROW_TYPE = pa.struct(
    {"location": pa.string(), "size": pa.int64(), "modified": pa.timestamp("us")}
)
_ENTRY_BATCH_SIZE = 10_000
_READ_CHUNK_BYTES = 8 * 1024 * 1024
_LOOKAHEAD_BYTES = 64 * 1024


def list_top_level_entries(root_uri: str) -> list[tuple]:
    """Return ``(location, size, modified)`` for each direct child of ``root_uri``. Directories have a null size."""
    fs, base_path = FileSystem.from_uri(root_uri)
    return list(
        _iter_entry_metadata(fs.get_file_info(FileSelector(base_path)), base_path)
    )


def _iter_entry_metadata(
    file_infos: Iterable[FileInfo], base_path: str
) -> Iterator[tuple]:
    for entry in file_infos:
        location = entry.path.removeprefix(base_path).lstrip("/")
        if entry.is_file:
            yield location, entry.size, (entry.mtime_ns or 0) // 1000
        elif entry.type == FileType.Directory:
            yield location, None, None


def _to_record_batch(entries: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(entries, _ENTRY_ARROW_TYPE))


def list_files(spark: SparkSession, root_uri: str, entries: list[tuple]) -> DataFrame:
    """Recursively list the ``location``, ``size`` and ``modified`` time of all files in ``entries``.

    ``entries`` is a subset of the result of :func:`list_top_level_entries`. Each directory is traversed to the first
    level with multiple children. Those are then repartitioned so that a large site is listed by several tasks.
    """

    def expand_directories(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)

        def list_directory(directory: str) -> Iterator[tuple]:
            file_infos = fs.get_file_info(
                FileSelector(f"{base_path}/{directory}", recursive=recursive)
            )
            while (
                not recursive
                and len(file_infos) == 1
                and file_infos[0].type == FileType.Directory
            ):
                file_infos = fs.get_file_info(FileSelector(file_infos[0].path))
            return _iter_entry_metadata(
                (entry for entry in file_infos if entry.is_file or not recursive),
                base_path,
            )

        for batch in batches:
            yield batch.drop_null()
            directories = batch.filter(batch["size"].is_null())["location"].to_pylist()
            child_entries = (
                entry
                for directory in directories
                for entry in list_directory(directory)
            )
            while entry_batch := list(islice(child_entries, _ENTRY_BATCH_SIZE)):
                yield _to_record_batch(entry_batch)

    top_level_df = spark.createDataFrame(
        pa.Table.from_batches([_to_record_batch(entries)]), LISTING_SCHEMA
    )
    children_df = top_level_df.mapInArrow(
        lambda batches: expand_directories(batches, False), LISTING_SCHEMA
    )
    partitioned_df = children_df.repartition(
        min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        "location",
    )
    return partitioned_df.mapInArrow(
        lambda batches: expand_directories(batches, True), LISTING_SCHEMA
    )


def _find_line_start(file: pa.NativeFile, offset: int, size: int) -> int:
    """Return the byte offset of the first line starting at or after ``offset``, or ``size`` if there is none."""
    if not 0 < offset < size:
        return min(offset, size)
    for position in range(offset - 1, size, _LOOKAHEAD_BYTES):
        newline_index = file.read_at(
            min(_LOOKAHEAD_BYTES, size - position), position
        ).find(b"\n")
        if newline_index >= 0:
            return position + newline_index + 1
    return size


def read_split_content(splits_df: DataFrame, root_uri: str) -> DataFrame:
    """Add a binary ``content`` column with the complete lines that begin in each split's ``[start, end)`` range."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for num_read, split in enumerate(
                batch.select(["location", "size", "start", "end"]).to_pylist(), 1
            ):
                with fs.open_input_file(f"{base_path}/{split['location']}") as file:
                    start, end = (
                        _find_line_start(file, split[bound], split["size"])
                        for bound in ("start", "end")
                    )
                    contents.append(file.read_at(end - start, start))
                buffered_bytes += end - start
                if buffered_bytes >= _READ_CHUNK_BYTES or num_read == len(batch):
                    yield batch[num_read - len(contents) : num_read].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return splits_df.mapInArrow(
        read_partition, f"{splits_df.schema.toNullable().toDDL()}, content binary"
    )
