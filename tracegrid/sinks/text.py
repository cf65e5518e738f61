"""Write Latin-1 text files with exact file names from the executors.

Spark's built-in writers generate their own file names, but consumers of published data expect names like
``2024-03-ABC_L0_gei.dat``. Spark formats, encodes, shuffles and sorts the text; the Python code here only streams the
resulting bytes to the output files.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.functions.numbers import ColumnOrName
from tracegrid.session import get_shuffle_partitions
from tracegrid.sources.text import ENCODING
from tracegrid.storage import Location


def printable(line: ColumnOrName) -> Column:
    """Replace each line break character and each non-Latin-1 character with ``?``."""
    return F.regexp_replace(line, r"[\r\n]|[^\x00-\xFF]", "?")


def partition_and_sort_by_file(
    df: DataFrame, file_key: Sequence[str], *sort_cols: str
) -> DataFrame:
    """Repartition so that each file's rows are in one partition, and sort them with nulls first."""
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *file_key)
    return partitioned_df.sortWithinPartitions(*file_key, *sort_cols)


def _iter_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bytes, str | None]]:
    """Yield ``(data, location)`` chunks, where ``location`` is set only on the last chunk of a file."""
    for batch in batches:
        locations, data = batch.columns
        file_ends = (np.flatnonzero(locations.is_valid()) + 1).tolist()
        for start, end in pairwise(sorted({0, *file_ends, len(batch)})):
            yield b"".join(data[start:end].to_numpy(zero_copy_only=False)), locations[
                end - 1
            ].as_py()


def _write_next_file(
    fs: FileSystem, root: str, chunks: Iterable[tuple[bytes, str | None]]
) -> None:
    """Write the next file's chunks to a temporary file, then move it to its final location."""
    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
    location = None
    with fs.open_output_stream(temp_path) as stream:
        for data, location in chunks:
            stream.write(data)
            if location:
                break
    if not location:
        fs.delete_file(temp_path)
        raise EOFError("The text ended in the middle of a file.")
    fs.create_dir(posixpath.dirname(f"{root}/{location}"))
    fs.move(temp_path, f"{root}/{location}")


def write_text(df: DataFrame, output_dir: str) -> None:
    """Write the ``text`` column to files under ``output_dir``, overwriting files of the same name.

    Each file's rows must be contiguous, with ``location`` set only on the last row. The Python worker cannot tell a
    failing task from a normal end of input, so only that row may commit the file. Until then the file has a hidden
    temporary name, so readers never see partial output and failed or retried tasks are safe.
    """
    destination = Location(df.sparkSession, output_dir)
    destination.make_folder()
    uri = destination.arrow_uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        chunks = _iter_chunks(batches)
        for first_chunk in chunks:
            _write_next_file(fs, root, chain([first_chunk], chunks))
        yield from ()

    encoded_df = df.select("location", F.encode("text", ENCODING))
    encoded_df.mapInArrow(write_partition, "location string").write.format("noop").mode(
        "append"
    ).save()
