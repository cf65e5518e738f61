"""Utilities for sending texts, bounded-size models such as vocabularies, and stored index blocks to Python workers."""

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegrid.storage import Location, create_scratch_folder

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024

# Called inside a task with a file name and a batch size; yields the file's rows in order as record batches.
BatchReader = Callable[[str, int], Iterator[pa.RecordBatch]]


class _PickledByValue:
    """Wrapper that unpickles as the wrapped value, even where this package is not installed."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model with its class definition. Each worker deserializes it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already configures it.

    Each text batch has several off-heap copies, which costs hundreds of MB per executor at Spark's default size.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def write_to_shared_storage(
    df: DataFrame, rows_per_file: int
) -> tuple[DataFrame, BatchReader]:
    """Write a DataFrame to shared storage and return it with a ``file`` name column, plus a file reader for tasks.

    A block needed by many tasks is stored only once, whereas a shuffle would write one copy per task.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'blocks')}/rows"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    uri = Location(spark, path).arrow_uri()

    def read_batches(file_name: str, batch_size: int) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(uri)
        with filesystem.open_input_file(f"{base_path}/{file_name}") as file:
            yield from ParquetFile(file, buffer_size=_BATCH_BYTES).iter_batches(
                batch_size, use_threads=False
            )

    return (
        spark.read.schema(df.schema)
        .parquet(path)
        .withColumn("file", F.col("_metadata.file_name")),
        read_batches,
    )
