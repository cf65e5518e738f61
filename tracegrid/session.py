"""Spark session configuration, and helpers for sizing shuffles and running jobs concurrently."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs run the same stages many times, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Sorting or grouping this many minute or sample rows uses 100 to 200 MB of memory per task.
ROWS_PER_TASK = 500_000


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The defaults are optional: any other session gives the same results.

    Set the master, memory and shuffle partitions through ``spark-submit`` or ``settings``.
    """
    return (
        SparkSession.builder.appName("tracegrid")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions.

    Pass this to ``repartition`` when the data is small but expensive to process, such as ranges to explode or
    directories to write. Adaptive query execution would otherwise coalesce it into a single partition.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count that uses all cores and caps tasks at about ``ROWS_PER_TASK`` rows. Triggers a count.

    Pass this to ``repartition`` before a step that holds all its rows in memory. Adaptive query execution never adds
    partitions to such a shuffle, so with the session default the rows per task would grow with the table.
    """
    return max(
        math.ceil(df.count() / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in a thread pool, so that each can use the cores the others leave idle.

    Returns the results in input order. An exception is raised only after all steps have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
