"""Replay archived data through a streaming job to backtest its output and test recovery from restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tracegrid.operators.blocks import split_into_periods
from tracegrid.sinks.archive import unpack_logs
from tracegrid.storage import create_scratch_folder, scratch_scope
from tracegrid.streaming.watch import LogWatcher

# Starts a streaming query that processes all available data and then stops.
Consumer = Callable[[DataFrame], StreamingQuery]


def replay_table(
    df: DataFrame, time_column: str, consumer: Consumer, num_batches: int = 3
) -> None:
    """Write rows to a streaming source directory in time-ordered batches, restarting the query for each batch."""
    with scratch_scope():
        source_dir = create_scratch_folder(df.sparkSession, "inbox")
        for batch_df in split_into_periods(df, time_column, num_batches):
            batch_df.write.parquet(source_dir, mode="append")
            consumer(
                df.sparkSession.readStream.schema(df.schema).parquet(source_dir)
            ).awaitTermination()


def replay_logs(
    logs_df: DataFrame, watcher: LogWatcher, consumer: Consumer, num_batches: int = 3
) -> None:
    """Unpack archived logs to files in arrival order, restarting the query for each batch like :func:`replay_table`."""
    for batch_df in split_into_periods(logs_df, "arrived_at", num_batches):
        unpack_logs(batch_df, watcher.tree.folder)
        consumer(watcher.lines()).awaitTermination()
