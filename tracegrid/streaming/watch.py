"""Stream log files from a directory tree. Each file must be complete when it appears, e.g. via an atomic rename.

Spark's file stream source would read each log whole, skip hidden files, and keep every seen file name in memory.
Instead, executors list the tree and register new logs in a journal table. The stream reads that journal, and the file
splits it lists are read exactly as in a batch job.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracegrid.operators.blocks import split_into_periods
from tracegrid.sources.logs import build_log_format
from tracegrid.sources.text import SPLIT_SCHEMA, FileTree
from tracegrid.storage import Location, materialize, scratch_scope

BATCH_BYTES = 256 * 1024**3
FILES_PER_VOLUME = 256


@dataclass(frozen=True)
class LogWatcher:
    """Watches a directory tree and tracks discovered log files in a journal.

    Attributes:
        tree: Directory tree to watch.
        journal: Directory of the table of registered logs. Each journal file becomes one micro-batch.
        skip_lines: Line numbers to skip in every log.
        batch_bytes: Approximate micro-batch size used to split a backlog, in arrival order.
    """

    tree: FileTree
    journal: str
    skip_lines: tuple[int, ...] = ()
    batch_bytes: int = BATCH_BYTES

    def announce(self) -> None:
        """Register new logs. Journal files are committed by rename, so an interruption never loses or duplicates a log."""
        with scratch_scope():
            new_logs_df = materialize(
                self.tree.listing().join(self._announced(), "location", "left_anti"),
                "new-logs",
            )
            total_bytes = new_logs_df.agg(F.sum("size")).first()[0]
            for batch_df in (
                split_into_periods(
                    new_logs_df, "modified", total_bytes // self.batch_bytes + 1
                )
                if total_bytes
                else ()
            ):
                splits_df = self.tree.splits(
                    batch_df, build_log_format(self.skip_lines)
                )
                splits_df.repartition(1).write.parquet(self.journal, mode="append")

    def _announced(self) -> DataFrame:
        """Return the registered log locations, compacting older journal files into an index to limit file opens."""
        spark = self.tree.spark
        index_dir = f"{self.journal}/_index/volumes"
        Location(spark, index_dir).make_folder()
        index_df = spark.read.schema("location string, added bigint").parquet(index_dir)
        journal_df = spark.read.schema(SPLIT_SCHEMA).parquet(self.journal)
        index_file_count, journal_file_count = (
            len(df._jdf.inputFiles()) for df in (index_df, journal_df)
        )
        compacted_until = (
            index_df.agg(F.max("added")).first()[0] if index_file_count else 0
        )
        added_at = F.unix_micros("_metadata.file_modification_time")
        uncompacted_df = journal_df.filter(added_at >= compacted_until).select(
            "location", added_at.alias("added")
        )
        if journal_file_count >= (index_file_count + 1) * FILES_PER_VOLUME:
            uncompacted_df.repartition(1).write.parquet(index_dir, mode="append")
        return index_df.union(uncompacted_df)

    def keep_announcing(self, interval: str) -> StreamingQuery:
        """Call :meth:`announce` every ``interval`` (e.g. ``"5 minutes"``) until the returned query is stopped."""
        rate_df = (
            self.tree.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = rate_df.writeStream.foreachBatch(lambda *_: self.announce()).trigger(
            processingTime=interval
        )
        return writer.option("checkpointLocation", f"{self.journal}/_ticks").start()

    def lines(self) -> DataFrame:
        """Register new logs and return a stream of data lines from all current and future journal entries."""
        self.announce()
        spark = self.tree.spark
        splits_df = (
            spark.readStream.schema(SPLIT_SCHEMA)
            .option("maxFilesPerTrigger", 1)
            .parquet(self.journal)
        )
        repartitioned_df = splits_df.repartition(
            spark.sparkContext.defaultParallelism, "location", "start"
        )
        return self.tree.read_splits(
            repartitioned_df, build_log_format(self.skip_lines)
        )
