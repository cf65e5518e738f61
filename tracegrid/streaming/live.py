"""Shared base for streaming jobs that apply each micro-batch to a stored table exactly once.

Files can arrive days late and each site has its own clock, so any watermark would drop late rows. State that is never
evicted is a poor fit for Spark's state store, so it is kept in the partitioned table itself. Each micro-batch reads and
overwrites only the affected partitions.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tracegrid.sinks.runs import Run
from tracegrid.sinks.tables import Table


def start_query(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. ``"5 minutes"``), or with ``availableNow`` if omitted."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


@dataclass(frozen=True)
class LiveTable(ABC):
    """A table in ``<folder>/table`` updated from a stream. A new instance on that folder resumes from the checkpoint."""

    spark: SparkSession
    folder: str

    output_mode = "append"

    @property
    @abstractmethod
    def table(self) -> Table:
        """The target table."""

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Reduce the stream to what :meth:`merge` needs; column pruning does not apply inside ``foreachBatch``."""

    @abstractmethod
    def merge(self, batch_df: DataFrame) -> DataFrame:
        """Return the full updated contents of the partitions affected by a micro-batch."""

    def read(self) -> DataFrame:
        """Return the current result."""
        return self.table.read()

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if there is one."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        return start_query(writer, f"{self.folder}/checkpoint", interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch idempotently, since Spark may retry a batch after a failure."""
        run = Run(self.spark, f"{self.folder}/runs/{batch_id}")
        if not run.is_done():
            self.store(run.stage(lambda: {"rows": self.merge(batch_df)})["rows"])
            run.finish()
            run.discard_staged()

    def store(self, merged_df: DataFrame) -> None:
        """Write the staged result of :meth:`merge` to the target table. Overrides must be idempotent."""
        self.table.replace(merged_df)
