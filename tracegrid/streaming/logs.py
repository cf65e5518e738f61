"""Streaming jobs that consume log lines from a watched directory tree."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracegrid.functions.clock import MINUTE, duration
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.operators.merge import get_late_samples
from tracegrid.operators.minutes import Network
from tracegrid.operators.samples import deduplicate_by_time
from tracegrid.plans.ingest import Landing, sample_schema
from tracegrid.plans.l0 import merged_months
from tracegrid.plans.publish import Publication, Store
from tracegrid.sinks.exports import Exporter
from tracegrid.sinks.runs import Run, Tables
from tracegrid.sinks.tables import Table
from tracegrid.storage import materialize
from tracegrid.streaming.live import start_query


def start_landing(
    lines: DataFrame, landing: Landing, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append parsed samples and rejected lines to the landing zone, exactly once across restarts."""
    writer = (
        landing.classify(lines)
        .writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", landing.folder)
    )
    return start_query(writer, checkpoint, interval)


@dataclass(frozen=True)
class LivePublisher:
    """Runs the L0 pipeline per micro-batch: merge from the high-water mark, export affected months, update the ledger.

    The only earlier samples still needed are those in the minute of the high-water mark. They are carried between
    batches in ``<folder>/tails``, so a minute that spans two logs is averaged and checked against the minimum sample
    count as a whole, without scanning history.

    Each log is read only once, so a sample that arrives too late for a stored month would be lost. It is quarantined
    instead, along with the month to reprocess.
    """

    folder: str
    network: Network
    store: Store
    exporter: Exporter | None = None

    @property
    def tails(self) -> Table:
        """The state table holding the last minute of samples for each site."""
        return Table(
            self.store.spark,
            f"{self.folder}/tails",
            sample_schema(self.network.analyzer),
            ["site"],
        )

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming log lines, resuming from the checkpoint if there is one."""
        return start_query(
            lines.writeStream.foreachBatch(self.apply),
            f"{self.folder}/checkpoint",
            interval,
        )

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Publish one micro-batch. A retried batch is resumed or skipped, never merged twice."""
        run = Run(self.store.spark, f"{self.folder}/runs/{batch_id}")
        if run.is_done():
            return
        publication = Publication(self.store, "L0", lambda: self._prepare(lines), run)
        self.tails.replace(publication.staged["tails"])
        publication.complete(self.exporter)
        run.discard_staged()

    def _prepare(self, lines: DataFrame) -> Tables:
        landing = Landing.in_scratch(self.store.spark, self.network.analyzer)
        landing.write(lines, self.network.sites)
        incoming_df = landing.samples()
        samples_df = self.tails.read_partitions(incoming_df).unionByName(incoming_df)

        max_time_df = samples_df.groupBy("site").agg(F.max("utc_time").alias("newest"))
        recent_df = samples_df.join(
            broadcast_if_small(materialize(max_time_df, "newest")), "site"
        )
        recent_df = recent_df.filter(
            F.col("utc_time") > F.col("newest") - duration(MINUTE)
        ).drop("newest")
        merged_tables = merged_months(samples_df, self.network, self.store)
        rejected_df = landing.quarantine().unionByName(
            get_late_samples(incoming_df, merged_tables["months"]),
            allowMissingColumns=True,
        )
        return {
            **merged_tables,
            "tails": deduplicate_by_time(recent_df),
            "quarantine": rejected_df,
        }
