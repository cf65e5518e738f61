"""Publish months to a store in a crash-safe order: stage, write the data and exports, then commit to the ledger."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracegrid.operators.merge import round_values, with_month
from tracegrid.operators.samples import READ_ORDER
from tracegrid.session import run_concurrently
from tracegrid.sinks.exports import Exporter
from tracegrid.sinks.runs import Run, Tables
from tracegrid.sinks.tables import Table, l0_table, l1_table, ledger_table
from tracegrid.sources.files import LISTING_SCHEMA
from tracegrid.variables import (
    PUBLISHED_DECIMAL_PLACES,
    DEFAULT_ANALYZER,
    Analyzer,
    Level,
)

_IMPORTED = "adopted"
_LEDGER_LAYOUT_COLUMNS = ("page", "volume")

# Each run rewrites its level's current ledger partition (volume), so this bounds the rewrite cost and directory growth.
RUNS_PER_VOLUME = 256


@dataclass(frozen=True)
class Store:
    """The system of record: a directory with the tables ``l0``, ``l1``, ``ledger``, ``quarantine`` and ``logs``.

    Attributes:
        spark: The Spark session.
        folder: Root directory of the store.
        analyzer: Determines the schema of the series.
        places: Decimal places of stored L0 values; ``None`` disables rounding.
    """

    spark: SparkSession
    folder: str
    analyzer: Analyzer = DEFAULT_ANALYZER
    places: int | None = PUBLISHED_DECIMAL_PLACES

    @property
    def l0(self) -> Table:
        """The 1-minute series."""
        return l0_table(self.spark, f"{self.folder}/l0", self.analyzer)

    @property
    def l1(self) -> Table:
        """The downsampled means."""
        return l1_table(self.spark, f"{self.folder}/l1", self.analyzer, repeats=True)

    @property
    def ledger(self) -> Table:
        """The commit log, with one entry for each write of a month."""
        return ledger_table(self.spark, f"{self.folder}/ledger")

    @property
    def quarantine(self) -> Table:
        """The log lines rejected by each run, partitioned by the same ``page`` as the run's ledger entries.

        For a late-arriving sample, ``month`` is the month that must be reprocessed to include it.
        """
        schema = "site string, source_file string, line_no bigint, reason string, month string, page string"
        return Table(
            self.spark,
            f"{self.folder}/quarantine",
            schema,
            ["page"],
            READ_ORDER,
            spread=(),
        )

    @property
    def logs(self) -> Table:
        """The fully ingested log files with their ``newest`` local time, partitioned by ``parsing`` settings."""
        schema = f"site string, {LISTING_SCHEMA}, newest timestamp_ntz, parsing string"
        return Table(
            self.spark,
            f"{self.folder}/logs",
            schema,
            ["parsing"],
            ["location"],
            spread=(),
        )

    def own_entries(self) -> DataFrame:
        """Return the ledger entries added by publications, excluding imported ones."""
        return self.ledger.read().filter(F.col("page") != _IMPORTED)

    def adopt(
        self,
        l0: DataFrame | None = None,
        l1: DataFrame | None = None,
        ledger: DataFrame | None = None,
    ) -> None:
        """Import existing series and ledger entries without modifying their values."""
        series = [(self.l0, l0), (self.l1, l1)]
        writes = [
            partial(table.replace, with_month(df))
            for table, df in series
            if df is not None
        ]
        if ledger is not None:
            writes.append(
                partial(
                    self.ledger.replace,
                    ledger.withColumns(
                        dict.fromkeys(_LEDGER_LAYOUT_COLUMNS, F.lit(_IMPORTED))
                    ),
                )
            )
        run_concurrently(self.spark, *writes)


class Publication:
    """A set of months staged for writing to a store.

    The constructor stages the data, or resumes the level's unfinished publication, in which case ``prepare`` is not
    called. ``prepare`` returns the tables ``rows``, with the full new contents of each month, and ``months``, with
    each month's ``site``, ``month`` and the ``last_time`` for the ledger. It may also return rejected lines as
    ``quarantine`` and the updated list of ingested logs as ``logs``; any other tables are staged but not published.

    Attributes:
        staged: All staged tables.
        rows: The rows of the staged months, unrounded.
        entries: The ledger entries, with their ``month``.
    """

    def __init__(
        self,
        store: Store,
        level: Level,
        prepare: Callable[[], Tables],
        run: Run | None = None,
    ) -> None:
        self.store = store
        self.level = level
        self.run = run or Run.next_in(store.spark, f"{store.folder}/runs/{level}")
        self.staged = self.run.stage(lambda: self._with_ledger(prepare()))
        self.rows = self.staged["rows"]
        self.entries = self.staged["months"]
        if self.run.resumed and self._is_overtaken():
            raise RuntimeError(
                f"{level} was published to since the run in {self.run.folder} was staged, and finishing that run would "
                "undo the newer one. Set its folder aside and start again."
            )

    def _is_overtaken(self) -> bool:
        is_later = F.col("run_id") >= self.entries.agg(F.max("run_id")).scalar()
        other_entries = self.store.own_entries().filter(
            (F.col("level") == self.level) & (F.col("page") != self.run.attempt)
        )
        return not other_entries.filter(is_later).isEmpty()

    def _with_ledger(self, tables: Tables) -> Tables:
        """Assign the run ID and stage its ledger partition's existing entries, which a failed overwrite could lose."""
        ledger = self.store.ledger.read()
        run_id = (ledger.agg(F.max("run_id")).first()[0] or 0) + 1
        volume = f"{self.level}-{run_id // RUNS_PER_VOLUME}"
        run_metadata = {
            "level": F.lit(self.level),
            "run_id": F.lit(run_id).cast("long"),
            "volume": F.lit(volume),
        }
        months = (
            tables["months"]
            .select("site", "month", "last_time")
            .withColumns(run_metadata)
        )
        return {
            **tables,
            "months": months,
            "earlier_pages": ledger.filter(F.col("volume") == volume),
        }

    def write_months(self) -> None:
        """Overwrite the staged months' partitions in the stored series."""
        if self.level == "L0":
            self.store.l0.replace(
                round_values(
                    self.rows, self.store.analyzer.l0_columns, self.store.places
                )
            )
        else:
            self.store.l1.replace(self.rows)

    def complete(self, exporter: Exporter | None = None) -> "Publication":
        """Write the months, their text exports and reports, and the rejected lines, then commit the ledger entries."""
        store = self.store
        staged = self.staged
        page = F.lit(self.run.attempt)
        writes = [self.write_months]
        if exporter:
            writes.append(partial(exporter.write_series, self.rows, self.level))
            if self.level == "L0" or exporter.l1_reports:
                writes.append(partial(exporter.write_reports, self.rows, self.level))
        if "quarantine" in staged:
            rejected = staged["quarantine"].withColumn("page", page)
            writes.append(
                partial(
                    store.quarantine.replace,
                    rejected.to(StructType.fromDDL(store.quarantine.schema)),
                )
            )
        if "logs" in staged:
            writes.append(partial(store.logs.replace, staged["logs"]))
        run_concurrently(store.spark, *writes)
        store.ledger.replace(
            staged["earlier_pages"].unionByName(
                self.entries.drop("month").withColumn("page", page)
            )
        )
        self.run.finish()
        return self
