"""Scratch copies of a dataset's files and stored state, for jobs that read directories or modify a store."""

from pyspark.sql import DataFrame

from tracegrid.plans.publish import Store
from tracegrid.session import run_concurrently
from tracegrid.sinks.archive import unpack_logs, unpack_published
from tracegrid.sinks.exports import Exporter, AnnotatedFileWriter
from tracegrid.sources.tables import Dataset
from tracegrid.storage import create_scratch_folder


class QueryContext(Dataset):
    """A dataset that also provides scratch directories, stores and exporters for running queries."""

    def workspace(self, purpose: str) -> str:
        """Create an empty scratch directory and return its path."""
        return create_scratch_folder(self.spark, purpose)

    def log_tree(self) -> str:
        """Unpack ``raw_logs`` into files in a scratch directory and return its path."""
        log_dir = self.workspace("logs")
        unpack_logs(self["raw_logs"], log_dir)
        return log_dir

    def published_tree(self) -> str:
        """Unpack ``published_lines`` into files in a scratch directory and return its path."""
        published_dir = self.workspace("published")
        unpack_published(self["published_lines"], published_dir)
        return published_dir

    def store(self, **tables: DataFrame) -> Store:
        """Create a scratch store seeded with the given ``l0``, ``l1`` and ``ledger`` tables."""
        store = Store(self.spark, self.workspace("store"))
        store.adopt(**tables)
        return store

    def log_tree_and_store(self, **tables: DataFrame) -> tuple[str, Store]:
        """Run :meth:`log_tree` and :meth:`store` concurrently and return both results."""
        log_dir, store = run_concurrently(
            self.spark, self.log_tree, lambda: self.store(**tables)
        )
        return log_dir, store

    def letterhead(self) -> AnnotatedFileWriter:
        """Create a file writer that builds its metadata headers from ``site_descriptions``."""
        return AnnotatedFileWriter(self["site_descriptions"])

    def exporter(self) -> Exporter:
        """Create an exporter that writes to a new scratch directory."""
        return Exporter(
            self.workspace("exports"), self.letterhead(), self["site_variables"]
        )
