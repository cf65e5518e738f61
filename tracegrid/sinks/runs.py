"""Restartable, idempotent table rewrites.

Parquet cannot commit two tables atomically, and merging new rows into existing ones twice would double-count them in
means and counts. A run therefore *stages* all of its output first. After that it only copies the staged rows to their
target tables, which is idempotent. The run directory records its progress::

    attempt-<id>/<table>/     staged tables
    attempt-<id>/_STAGED      staging is complete; an attempt without this marker is ignored
    _DONE                     all target tables have been written

Concurrent runs must not write to the same table.
"""

import posixpath
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tracegrid.session import run_concurrently
from tracegrid.storage import Location, OwnedFolder, save, scratch_scope

Tables = Mapping[str, DataFrame]

_STAGED_MARKER = "_STAGED"
_DONE_MARKER = "_DONE"


class Run:
    """A rewrite, identified by its directory, that takes effect exactly once regardless of restarts.

    Attributes:
        attempt: Name of the attempt that staged the run's tables, unique across all runs.
        resumed: Whether that attempt was made by an earlier process or instance.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.attempt: str | None = None
        self.resumed = False
        self._own_attempt: OwnedFolder | None = None

    @classmethod
    def next_in(cls, spark: SparkSession, parent_dir: str) -> "Run":
        """Return the latest numbered run in ``parent_dir`` if it is unfinished, otherwise a new run."""
        latest_id = max(
            (
                int(name)
                for name in Location(spark, parent_dir).children()
                if name.isdigit()
            ),
            default=1,
        )
        run = cls(spark, f"{parent_dir}/{latest_id}")
        return cls(spark, f"{parent_dir}/{latest_id + 1}") if run.is_done() else run

    def is_done(self) -> bool:
        """Return whether the run has finished."""
        return Location(self.spark, f"{self.folder}/{_DONE_MARKER}").exists()

    def stage(self, build_tables: Callable[[], Tables]) -> Tables:
        """Return the staged tables, calling ``build_tables`` only if no earlier attempt finished staging them."""
        for previous_attempt in Location(self.spark, self.folder).children():
            folder = f"{self.folder}/{previous_attempt}"
            names = Location(self.spark, folder).children()
            if _STAGED_MARKER in names:
                self.attempt, self.resumed = previous_attempt, True
                return {
                    name: self.spark.read.parquet(f"{folder}/{name}")
                    for name in names
                    if name != _STAGED_MARKER
                }

        attempt_dir = OwnedFolder(self.spark, self.folder, "attempt")
        try:
            staged_tables = self._save(build_tables, attempt_dir.path)
        except Exception:
            attempt_dir.remove()
            raise
        Location(self.spark, f"{attempt_dir.path}/{_STAGED_MARKER}").touch()
        self._own_attempt, self.attempt = attempt_dir, posixpath.basename(
            attempt_dir.path
        )
        return staged_tables

    def _save(self, build_tables: Callable[[], Tables], folder: str) -> Tables:
        with scratch_scope():
            tables = build_tables()
            writes = (
                partial(save, df, f"{folder}/{name}") for name, df in tables.items()
            )
            return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def finish(self) -> None:
        """Mark the run as done. Tables staged by this instance remain readable until the application exits."""
        Location(self.spark, f"{self.folder}/{_DONE_MARKER}").touch()
        if self._own_attempt:
            self._own_attempt.remove_at_exit()

    def discard_staged(self) -> None:
        """Delete this instance's staged tables if the run is done. Long-running jobs cannot rely on cleanup at exit."""
        if self._own_attempt and self.is_done():
            self._own_attempt.remove()
