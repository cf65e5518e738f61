"""Determine which log files an incremental run needs to read.

The store tracks every fully ingested log. All months covered by such a log are already stored, and a stored month
accepts no data from before the checkpoint, so an unchanged log that ends before the checkpoint can be skipped.
"""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegrid.functions.clock import MINUTE, floor_time
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.operators.marks import get_checkpoints
from tracegrid.plans.publish import Store
from tracegrid.sources.text import with_path_columns

_FILE_VERSION_KEY = ["location", "size", "modified"]


class ProcessedLogIndex:
    """Index of ingested logs. Logs parsed with different ``date_formats`` or ``skip_lines`` count as unprocessed."""

    def __init__(self, store: Store) -> None:
        self._store = store
        parser_settings = repr((store.analyzer.date_formats, store.analyzer.skip_lines))
        self._parsing = sha256(parser_settings.encode()).hexdigest()[:12]
        self._known = store.logs.read().filter(F.col("parsing") == self._parsing)

    def worth_opening(self, listing: DataFrame) -> DataFrame:
        """Return the listed logs that are new, have changed, or have data at or after their site's checkpoint.

        A site's latest log is always included because its last timestamp determines where the minute grid ends.
        """
        latest = self._known.groupBy("site").agg(
            floor_time(F.max("newest"), MINUTE).alias("latest")
        )
        bounds = latest.join(get_checkpoints(self._store.ledger.read(), "L0"), "site")
        can_skip = (F.col("newest") < F.col("mark")) & (
            F.col("newest") < F.col("latest")
        )
        return listing.join(
            self._known.join(broadcast_if_small(bounds), "site").filter(can_skip),
            _FILE_VERSION_KEY,
            "left_anti",
        )

    def after_reading(self, opened_logs: DataFrame, end_times: DataFrame) -> DataFrame:
        """Return the full index with ``opened_logs`` upserted, given their ``(site, source_file, newest)`` rows."""
        updates = with_path_columns(opened_logs).join(
            end_times.withColumnRenamed("source_file", "path"), ["site", "path"]
        )
        updates = updates.withColumn("parsing", F.lit(self._parsing)).select(
            *self._known.columns
        )
        return self._known.join(opened_logs, "location", "left_anti").unionByName(
            updates
        )
