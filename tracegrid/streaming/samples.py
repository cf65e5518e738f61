"""Live tables built from the stream of samples in the landing zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegrid.functions.clock import (
    DAY,
    MINUTE,
    day_of,
    duration,
    floor_time,
    to_microseconds,
    month_of,
    period_index,
)
from tracegrid.functions.numbers import null_if_missing
from tracegrid.operators.blocks import BLOCK_COLUMN, with_preceding_aggregates
from tracegrid.operators.merge import MONTH_KEY, with_month
from tracegrid.operators.minutes import compute_minute_means
from tracegrid.operators.reshape import select_per_gas
from tracegrid.operators.samples import (
    READ_ORDER,
    deduplicate_by_time,
    fresh_reading,
    with_local_time,
    mask_readings,
    filter_valid_time,
)
from tracegrid.session import run_concurrently
from tracegrid.sinks.tables import Table
from tracegrid.sources.tables import double_columns_ddl
from tracegrid.streaming.live import LiveTable
from tracegrid.variables import GASES_ONLY_ANALYZER, DEFAULT_ANALYZER

_SAMPLE_KEY_SCHEMA = (
    "site string, utc_time timestamp_ntz, source_file string, line_no bigint"
)
_DAY_KEY_COLUMNS = ("day", "site")


class LiveSamples(LiveTable):
    """Samples deduplicated by site and time, keeping the first by file and line number regardless of arrival order."""

    @property
    def table(self) -> Table:
        schema = f"{_SAMPLE_KEY_SCHEMA}, species int, {double_columns_ddl(DEFAULT_ANALYZER.readings)}, day date"
        return Table(
            self.spark,
            f"{self.folder}/table",
            schema,
            _DAY_KEY_COLUMNS,
            ["utc_time"],
            unbounded=True,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        readings = (
            null_if_missing(name).alias(name) for name in DEFAULT_ANALYZER.readings
        )
        day = day_of("utc_time").alias("day")
        return filter_valid_time(stream_df).select(
            "site", "utc_time", *READ_ORDER, "species", *readings, day
        )

    def merge(self, batch_df: DataFrame) -> DataFrame:
        return deduplicate_by_time(
            self.table.read_partitions(batch_df).unionByName(batch_df)
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("day")


@dataclass(frozen=True)
class LiveMinutes(LiveTable):
    """Means for each minute that has samples, null below the minimum sample count.

    A late reading may replace one that was already averaged, so the deduplicated samples are also stored, in
    ``<folder>/samples``. Both tables are partitioned by local day and site, and the means of each affected partition
    are recomputed from its samples.
    """

    sites: DataFrame

    @property
    def table(self) -> Table:
        schema = f"site string, local_time timestamp_ntz, samples bigint, {double_columns_ddl(GASES_ONLY_ANALYZER.l0_columns)}, day date"
        return Table(
            self.spark, f"{self.folder}/table", schema, _DAY_KEY_COLUMNS, ["local_time"]
        )

    @property
    def samples(self) -> Table:
        """The table of deduplicated samples."""
        schema = f"{_SAMPLE_KEY_SCHEMA}, {double_columns_ddl(GASES_ONLY_ANALYZER.readings)}, day date"
        return Table(
            self.spark,
            f"{self.folder}/samples",
            schema,
            _DAY_KEY_COLUMNS,
            ["utc_time"],
            unbounded=True,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        samples_df = with_local_time(
            mask_readings(filter_valid_time(stream_df)), self.sites
        )
        return samples_df.select(
            "site",
            "utc_time",
            *READ_ORDER,
            *GASES_ONLY_ANALYZER.readings,
            day_of("local_time").alias("day"),
        )

    def merge(self, batch_df: DataFrame) -> DataFrame:
        return deduplicate_by_time(
            self.samples.read_partitions(batch_df).unionByName(batch_df)
        )

    def store(self, merged_df: DataFrame) -> None:
        samples_df = with_local_time(merged_df, self.sites).withColumn(
            "minute", floor_time("local_time", MINUTE)
        )
        minutes_df = compute_minute_means(samples_df, self.sites).withColumn(
            "day", day_of("local_time")
        )
        run_concurrently(
            self.spark,
            lambda: self.samples.replace(merged_df),
            lambda: self.table.replace(minutes_df),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("day")


@dataclass(frozen=True)
class LiveSessions(LiveTable):
    """Continuous recording sessions per analyzer. A late file that fills a gap merges the adjacent sessions.

    Stored sessions are split at UTC month boundaries, so a batch overwrites only the months that its samples fall in.
    Segments near those boundaries are merged on read.
    """

    max_gap: int = 60

    @property
    def table(self) -> Table:
        schema = "site string, start_time timestamp_ntz, end_time timestamp_ntz, sample_rows bigint, month string"
        return Table(
            self.spark,
            f"{self.folder}/table",
            schema,
            ["month", "site"],
            ["start_time"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_month(
            filter_valid_time(stream_df).select("site", "utc_time"), "utc_time"
        )

    def merge(self, batch_df: DataFrame) -> DataFrame:
        # Samples in the same max_gap window always share a session, so pre-aggregate them to reduce the shuffle.
        incoming_df = batch_df.groupBy(
            *MONTH_KEY, period_index("utc_time", self.max_gap).alias("period")
        ).agg(
            F.min("utc_time").alias("start_time"),
            F.max("utc_time").alias("end_time"),
            F.count("*").alias("sample_rows"),
        )
        return self._joined(
            self.table.read_partitions(batch_df).unionByName(
                incoming_df.drop("period")
            ),
            MONTH_KEY,
        )

    def read(self) -> DataFrame:
        gap = duration(self.max_gap)
        segments_df = self.table.read()
        is_near_boundary = month_of(F.col("start_time") - gap) != month_of(
            F.col("end_time") + gap
        )
        return (
            segments_df.filter(~is_near_boundary)
            .drop("month")
            .unionByName(self._joined(segments_df.filter(is_near_boundary), ["site"]))
        )

    def _joined(self, intervals_df: DataFrame, keys: list[str]) -> DataFrame:
        """Merge intervals that overlap or are at most ``max_gap`` seconds apart."""
        intervals_df = intervals_df.withColumn(
            BLOCK_COLUMN, period_index("start_time", DAY)
        )
        running_max_df = with_preceding_aggregates(
            intervals_df, keys, ["start_time"], reach=(F.max, "end_time")
        )
        is_continuation = F.col("start_time") - F.col("reach") <= duration(self.max_gap)
        session_start = F.when(is_continuation, None).otherwise(F.col("start_time"))
        flagged_df = running_max_df.withColumns(
            {"opening": session_start, "follows": session_start.isNull()}
        )
        sessionized_df = with_preceding_aggregates(
            flagged_df, keys, ["start_time", "follows"], opened=(F.max, "opening")
        )
        grouped_by_session = sessionized_df.groupBy(
            *keys, F.coalesce("opening", "opened").alias("start_time")
        )
        return grouped_by_session.agg(
            F.max("end_time").alias("end_time"),
            F.sum("sample_rows").alias("sample_rows"),
        )


class LiveStatus(LiveTable):
    """The latest valid reading for each site and gas.

    State is bounded at one row per site and gas, so this uses a standard streaming aggregation.
    """

    output_mode = "complete"

    @property
    def table(self) -> Table:
        schema = "site string, gas string, latest_time timestamp_ntz, value double"
        return Table(self.spark, f"{self.folder}/table", schema, ["gas"], ["site"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        id_columns = ["site", "utc_time", *READ_ORDER]
        readings_df = select_per_gas(
            filter_valid_time(stream_df),
            id_columns,
            lambda gas: {"value": fresh_reading(gas)},
        ).dropna(subset="value")
        newest_first = F.struct(
            (-to_microseconds("utc_time")).alias("age"),
            *READ_ORDER,
            "utc_time",
            "value",
        )
        latest_df = readings_df.groupBy("site", "gas").agg(
            F.min(newest_first).alias("latest")
        )
        return latest_df.select(
            "site", "gas", F.col("latest.utc_time").alias("latest_time"), "latest.value"
        )

    def merge(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Each batch holds the complete result, so it needs no staging. Always evaluate it so Spark commits the state.
        self.table.replace(self.merge(batch_df))
