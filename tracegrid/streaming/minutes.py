"""Live tables built from the stream of published L0 minutes, which contains each minute exactly once.

A live micro-batch falls within a single month, so the tables are partitioned by month and by a hash ``bucket`` of the
site. A batch with many sites is then written in parallel, while one with few sites leaves most files untouched.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegrid.analysis.pollution import HIGH_CO
from tracegrid.functions.clock import (
    DAY,
    HOUR,
    MINUTES_PER_DAY,
    floor_time,
    month_of,
    period_index,
)
from tracegrid.operators.blocks import BLOCK_COLUMN, with_preceding_aggregates
from tracegrid.operators.merge import MONTH_KEY, with_month
from tracegrid.operators.missing import (
    select_gas_report,
    count_present_per_day,
    to_missing_counts,
)
from tracegrid.operators.rollup import null_below_min_count, with_min_counts
from tracegrid.sinks.tables import Table
from tracegrid.sources.tables import double_columns_ddl
from tracegrid.storage import materialize
from tracegrid.streaming.live import LiveTable
from tracegrid.variables import CO, GASES, DEFAULT_ANALYZER

SITE_BUCKETS = 16
_PARTITION_COLUMNS = ["month", "bucket"]

# Sentinel month partition for each site's latest alert, the only one that can still change.
_LATEST = "latest"


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "bucket", F.pmod(F.xxhash64("site"), F.lit(SITE_BUCKETS)).cast("int")
    )


def _bucketed_table(live_table: LiveTable, schema: str, time_column: str) -> Table:
    return Table(
        live_table.spark,
        f"{live_table.folder}/table",
        f"{schema}, month string, bucket int",
        _PARTITION_COLUMNS,
        ["site", time_column],
    )


@dataclass(frozen=True)
class LiveHours(LiveTable):
    """Hourly means, null below a minimum count. Sums and counts are also stored so later minutes can fill them in."""

    thresholds: DataFrame

    @property
    def table(self) -> Table:
        totals_ddl = ", ".join(
            f"{name}_sum double, {name}_count bigint"
            for name in DEFAULT_ANALYZER.l1_columns
        )
        schema = f"site string, hour_start timestamp_ntz, minutes bigint, {double_columns_ddl(DEFAULT_ANALYZER.l1_columns)}, {totals_ddl}"
        return _bucketed_table(self, schema, "hour_start")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hour_start = floor_time("local_time", HOUR).alias("hour_start")
        return with_month(stream_df).select(
            "site", "month", hour_start, *DEFAULT_ANALYZER.l1_columns
        )

    def merge(self, batch_df: DataFrame) -> DataFrame:
        group_keys = [*MONTH_KEY, "hour_start"]
        columns = DEFAULT_ANALYZER.l1_columns
        agg_exprs = {"minutes": F.count("*")}
        for name in columns:
            agg_exprs |= {f"{name}_sum": F.sum(name), f"{name}_count": F.count(name)}
        incoming_df = batch_df.groupBy(*group_keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        combined_df = (
            self.table.read_partitions(_with_bucket(batch_df))
            .select(*incoming_df.columns)
            .unionByName(incoming_df)
        )
        hourly_df = combined_df.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in agg_exprs)
        )
        means = {name: F.try_divide(f"{name}_sum", f"{name}_count") for name in columns}
        return with_min_counts(
            _with_bucket(hourly_df),
            self.thresholds,
            DEFAULT_ANALYZER.l1_variables,
            freq=60,
        ).withColumns(
            {
                name: null_below_min_count(mean, f"{name}_count", f"{name}_minimum")
                for name, mean in means.items()
            }
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "site", "hour_start", "minutes", *DEFAULT_ANALYZER.l1_columns
        )


class LiveMissingReport(LiveTable):
    """Missing-minute counts per site, day and gas, including the days of a month that have no data."""

    @property
    def table(self) -> Table:
        counts_ddl = ", ".join(f"{gas.avg} bigint" for gas in GASES)
        return _bucketed_table(self, f"site string, day date, {counts_ddl}", "day")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_month(
            stream_df.select("site", "local_time", *(gas.avg for gas in GASES))
        )

    def merge(self, batch_df: DataFrame) -> DataFrame:
        columns = [gas.avg for gas in GASES]
        existing_df = self.table.read_partitions(_with_bucket(batch_df)).drop("bucket")
        present_counts_df = existing_df.withColumns(
            {name: MINUTES_PER_DAY - F.col(name) for name in columns}
        )
        grouped_by_day = present_counts_df.unionByName(
            count_present_per_day(batch_df, columns)
        ).groupBy(*MONTH_KEY, "day")
        return _with_bucket(
            to_missing_counts(
                grouped_by_day.agg(*(F.sum(name).alias(name) for name in columns)),
                MONTH_KEY,
                columns,
            )
        )

    def read(self) -> DataFrame:
        return select_gas_report(self.table.read())


@dataclass(frozen=True)
class LiveAlerts(LiveTable):
    """High-CO alerts with hysteresis: they open above one threshold and close below a lower one to prevent flapping.

    Batches must arrive in event-time order, but rows within a batch may be unordered. Each site's latest alert is
    stored in a separate partition, so a batch can find the open alerts without scanning history.
    """

    open_above: float = HIGH_CO
    close_below: float = 0.25

    @property
    def table(self) -> Table:
        schema = "site string, opened_at timestamp_ntz, closed_at timestamp_ntz, minutes bigint, peak_co double"
        return _bucketed_table(self, schema, "opened_at")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna(subset=CO.avg).select(
            "site", "local_time", CO.avg, F.lit(1).alias("minutes")
        )

    def merge(self, batch_df: DataFrame) -> DataFrame:
        is_open = F.col("closed_at").isNull()
        latest_df = self.table.read_partitions(
            _with_bucket(batch_df).withColumn("month", F.lit(_LATEST))
        ).drop(*_PARTITION_COLUMNS)
        # Add each open alert to the batch as a single high-CO row that carries its accumulated minute count.
        open_alerts_df = latest_df.filter(is_open).select(
            "site", "opened_at", "peak_co", "minutes"
        )
        minutes_df = open_alerts_df.toDF(*batch_df.columns).unionByName(batch_df)
        alerts_df = materialize(
            latest_df.filter(~is_open).unionByName(self._alerts(minutes_df)), "alerts"
        )

        max_opened_df = alerts_df.groupBy("site").agg(
            F.max("opened_at").alias("newest")
        )
        month = F.when(F.col("opened_at") == F.col("newest"), _LATEST).otherwise(
            month_of("opened_at")
        )
        updates_df = (
            _with_bucket(alerts_df.join(max_opened_df, "site"))
            .withColumn("month", month)
            .drop("newest")
        )
        return self.table.read_partitions(
            updates_df.filter(F.col("month") != _LATEST)
        ).unionByName(updates_df)

    def _alerts(self, minutes_df: DataFrame) -> DataFrame:
        """Group minutes into alerts. An alert is already open if the last high minute came after the last low one."""
        local_time = F.col("local_time")
        is_high = F.col(CO.avg) > self.open_above
        is_low = F.col(CO.avg) < self.close_below
        aggregates = {
            "last_high": (F.max, F.when(is_high, local_time)),
            "last_low": (F.max, F.when(is_low, local_time)),
        }
        minutes_df = with_preceding_aggregates(
            minutes_df.withColumn(BLOCK_COLUMN, period_index(local_time, DAY)),
            ["site"],
            ["local_time"],
            **aggregates,
        )
        was_open = F.coalesce(
            F.col("last_high") > F.col("last_low"), F.col("last_high").isNotNull()
        )
        alert_start = F.when(~was_open, local_time)
        alert_minutes_df = with_preceding_aggregates(
            minutes_df.filter(was_open | is_high),
            ["site"],
            ["local_time"],
            opened=(F.max, alert_start),
        )
        return alert_minutes_df.groupBy(
            "site", F.coalesce(alert_start, "opened").alias("opened_at")
        ).agg(
            F.max(F.when(is_low, local_time)).alias("closed_at"),
            F.sum(F.when(~is_low, F.col("minutes"))).alias("minutes"),
            F.max(CO.avg).alias("peak_co"),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(*_PARTITION_COLUMNS)
