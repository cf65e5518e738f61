"""Streaming queries. Each replays a full table in several batches, stopping and restarting the job after each one."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tracegrid.operators.samples import READ_ORDER
from tracegrid.plans.ingest import Landing
from tracegrid.plans.receipts import summarize_all_runs
from tracegrid.queries.trial import QueryContext
from tracegrid.sources.text import FileTree
from tracegrid.streaming.live import LiveTable
from tracegrid.streaming.logs import LivePublisher, start_landing
from tracegrid.streaming.minutes import LiveAlerts, LiveHours, LiveMissingReport
from tracegrid.streaming.replay import replay_logs, replay_table
from tracegrid.streaming.samples import (
    LiveMinutes,
    LiveSamples,
    LiveSessions,
    LiveStatus,
)
from tracegrid.streaming.watch import LogWatcher
from tracegrid.variables import CO, GASES, GASES_ONLY_ANALYZER, DEFAULT_ANALYZER

_GAS_SAMPLE_COLUMNS = (*READ_ORDER, "species", *GASES_ONLY_ANALYZER.readings)


def _create_log_watcher(ctx: QueryContext) -> LogWatcher:
    return LogWatcher(
        FileTree(ctx.spark, ctx.workspace("inbox")), ctx.workspace("journal")
    )


def _run_sample_stream(
    ctx: QueryContext, live_table: LiveTable, *columns: str
) -> DataFrame:
    samples_df = ctx["raw_samples"].select("site", "utc_time", "arrived_at", *columns)
    replay_table(samples_df, "arrived_at", live_table.start)
    return live_table.read()


def _run_minute_stream(
    ctx: QueryContext, live_table: LiveTable, *columns: str
) -> DataFrame:
    minutes_df = ctx["l0_minutes"].select("site", "local_time", *columns)
    replay_table(minutes_df, "local_time", live_table.start)
    return live_table.read()


def stream_ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each log file exactly once as it arrives; a final run with no new files adds no rows."""
    ctx = QueryContext(spark, data_dir)
    work_dir = ctx.workspace("live-landing")
    landing = Landing(spark, f"{work_dir}/landing")
    start_ingest = partial(
        start_landing, landing=landing, checkpoint=f"{work_dir}/checkpoint"
    )
    watcher = _create_log_watcher(ctx)
    replay_logs(ctx["raw_logs"], watcher, start_ingest)
    start_ingest(watcher.lines()).awaitTermination()
    return landing.samples()


def stream_l0_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish L0 after every batch of logs and summarize each month written.

    ``publications`` counts the writes to the month, and ``dropped`` counts its late samples rejected by the watermark.
    """
    ctx = QueryContext(spark, data_dir)
    store = ctx.store(l0=ctx["l0_minutes"], ledger=ctx["ledger"])
    publisher = LivePublisher(
        ctx.workspace("live-l0"), ctx.network(), store, ctx.exporter()
    )
    replay_logs(ctx["raw_logs"], _create_log_watcher(ctx), publisher.start)
    return summarize_all_runs(store)


def stream_dedup_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate samples by site and timestamp, handling redelivered lines and out-of-order files."""
    ctx = QueryContext(spark, data_dir)
    live_table = LiveSamples(spark, ctx.workspace("live-samples"))
    return _run_sample_stream(
        ctx, live_table, *_GAS_SAMPLE_COLUMNS, *DEFAULT_ANALYZER.auxiliary_columns
    )


def stream_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the thresholded minute series, updating it when late or duplicate readings arrive."""
    ctx = QueryContext(spark, data_dir)
    return _run_sample_stream(
        ctx,
        LiveMinutes(spark, ctx.workspace("live-minutes"), ctx["sites"]),
        *_GAS_SAMPLE_COLUMNS,
    )


def stream_recording_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each analyzer's samples into continuous recording periods."""
    ctx = QueryContext(spark, data_dir)
    return _run_sample_stream(ctx, LiveSessions(spark, ctx.workspace("live-sessions")))


def stream_site_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest valid reading per site and gas."""
    ctx = QueryContext(spark, data_dir)
    return _run_sample_stream(
        ctx, LiveStatus(spark, ctx.workspace("live-status")), *_GAS_SAMPLE_COLUMNS
    )


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the thresholded hourly means as minutes are published."""
    ctx = QueryContext(spark, data_dir)
    live_table = LiveHours(spark, ctx.workspace("live-hours"), ctx["thresholds"])
    return _run_minute_stream(ctx, live_table, *DEFAULT_ANALYZER.l1_columns)


def stream_daily_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily missing-data report as minutes are published."""
    ctx = QueryContext(spark, data_dir)
    return _run_minute_stream(
        ctx,
        LiveMissingReport(spark, ctx.workspace("live-report")),
        *(gas.avg for gas in GASES),
    )


def stream_co_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and clear high-CO alerts as minutes arrive."""
    ctx = QueryContext(spark, data_dir)
    return _run_minute_stream(
        ctx, LiveAlerts(spark, ctx.workspace("live-alerts")), CO.avg
    )
