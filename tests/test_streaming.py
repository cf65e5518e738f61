"""Tests for streaming: late data, batch boundaries, restarts and replayed batches."""

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.rows import (
    time_at,
    make_co2_samples,
    minute,
    network,
    sample,
    corrupt_file,
    table,
    values,
    write_file,
    write_log,
)
from tracegrid.functions.clock import floor_time
from tracegrid.operators.blocks import split_into_periods
from tracegrid.operators.merge import REASON_BEFORE_CHECKPOINT
from tracegrid.plans.publish import Store
from tracegrid.plans.receipts import summarize_all_runs
from tracegrid.queries.files import ingest_raw_logs
from tracegrid.sinks.runs import Run
from tracegrid.sources.text import FileTree
from tracegrid.streaming.live import LiveTable
from tracegrid.streaming.logs import LivePublisher
from tracegrid.streaming.minutes import LiveAlerts, LiveHours, LiveMissingReport
from tracegrid.streaming.samples import LiveMinutes, LiveSessions
from tracegrid.streaming.watch import LogWatcher


def apply_batch(
    live_table: LiveTable, schema: str, batch_id: int, rows: list[dict]
) -> None:
    live_table.apply(live_table.prepare(table(schema, rows)), batch_id)


def make_log_watch(spark: SparkSession, base_dir: Path, **options) -> LogWatcher:
    return LogWatcher(
        FileTree(spark, str(base_dir / "logs")), str(base_dir / "journal"), **options
    )


def list_stored_files(live_table: LiveTable) -> set[Path]:
    return set(Path(live_table.table.path).rglob("*.parquet"))


def test_late_duplicate_that_sorts_first_updates_only_its_minute(
    spark: SparkSession, tmp_path: Path
):
    live_table = LiveMinutes(spark, str(tmp_path), network().sites)
    apply_batch(
        live_table,
        "raw_samples",
        0,
        make_co2_samples(time_at(0), 400.0, file="b.dat")
        + make_co2_samples(time_at(1), 400.0, file="b.dat"),
    )
    late_rows = [
        sample(time_at(), file="a.dat", co2_dry=430.0),
        sample(time_at(0, 1), file="c.dat", co2_dry=0.0),
    ]
    apply_batch(live_table, "raw_samples", 1, late_rows)
    assert values(live_table.read(), "local_time", "samples", "co2_avg") == [
        (time_at(0), 30, 401.0),
        (time_at(1), 30, 400.0),
    ]


def test_late_data_merges_adjacent_sessions(spark: SparkSession, tmp_path: Path):
    live_table = LiveSessions(spark, str(tmp_path))
    apply_batch(
        live_table, "raw_samples", 0, [sample(time_at(offset)) for offset in (-1, 1, 3)]
    )
    assert live_table.read().count() == 3
    apply_batch(
        live_table,
        "raw_samples",
        1,
        [sample(time_at(0)), sample(time_at(1)), sample(time_at(1, 59))],
    )
    assert values(live_table.read()) == [
        ("s0", time_at(-1), time_at(1, 59), 5),
        ("s0", time_at(3), time_at(3), 1),
    ]


def test_hourly_mean_is_null_until_late_minutes_meet_min_count(
    spark: SparkSession, tmp_path: Path
):
    live_table = LiveHours(
        spark, str(tmp_path), table("thresholds", [(60, "CO2_Avg", 2)])
    )
    apply_batch(live_table, "l0_minutes", 0, [minute(time_at(30), co2_avg=400.0)])
    assert values(live_table.read(), "minutes", "co2_avg") == [(1, None)]
    apply_batch(
        live_table,
        "l0_minutes",
        1,
        [minute(time_at(0), co2_avg=402.0), minute(time_at(1))],
    )
    assert values(live_table.read(), "minutes", "co2_avg") == [(3, 401.0)]


def test_batch_replay_after_failure_is_idempotent(
    spark: SparkSession, tmp_path: Path, monkeypatch
):
    def raise_connection_error(_: Run) -> None:
        raise ConnectionError

    live_table = LiveMissingReport(spark, str(tmp_path))
    rows = [minute(time_at(0), co2_avg=400.0), minute(time_at(days=2))]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Run, "finish", raise_connection_error)
        apply_batch(live_table, "l0_minutes", 0, rows)
    for _ in range(2):
        apply_batch(live_table, "l0_minutes", 0, rows)
    assert values(live_table.read(), "co2_missing") == [1439, 1440, 1440]


def test_alert_stays_open_across_batches_without_flapping(
    spark: SparkSession, tmp_path: Path
):
    live_table = LiveAlerts(spark, str(tmp_path))
    batches = [
        {-9: 0.4, -8: 0.1, -3: 0.3, -2: 0.31},
        {-1: 0.25, 0: None, 1: 0.5},
        {2: 0.27, 3: 0.24, 4: 0.29, 5: 0.35},
    ]
    for batch_id, co_by_minute in enumerate(batches):
        apply_batch(
            live_table,
            "l0_minutes",
            batch_id,
            [minute(time_at(offset), co_avg=co) for offset, co in co_by_minute.items()],
        )
    alerts = values(live_table.read().drop("site"))
    assert alerts == [
        (time_at(-9), time_at(-8), 1, 0.4),
        (time_at(-2), time_at(3), 4, 0.5),
        (time_at(5), None, 1, 0.35),
    ]


def test_split_into_periods_is_chronological_and_keeps_all_rows():
    df = table("l0_minutes", [minute(time_at(i % 9), f"s{i}") for i in range(27)])
    periods = [
        values(period, "local_time")
        for period in split_into_periods(df, "local_time", 3)
    ]
    assert len(periods) == 3 and all(periods)
    assert [timestamp for period in periods for timestamp in period] == values(
        df, "local_time"
    )


def test_backlog_is_processed_in_bounded_batches_in_arrival_order(
    spark: SparkSession, tmp_path: Path
):
    for i in range(6):
        write_file(tmp_path, f"logs/s0/{5 - i}.dat", f"A\n{i}\n")
        os.utime(tmp_path / f"logs/s0/{5 - i}.dat", (1e9, 1e9 + i))
    batches = []
    writer = (
        make_log_watch(spark, tmp_path, batch_bytes=9)
        .lines()
        .writeStream.trigger(availableNow=True)
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(values(batch_df, "line"))
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert len(batches) == 3 and sum(batches, []) == list("012345")


def test_watcher_skips_known_logs_without_reading_old_journal_files(
    spark: SparkSession, tmp_path: Path, monkeypatch
):
    monkeypatch.setattr("tracegrid.streaming.watch.FILES_PER_VOLUME", 2)
    for i in range(3):
        write_file(tmp_path, f"logs/s0/{i}.dat", "A\n1")
        make_log_watch(spark, tmp_path).announce()
    journal_files = sorted(
        (tmp_path / "journal").glob("*.parquet"), key=os.path.getmtime
    )
    corrupt_file(journal_files[0])
    make_log_watch(spark, tmp_path).announce()
    assert len(journal_files) == 3 and set(
        (tmp_path / "journal").glob("*.parquet")
    ) == set(journal_files)


def test_running_watcher_discovers_new_logs(spark: SparkSession, tmp_path: Path):
    (tmp_path / "logs").mkdir()
    query = make_log_watch(spark, tmp_path).keep_announcing("1 second")
    write_file(tmp_path, "upload/a.dat", "A\n1")
    (tmp_path / "upload").rename(tmp_path / "logs/s0")
    while query.isActive and len(query.recentProgress) < 3:
        time.sleep(0.2)
    query.stop()
    assert values(spark.read.parquet(str(tmp_path / "journal")), "location") == [
        "s0/a.dat"
    ]


def test_backfill_before_checkpoint_is_quarantined_and_counted(
    spark: SparkSession, tmp_path: Path
):
    store = Store(spark, str(tmp_path / "store"))
    store.adopt(ledger=table("ledger", [("s0", "L0", time_at(days=40), 1)]))
    for i in range(2):
        write_log(tmp_path, f"logs/s0/{i}.dat", make_co2_samples(time_at(i), 400.0))
        publisher = LivePublisher(str(tmp_path / "state"), network(), store)
        publisher.start(make_log_watch(spark, tmp_path).lines()).awaitTermination()
    assert values(summarize_all_runs(store), "month", "co2_minutes", "dropped") == [
        ("2019-08", 1, 30)
    ]
    assert set(values(store.quarantine.read(), "source_file", "reason")) == {
        ("s0/1.dat", REASON_BEFORE_CHECKPOINT)
    }


@pytest.mark.parametrize("kind", [LiveHours, LiveMissingReport, LiveAlerts])
def test_batch_rewrites_only_affected_partitions(
    spark: SparkSession, tmp_path: Path, kind: type[LiveTable]
):
    live_table = kind(
        spark, str(tmp_path), *([table("thresholds")] if kind is LiveHours else [])
    )
    apply_batch(
        live_table,
        "l0_minutes",
        0,
        [minute(time_at(), f"s{site}", co_avg=0.5) for site in range(100)],
    )
    initial_files = list_stored_files(live_table)
    apply_batch(live_table, "l0_minutes", 1, [minute(time_at(1), co_avg=0.5)])
    assert len({path.name.split("-")[1] for path in initial_files}) > 3
    assert (
        len(initial_files - list_stored_files(live_table)) == 1
        and live_table.read().count() == 100
    )


def test_old_sessions_are_not_rewritten_and_long_sessions_span_months(
    spark: SparkSession, tmp_path: Path
):
    live_table = LiveSessions(spark, str(tmp_path), max_gap=20 * 86400)
    apply_batch(
        live_table,
        "raw_samples",
        0,
        [sample(time_at(days=day)) for day in (-100, -10, 5, 20)],
    )
    initial_files = list_stored_files(live_table)
    apply_batch(live_table, "raw_samples", 1, [sample(time_at(days=40))])
    assert initial_files < list_stored_files(live_table)
    assert values(live_table.read().drop("site")) == [
        (time_at(days=-100), time_at(days=-100), 1),
        (time_at(days=-10), time_at(days=40), 4),
    ]
