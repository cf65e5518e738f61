"""Tests for incremental publication: checkpoints, overlaps, backfills, and recovery from interrupted runs."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.rows import (
    time_at,
    make_co2_samples,
    minute,
    network,
    corrupt_file,
    table,
    values,
)
from tracegrid.plans import publish
from tracegrid.plans.l1 import append_minutes, run_l1, stage_due_months
from tracegrid.plans.publish import Publication, Store

JULY = datetime(2019, 7, 1)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Return a store with three August minutes for site s0, checkpointed at the second, and one minute for site s1."""
    store = Store(spark, str(tmp_path / "store"))
    minutes = [
        minute(time_at(offset), co2_avg=co2)
        for offset, co2 in enumerate([400.0, 410.0, None])
    ]
    store.adopt(
        l0=table("l0_minutes", [*minutes, minute(time_at(), "s1", co2_avg=1.0)]),
        ledger=table(
            "ledger", [("s0", "L0", time_at(1), 7), ("s1", "L0", time_at(), 7)]
        ),
    )
    return store


def make_new_samples():
    return table(
        "raw_samples",
        [
            row
            for offset in range(4)
            for row in make_co2_samples(time_at(offset), 412.00004)
        ],
    )


def read_co2_values(store: Store, site: str = "s0") -> list:
    return [
        co2
        for _, co2 in values(
            store.l0.read().filter(f"site = '{site}'"), "local_time", "co2_avg"
        )
    ]


def assert_published_once(store: Store) -> None:
    assert read_co2_values(store) == [400.0, 411.0, 412.0, 412.0]
    assert values(store.ledger.read().filter("site = 's0'"), "last_time", "run_id") == [
        (time_at(1), 7),
        (time_at(3), 8),
    ]


def test_l1_output_is_idempotent_after_interruption_and_rerun(store: Store):
    thresholds = table("thresholds")
    store.adopt(
        l1=table(
            "l1_stored",
            [
                {**minute(time_at(days=9), site, co2_avg=9.0), "freq": 60}
                for site in ("s0", "s1")
            ],
        )
    )
    stage_due_months(store, thresholds, ["s0"]).write_months()
    for _ in range(2):
        run_l1(store, thresholds, sites=["s0"])
        assert values(store.l1.read().filter("freq = 60"), "site", "co2_avg") == [
            ("s0", 405.0),
            ("s1", 9.0),
        ]
    assert (
        values(store.own_entries(), "site", "level", "last_time")
        == [("s0", "L1", time_at(2))] * 2
    )


def test_append_duplicates_minute_at_checkpoint(store: Store):
    append_minutes(
        table(
            "l0_minutes",
            [minute(time_at(0), co2_avg=1.0), minute(time_at(1), co2_avg=1.0)],
        ),
        store,
    )
    append_minutes(
        table(
            "l0_minutes", [minute(time_at(offset), co2_avg=2.0) for offset in range(3)]
        ),
        store,
    )
    assert values(store.l1.read(), "local_time", "co2_avg") == [
        (time_at(0), 1.0),
        (time_at(1), 1.0),
        (time_at(1), 2.0),
        (time_at(2), 2.0),
    ]
    assert values(store.own_entries(), "last_time") == [time_at(1), time_at(2)]


def test_l1_prunes_month_partitions_that_are_not_due(
    spark: SparkSession, tmp_path: Path
):
    store = Store(spark, str(tmp_path))
    ledger = table("ledger", [("s0", level, time_at(), 1) for level in ("L0", "L1")])
    store.adopt(
        l0=table(
            "l0_minutes", [minute(JULY, co2_avg=1.0), minute(time_at(), co2_avg=2.0)]
        ),
        ledger=ledger,
    )
    corrupt_file(next(Path(store.l0.path, "site=s0/month=2019-07").glob("*.parquet")))
    assert values(run_l1(store, table("thresholds")).entries, "month") == ["2019-08"]


def test_ledger_compaction_preserves_history(
    spark: SparkSession, tmp_path: Path, monkeypatch
):
    monkeypatch.setattr(publish, "RUNS_PER_VOLUME", 4)
    store = Store(spark, str(tmp_path))
    for i in range(5):
        months = table(
            "site string, month string, last_time timestamp_ntz",
            [("s0", "2019-08", time_at(i))],
        )
        Publication(
            store, "L0", lambda: {"rows": store.l0.read(), "months": months}
        ).complete()
    assert values(store.ledger.read(), "last_time", "run_id") == [
        (time_at(i), i + 1) for i in range(5)
    ]
    assert len(store.ledger.read().inputFiles()) == 2
