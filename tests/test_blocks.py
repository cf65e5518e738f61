"""Test that block-wise operators match a single pass over the full series for any block boundaries."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import get_physical_plan
from tests.rows import time_at, minute, sample, table, values
from tracegrid import session
from tracegrid.analysis.instrument import allan_deviations, inlet_segments
from tracegrid.analysis.pollution import episodes
from tracegrid.operators.blocks import (
    BLOCK_COLUMN,
    IS_OWN_ROW_COLUMN,
    block_window,
    collapse_runs,
    with_preceding_aggregates,
    with_overlapping_blocks,
)
from tracegrid.operators.fill import interpolate_gaps
from tracegrid.quality.series import spikes, stuck_runs

fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)
series_by_second = st.dictionaries(st.integers(0, 150), st.integers(0, 1), min_size=40)
block_sizes = st.integers(1, 30)


def make_blocked_series(series: dict[int, int], block_size: int) -> DataFrame:
    points = [
        (second + 100, time_at(seconds=second), value, second // block_size)
        for second, value in series.items()
    ]
    rows = [(key, *point) for key in "ab" for point in points]
    return table(
        f"key string, position int, time timestamp_ntz, value int, {BLOCK_COLUMN} int",
        rows,
    )


@fast_settings
@given(series_by_second, block_sizes)
def test_preceding_aggregates_span_all_earlier_blocks(
    series: dict[int, int], block_size: int
):
    result_df = with_preceding_aggregates(
        make_blocked_series(series, block_size),
        ["key"],
        ["time"],
        previous=(F.max, "time"),
        total=(F.sum, "value"),
    )
    seconds = sorted(series)
    expected = [(time_at(seconds=seconds[0]), None, None)] + [
        (
            time_at(seconds=second),
            time_at(seconds=seconds[index]),
            sum(series[other] for other in seconds[: index + 1]),
        )
        for index, second in enumerate(seconds[1:])
    ]
    assert (
        values(result_df.filter("key = 'b'"), "time", "previous", "total") == expected
    )


@fast_settings
@given(series_by_second, block_sizes, st.integers(0, 20), st.integers(0, 20))
def test_overlapping_blocks_cover_every_window_frame(
    series: dict[int, int], block_size: int, before: int, after: int
):
    count = F.count("*").over(
        block_window("key").orderBy("position").rangeBetween(-before, after)
    )
    result_df = (
        with_overlapping_blocks(
            make_blocked_series(series, block_size),
            "position",
            block_size,
            before,
            after,
        )
        .withColumn("count", count)
        .filter(IS_OWN_ROW_COLUMN)
    )
    expected = [
        (
            time_at(seconds=second),
            sum(-before <= other - second <= after for other in series),
        )
        for second in sorted(series)
    ]
    assert values(result_df.filter("key = 'a'"), "time", "count") == expected


@fast_settings
@given(series_by_second, block_sizes, st.integers(1, 12))
def test_collapse_runs_merges_only_adjacent_runs_across_blocks(
    series: dict[int, int], block_size: int, max_gap: int
):
    runs: list[list[int]] = []
    for second in sorted(series):
        if (
            not runs
            or second - runs[-1][-1] > max_gap
            or series[second] != series[runs[-1][-1]]
        ):
            runs.append([])
        runs[-1].append(second)
    result_df = collapse_runs(
        make_blocked_series(series, block_size),
        ["key"],
        "time",
        max_gap,
        {"rows": (F.sum, F.lit(1))},
        same=["value"],
    )
    expected = [
        (time_at(seconds=run[0]), time_at(seconds=run[-1]), len(run)) for run in runs
    ]
    assert (
        values(result_df.filter("key = 'a'"), "start_time", "end_time", "rows")
        == expected
    )


@pytest.mark.parametrize("days", [300, 1200])
def test_interpolated_rows_per_task_stay_bounded_as_series_grows(
    monkeypatch: pytest.MonkeyPatch, days: int
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 60, raising=False)
    boundary_rows = [
        minute(time_at(step, days=day), co2_avg=float(day + step))
        for day in range(days)
        for step in (-1, 1)
    ]
    interpolated_df = interpolate_gaps(table("l0_minutes", boundary_rows)).withColumn(
        "task", F.spark_partition_id()
    )
    assert values(interpolated_df, "local_time", "value") == [
        (time_at(days=day), day) for day in range(days)
    ]
    assert max(values(interpolated_df.groupBy("task").count(), "count")) <= 60


@pytest.mark.parametrize(
    "operator", [spikes, stuck_runs, episodes, allan_deviations, inlet_segments]
)
def test_overlapping_block_partition_count_scales_with_table_size(
    spark, monkeypatch: pytest.MonkeyPatch, operator
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2, raising=False)
    num_partitions = spark.sparkContext.defaultParallelism + 20
    table_name, make_row = (
        ("raw_samples", sample)
        if operator in (allan_deviations, inlet_segments)
        else ("l0_minutes", minute)
    )
    plan = get_physical_plan(
        operator(
            table(
                table_name,
                [make_row(time_at(step)) for step in range(2 * num_partitions)],
            )
        )
    )
    assert re.findall(
        rf"hashpartitioning\({BLOCK_COLUMN}#\w+, site#\w+, (\d+)\)", plan
    ) == [str(num_partitions)]
