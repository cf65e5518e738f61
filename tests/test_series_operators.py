"""Unit tests for gap filling, missing counts, precision, downsampling and due months."""

from datetime import datetime

import pytest

from tests.rows import time_at, minute, table, values
from tracegrid.operators.fill import compute_asof_fills, fill_series
from tracegrid.operators.marks import get_due_months
from tracegrid.operators.merge import with_month
from tracegrid.operators.missing import count_missing_per_day
from tracegrid.operators.precision import compute_modal_precision
from tracegrid.operators.rollup import compute_bucket_means


def make_co2_series(co2_by_minute: dict[int, float | None]):
    return with_month(
        table(
            "l0_minutes",
            [
                minute(time_at(offset), co2_avg=co2)
                for offset, co2 in co2_by_minute.items()
            ],
        )
    )


@pytest.mark.parametrize(
    ("method", "tolerance", "leading_only", "sources"),
    [
        ("bfill", 2, True, {1: 3, 2: 3}),
        ("bfill", 2, False, {1: 3, 2: 3, 5: 7, 6: 7}),
        ("ffill", 2, True, {}),
        ("ffill", None, False, {4: 3, 5: 3, 6: 3, 8: 7}),
        ("nearest", 2, False, {1: 3, 2: 3, 4: 3, 5: 7, 6: 7, 8: 7}),
        ("nearest", 0, False, {}),
    ],
)
def test_empty_minutes_are_filled_from_source_row(
    method: str, tolerance: int | None, leading_only: bool, sources: dict
):
    fills = compute_asof_fills(
        make_co2_series({3: 3.0, 7: 7.0, 8: None}),
        ["co2_avg", "co_avg"],
        [method],
        tolerance,
        leading_only,
    )
    assert values(fills, "local_time", "co2_avg") == [
        (time_at(offset), source) for offset, source in sources.items()
    ]


def test_unbounded_fill_spans_days_and_preserves_nulls_in_source_rows():
    series = table(
        "l0_minutes",
        [
            minute(time_at(), co_avg=0.1, co2_avg=1.0),
            minute(time_at(days=3), co2_avg=2.0),
        ],
    )
    filled = fill_series(series, ["co_avg", "co2_avg"], "ffill")
    assert values(filled.groupBy("co2_avg", "co_avg").count()) == [
        (1.0, 0.1, 3 * 1440),
        (2.0, None, 1),
    ]


def test_rejects_unknown_fill_method():
    with pytest.raises(ValueError, match="linear"):
        compute_asof_fills(make_co2_series({}), ["co2_avg"], ["linear"])


def test_days_without_rows_count_all_minutes_as_missing():
    series = make_co2_series({**dict.fromkeys(range(100), 400.0), 2 * 1440: None})
    expected = [
        (time_at(days=day).date(), count)
        for day, count in enumerate([1340, 1440, 1440])
    ]
    assert (
        values(count_missing_per_day(series, ["co2_avg"]), "day", "co2_avg") == expected
    )


def test_modal_precision_breaks_ties_with_fewer_decimals():
    precision = compute_modal_precision(
        make_co2_series(dict(enumerate([1.1, 2.2, 1.234, 2.345, None]))),
        ["co2_avg", "co_avg"],
    )
    assert values(precision, "variable", "places", "n", "n_at_places") == [
        ("co2_avg", 1, 4, 2)
    ]


def test_min_count_applies_per_bucket_and_empty_buckets_are_kept():
    series = make_co2_series(dict.fromkeys([*range(45), *range(120, 164)], 400.0))
    means = compute_bucket_means(
        series, table("thresholds", [(60, "CO2_Avg", 45)]), [60]
    )
    assert values(means, "local_time", "co2_avg") == [
        (time_at(), 400.0),
        (time_at(60), None),
        (time_at(120), None),
    ]


@pytest.mark.parametrize(
    ("rounding", "expected"), [(True, [400.2, 400.2]), (False, [400.15, 400.25])]
)
def test_means_are_rounded_half_to_even_unless_disabled(
    rounding: bool, expected: list[float]
):
    series = make_co2_series({0: 400.1, 1: 400.2, 1440: 400.2, 1441: 400.3})
    means = compute_bucket_means(series, table("thresholds"), [1440], rounding=rounding)
    assert values(means, "co2_avg") == pytest.approx(expected, abs=1e-12)


def test_bucket_size_must_evenly_divide_a_day():
    with pytest.raises(ValueError, match="divide a day"):
        compute_bucket_means(make_co2_series({}), table("thresholds"), [7])


def test_due_months_range_from_l1_checkpoint_or_oldest_month_to_l0_checkpoint():
    checkpoints = {
        "marked": {"L1": datetime(2019, 11, 15), "L0": datetime(2020, 1, 31)},
        "s0": {"L0": datetime(2019, 9, 1)},
        "same month": {"L1": datetime(2019, 5, 20), "L0": datetime(2019, 5, 2)},
        "ahead": {"L1": datetime(2019, 6, 1), "L0": datetime(2019, 5, 31)},
        "no data": {"L0": datetime(2019, 5, 2)},
    }
    ledger = table(
        "ledger",
        [
            (site, level, time, 1)
            for site, site_checkpoints in checkpoints.items()
            for level, time in site_checkpoints.items()
        ],
    )
    assert values(get_due_months(ledger, make_co2_series({0: 1.0}))) == [
        *[("marked", month) for month in ("2019-11", "2019-12", "2020-01")],
        *[("s0", month) for month in ("2019-08", "2019-09")],
        ("same month", "2019-05"),
    ]
