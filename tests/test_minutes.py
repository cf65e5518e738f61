"""Unit tests for the transformations from raw samples to the 1-minute series."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from tests.rows import time_at, make_co2_samples, network, sample, table, values
from tracegrid.operators.grid import build_month_spans
from tracegrid.operators.minutes import Network, minute_series
from tracegrid.operators.samples import clean_samples, summarize_site_intake
from tracegrid.variables import Analyzer, Gas


def build_minute_series(samples: DataFrame, config: Network) -> DataFrame:
    return minute_series(
        samples, build_month_spans(summarize_site_intake(samples, config.sites)), config
    )


def test_gas_values_are_masked_by_species_code():
    species_codes = [1, 2, 3, 4, 5, None]
    rows = [
        sample(time_at(seconds=i), code, co=1.0, co2_dry=2.0, ch4_dry=3.0)
        for i, code in enumerate(species_codes)
    ]
    cleaned_df = clean_samples(table("raw_samples", rows))
    masked = [
        row[1:] for row in values(cleaned_df, "utc_time", "co", "co2_dry", "ch4_dry")
    ]
    all_null = (None, None, None)
    assert masked == [
        (1.0, None, None),
        (None, 2.0, None),
        (None, 2.0, 3.0),
        (1.0, None, None),
        all_null,
        all_null,
    ]


def test_deduplication_keeps_first_line_even_if_value_is_missing():
    rows = [
        sample(time_at(), file="b.dat", line_no=1, co2_dry=400.0),
        sample(time_at(), file="a.dat", line_no=10, co2_dry=401.0),
        sample(time_at(), file="a.dat", line_no=9, co2_dry=-9999.0),
    ]
    assert values(clean_samples(table("raw_samples", rows)), "co2_dry") == [None]


def test_minute_requires_thirty_samples_after_deduplication():
    complete_rows = [
        sample(time_at(seconds=second), co2_dry=401.0 + second) for second in range(30)
    ]
    incomplete_rows = make_co2_samples(time_at(1), 400.0, count=29)
    result = values(
        build_minute_series(
            table("raw_samples", complete_rows + incomplete_rows + incomplete_rows),
            network(),
        ),
        "local_time",
        "co2_avg",
        "co2_sd",
    )
    assert result == [
        (time_at(), 415.5, pytest.approx(8.8034, abs=1e-4)),
        (time_at(1), None, None),
    ]


def test_min_sample_count_applies_per_gas_and_minute():
    rows = [
        sample(time_at(0, second), 3, co2_dry=400.0, ch4_dry=2.0)
        for second in range(15)
    ]
    rows += [
        sample(time_at(1, second), 3, co2_dry=400.0, ch4_dry=2.0)
        for second in range(14)
    ]
    rows += [sample(time_at(1, 20 + second), 1, co=0.125) for second in range(30)]
    result = values(
        build_minute_series(table("raw_samples", rows), network()),
        "local_time",
        "co_avg",
        "co2_avg",
        "ch4_avg",
    )
    assert result == [(time_at(), None, None, 2.0), (time_at(1), 0.125, None, None)]


def test_grid_starts_on_first_day_of_local_month():
    series = build_minute_series(
        table("raw_samples", [sample(time_at(seconds=10, hours=3), h2o=1.5)]),
        network(offset=-6),
    )
    assert series.count() == 44_461
    populated_df = series.dropna(subset="height")
    assert values(populated_df, "local_time", "height", "h2o") == [
        (datetime(2019, 7, 31, 21), 10.0, 1.5)
    ]


def test_intake_summary_counts_dropped_rows():
    rows = [
        sample(time_at(5)),
        sample(None),
        sample(time_at(), site="unknown"),
        sample(None, site="unknown"),
    ]
    summary_df = summarize_site_intake(
        table("raw_samples", rows), network(offset=-5.5).sites
    )
    assert values(summary_df) == [
        ("s0", 2, 0, 1, time_at(-325), time_at(-325)),
        ("unknown", 2, 2, 0, None, None),
    ]


def test_supports_custom_gases_and_auxiliary_columns():
    analyzer = Analyzer(
        (Gas("N2O", "N2O_dry", species=(47,), min_samples=2),), ("Cell_°C",)
    )
    schema = "site string, source_file string, line_no long, utc_time timestamp_ntz, species int"
    rows = [
        sample(time_at(0, second), 47, n2o_dry=0.25 * second, **{"cell_°c": 44.0})
        for second in (1, 2)
    ]
    series = build_minute_series(
        table(f"{schema}, n2o_dry double, `cell_°c` double", rows),
        network(analyzer=analyzer),
    )
    assert values(series, "n2o_avg", "cell_°c") == [(0.375, 44.0)]


def test_rejects_missing_columns_and_duplicate_sites():
    with pytest.raises(ValueError, match="ch4_dry, species"):
        network().check(table("raw_samples").drop("species", "ch4_dry"))
    with pytest.raises(ValueError, match="'s0' is registered more than once"):
        network(sites=["s0", "s1", "s0"]).check(table("raw_samples"))


def test_auxiliary_columns_are_optional():
    samples = table("raw_samples", make_co2_samples(time_at(), 400.0)).drop(
        "mpvposition", "h2o"
    )
    network().check(samples)
    assert values(
        build_minute_series(samples, network()), "co2_avg", "mpvposition", "h2o"
    ) == [(400.0, None, None)]
