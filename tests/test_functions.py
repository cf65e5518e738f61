"""Test the numeric and timestamp column expressions."""

import math
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.rows import table
from tracegrid.functions import clock, numbers

fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(expression: Column, data_type: str, inputs: list) -> list:
    df = table(f"place int, x {data_type}", enumerate(inputs))
    return [row[0] for row in df.orderBy("place").select(expression).collect()]


def test_parses_finite_decimals_and_nulls_invalid_or_sentinel_values():
    valid = {"2": 2.0, "2.000000E+00": 2.0, "-.5": -0.5, "+7.": 7.0, "-9999.5": -9999.5}
    invalid = [
        "NAN",
        "NaN",
        "INF",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        " 1",
        "1\x85",
        "",
        "-9999",
        "-9.9999e4",
        None,
    ]
    expression = numbers.null_if_missing(numbers.parse_decimal("x"))
    assert evaluate(expression, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_rounding_matches_numpy_on_decimal_ties():
    ties = [0.03125, 0.09375, *(np.arange(5, 20_000, 10) / 1e5 + 400).tolist()]
    rounded = evaluate(numbers.round_scaled("x"), "double", ties)
    assert rounded[:2] == [0.0312, 0.0938]
    assert rounded == np.round(ties, 4).tolist()


def test_decimal_places_uses_shortest_positional_notation():
    expected = {
        400.0: 1,
        410.12: 2,
        -0.001: 3,
        0.0001: 4,
        1.23456: 5,
        1.5e-7: 8,
        1e-9: 9,
        1e22: 1,
        0.0: 1,
        None: None,
    }
    assert evaluate(numbers.decimal_places("x"), "double", list(expected)) == list(
        expected.values()
    )


@fast_settings
@given(
    st.lists(
        st.integers(-(10**13), 10**13) | st.integers(-20, 20), min_size=50, max_size=100
    )
)
def test_format_decimals_avoids_scientific_notation(scaled_values: list[int]):
    values = [scaled / 1e4 for scaled in scaled_values]
    formatted = evaluate(
        numbers.format_decimals(F.array("x", F.lit(None)), "null"), "double", values
    )
    assert formatted == [
        f"{np.format_float_positional(value, trim='0')},null" for value in values
    ]


@fast_settings
@given(
    st.lists(
        st.lists(st.integers(4_200_000, 4_200_200), min_size=1, max_size=4), min_size=40
    ),
    st.integers(1, 4),
)
def test_rounded_mean_uses_exact_half_even_rounding(
    groups: list[list[int]], decimal_places: int
):
    df = table(
        "key int, x double",
        [(key, scaled / 1e4) for key, group in enumerate(groups) for scaled in group],
    )
    mean = numbers.rounded_mean(
        F.sum(numbers.to_fixed_point("x")), F.count("x"), F.lit(10.0**decimal_places)
    )
    step = Decimal(1).scaleb(-decimal_places)
    expected = [
        float(
            (Decimal(sum(group)) / 10_000 / len(group)).quantize(step, ROUND_HALF_EVEN)
        )
        for group in groups
    ]
    assert [
        row[1] for row in df.groupBy("key").agg(mean).orderBy("key").collect()
    ] == expected


def test_quantiles_of_sorted_arrays_are_interpolated():
    arrays = [[7.0], [1.0, 2.0], [1.0, 2.0, 3.0, 9.0, 9.0]]
    quantiles = evaluate(numbers.sorted_quantile("x", 0.25), "array<double>", arrays)
    assert all(map(math.isclose, quantiles, [7.0, 1.25, 2.0]))


def test_parse_time_accepts_only_valid_timestamps_in_exact_format():
    out_of_range = ["2019-13-01 06:00:05", "2023-02-29 00:00:00", "2019-08-01 24:00:00"]
    invalid = [*out_of_range, "2019-08-01", "2019-08-01T06:00:00", None]
    inputs = ["2024-03-10 02:30:00.123456", "2024-03-10 02:30:00.1234567", *invalid]
    parsed = evaluate(clock.parse_time("x", fractions=True), "string", inputs)
    assert parsed == [
        datetime(2024, 3, 10, 2, 30, 0, 123456),
        *[None] * (len(inputs) - 1),
    ]
    assert evaluate(clock.parse_time("x"), "string", inputs[:1]) == [None]


def test_floor_time_ignores_dst_and_handles_pre_epoch_timestamps():
    times = [
        datetime(2024, 3, 10, 2, 59, 59, 999999),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    floored = evaluate(clock.floor_time("x", clock.HOUR), "timestamp_ntz", times)
    assert floored == [
        time.replace(minute=0, second=0, microsecond=0) for time in times
    ]
