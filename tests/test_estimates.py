"""Test sketches, sampling and iterative statistics against brute-force results and documented error bounds."""

import statistics

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.compare import assert_rows, load_expected_frame
from tests.rows import time_at, minute, table, values
from tracegrid.analysis.background import sigma_clipped_means, exponential_smoothing
from tracegrid.analysis.percentiles import daily_digests
from tracegrid.quality.series import sample_for_inspection
from tracegrid.queries import analysis, quality
from tracegrid.sources.tables import Dataset


def assert_rank_error_within(
    estimates: pd.Series, population: pd.Series, max_error: float
) -> None:
    percentiles = estimates.filter(regex=r"^p\d\d$").astype(float)
    assert estimates["n"] == len(population)
    assert (
        percentiles.is_monotonic_increasing
        and percentiles.between(population.min(), population.max()).all()
    )
    for name, estimate in percentiles.items():
        quantile = int(name[1:]) / 100
        assert (population < estimate).sum() <= (quantile + max_error) * len(
            population
        ) + 1
        assert (population <= estimate).sum() >= (quantile - max_error) * len(
            population
        ) - 1


def test_monthly_percentiles_are_within_rank_error_bound(
    spark: SparkSession, data_dir: str
):
    samples = load_expected_frame("masked_samples", data_dir).rename(
        columns={"co2_dry": "co2", "ch4_dry": "ch4"}
    )
    samples["month"] = samples["utc_time"].dt.strftime("%Y-%m")
    groups = (
        samples.melt(["site", "month"], ["co", "co2", "ch4"], "gas")
        .dropna()
        .groupby(["site", "month", "gas"])
    )
    result = (
        analysis.approx_sample_percentiles(spark, data_dir)
        .toPandas()
        .set_index(["site", "month", "gas"])
    )
    assert len(result) == len(groups)
    for key, group in groups:
        assert_rank_error_within(result.loc[key], group["value"], 0.005)


def test_trailing_percentiles_are_within_rank_error_bound(
    spark: SparkSession, data_dir: str
):
    minutes = load_expected_frame("gas_values", data_dir)
    minutes["day"] = minutes["local_time"].dt.normalize()
    result = (
        analysis.approx_trailing_percentiles(spark, data_dir)
        .toPandas()
        .set_index(["site", "gas", "day"])
    )
    assert len(result) == len(minutes.groupby(["site", "gas", "day"]))
    for key, group in minutes.groupby(["site", "gas"]):
        for day in group["day"].unique():
            window = group[group["day"].between(day - pd.Timedelta(days=29), day)]
            assert_rank_error_within(
                result.loc[(*key, day.date())], window["value"], 0.01
            )


def test_daily_digests_have_bounded_size(spark: SparkSession, data_dir: str):
    digests_df = daily_digests(Dataset(spark, data_dir)["l0_minutes"])
    assert digests_df.agg(F.max(F.size("points"))).first()[0] <= 100


def test_coverage_estimates_are_within_five_percent(spark: SparkSession, data_dir: str):
    samples = load_expected_frame("masked_samples", data_dir)
    samples = samples.assign(
        month=samples["utc_time"].dt.strftime("%Y-%m"),
        minute=samples["utc_time"].dt.floor("min"),
    )
    result = quality.approx_coverage(spark, data_dir).collect()
    assert (
        len(result)
        == len(samples.groupby(["site", "month"])) + samples["site"].nunique() + 1
    )
    for row in result:
        assert row.scope == (
            "network"
            if row.site == "*"
            else "site" if row.month == "*" else "site_month"
        )
        group = samples if row.site == "*" else samples[samples["site"] == row.site]
        group = group if row.month == "*" else group[group["month"] == row.month]
        assert row.sample_rows == len(group)
        for estimate, time_column in (
            (row.readings, "utc_time"),
            (row.minutes, "minute"),
        ):
            exact_count = len(group.drop_duplicates(["site", time_column]))
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_inspection_sample_is_stratified_uniform_and_deterministic(
    spark: SparkSession, data_dir: str
):
    population = load_expected_frame("stored_minutes", data_dir).dropna(
        subset="co2_avg"
    )
    strata = population.groupby(["site", "month"])["local_time"]
    population = population.assign(
        members=strata.transform("size"), is_early=strata.rank(pct=True) <= 0.5
    )
    sample_df = quality.review_sample(spark, data_dir)
    sampled = (
        sample_df.toPandas().merge(population, validate="1:1").sort_values("local_time")
    )

    assert (
        sampled.groupby(["site", "month"]).size().equals(strata.size().clip(upper=50))
    )
    assert sampled["stratum_size"].equals(sampled["members"])
    assert (
        sampled["draw_no"] == sampled.groupby(["site", "month"]).cumcount() + 1
    ).all()
    assert 0.4 <= sampled.loc[sampled["members"] >= 100, "is_early"].mean() <= 0.6
    assert values(
        sample_for_inspection(Dataset(spark, data_dir)["l0_minutes"].repartition(5))
    ) == values(sample_df)


def test_sigma_clipping_matches_reference_loop(spark: SparkSession, data_dir: str):
    minutes = load_expected_frame("gas_values", data_dir)
    expected = []
    for key, group in minutes.groupby(
        ["site", "gas", minutes["local_time"].dt.strftime("%Y-%m")]
    ):
        history = [group["value"].tolist()]
        while len(inliers := history[-1]) >= 3 and len(set(inliers)) > 1:
            mean, threshold = statistics.fmean(inliers), 2.5 * statistics.stdev(inliers)
            if all(abs(value - mean) <= threshold for value in inliers):
                break
            history.append(
                [value for value in inliers if abs(value - mean) <= threshold]
            )
        expected.append(
            (
                *key,
                len(group),
                len(inliers),
                len(history) - 1,
                statistics.fmean(inliers),
            )
        )
    assert_rows(analysis.clipped_background(spark, data_dir), expected)


def test_sigma_clipping_has_no_iteration_limit():
    levels = [400.0] * 20 + [400 + 10.0**power for power in range(40)]
    clipped_df = sigma_clipped_means(
        table(
            "l0_minutes",
            [minute(time_at(step), co2_avg=level) for step, level in enumerate(levels)],
        )
    )
    assert values(clipped_df, "n", "kept", "rounds", "background") == [
        (60, 20, 40, 400.0)
    ]


def test_smoothing_matches_weighted_mean_of_full_history(
    spark: SparkSession, data_dir: str
):
    expected = []
    for site, group in (
        load_expected_frame("gas_values", data_dir)
        .query("gas == 'co2'")
        .groupby("site")
    ):
        epoch_minutes = (
            group["local_time"].to_numpy().astype("datetime64[m]").astype(float)
        )
        for time, now, value in zip(group["local_time"], epoch_minutes, group["value"]):
            history_mask = epoch_minutes <= now
            smoothed = np.average(
                group["value"].to_numpy()[history_mask],
                weights=0.5 ** ((now - epoch_minutes[history_mask]) / 30),
            )
            expected.append((site, time, value, smoothed))
    assert_rows(analysis.smoothed_series(spark, data_dir), expected, rtol=1e-12)


def test_smoothing_returns_exact_input_at_start_and_after_long_gap():
    series_df = table(
        "l0_minutes",
        [
            minute(time_at(777), co2_avg=412.3457),
            minute(time_at(13, days=400), co2_avg=399.0001),
        ],
    )
    assert values(exponential_smoothing(series_df), "smoothed") == [399.0001, 412.3457]
