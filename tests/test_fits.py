"""Test model fits that have a unique solution against NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from tests.compare import assert_rows, load_expected_frame, run_sql
from tests.rows import time_at, make_hour_rows, network, table
from tracegrid.models.levels import estimate_site_levels
from tracegrid.models.seasons import fit_seasonal_curves
from tracegrid.models.segments import find_steady_segments
from tracegrid.models.trend import fit_huber_trends
from tracegrid.queries import models


def make_hourly_series(column: str, levels_by_site: dict[str, dict[int, float]]):
    points = [
        (site, hour, level)
        for site, levels in levels_by_site.items()
        for hour, level in levels.items()
    ]
    rows = [
        row
        for site, hour, level in points
        for row in make_hour_rows(hour, site, **{column: level})
    ]
    return table("l0_minutes", rows)


def assert_minimizes_huber_loss(fit, hours: np.ndarray, means: np.ndarray) -> None:
    """Assert that the Huber loss gradient is zero at the fit, which is equivalent to optimality for a convex loss."""
    scaled_time = (hours - hours.min()) / np.ptp(hours)
    clipped_residuals = np.clip(
        means - fit.start_level - (fit.end_level - fit.start_level) * scaled_time, -2, 2
    )
    assert fit.hours == len(hours)
    assert (
        abs(clipped_residuals.mean()) < 1e-7
        and abs((clipped_residuals * scaled_time).mean()) < 1e-7
    )


def test_trends_minimize_huber_loss(spark: SparkSession, data_dir: str):
    site_groups = (
        load_expected_frame("hourly_means", data_dir)
        .query("gas == 'co2'")
        .groupby("site")
    )
    fits = {fit.site: fit for fit in models.robust_trend(spark, data_dir).collect()}
    assert set(fits) == {site for site, group in site_groups if len(group) >= 6}
    for site, fit in fits.items():
        group = site_groups.get_group(site)
        assert (fit.first_hour, fit.last_hour) == (
            group["hour_start"].min(),
            group["hour_start"].max(),
        )
        assert_minimizes_huber_loss(
            fit, group["hour_start"].to_numpy().astype(float), group["mean"].to_numpy()
        )


def test_trends_converge_when_nearly_every_point_is_an_outlier():
    rng = np.random.default_rng(3)
    levels_by_site = {"flat": dict.fromkeys(range(6), 400.0)}
    for site_index in range(30):
        hours = np.unique(rng.integers(0, 40, 12) + 9000 * (rng.random(12) < 0.2))
        levels = rng.normal(900, 10 ** (site_index % 3 + 0.5), 12).round(3)
        levels_by_site[f"s{site_index}"] = dict(zip(hours.tolist(), levels.tolist()))
    fits = fit_huber_trends(make_hourly_series("co2_avg", levels_by_site)).collect()
    assert len(fits) == len(levels_by_site)
    for fit in fits:
        assert_minimizes_huber_loss(
            fit, *map(np.array, zip(*levels_by_site[fit.site].items()))
        )


def brute_force_segments(site: str, hours: list, means: np.ndarray) -> list[tuple]:
    candidate_splits = range(24, len(means) - 23)
    split = min(
        candidate_splits,
        key=lambda i: means[:i].var() * i + means[i:].var() * (len(means) - i),
        default=None,
    )
    if split is None or abs(means[:split].mean() - means[split:].mean()) <= 0.005:
        return [(site, hours[0], hours[-1], len(means), means.mean())]
    return brute_force_segments(
        site, hours[:split], means[:split]
    ) + brute_force_segments(site, hours[split:], means[split:])


def test_segments_match_exhaustive_search(spark: SparkSession, data_dir: str):
    site_groups = (
        load_expected_frame("hourly_means", data_dir)
        .query("gas == 'ch4'")
        .sort_values("hour_start")
        .groupby("site")
    )
    expected = []
    for site, group in site_groups:
        expected += brute_force_segments(
            site, list(group["hour_start"]), group["mean"].to_numpy()
        )
    assert_rows(models.level_shift_segments(spark, data_dir), expected)


@pytest.mark.parametrize("points_per_task", [100, 10_000])
def test_distributed_and_single_task_segmentation_agree(points_per_task: int):
    rng = np.random.default_rng(5)
    true_levels = {
        "stepped": np.repeat([1.95, 1.97, 1.96, 1.962], [120, 30, 70, 60]),
        "short": np.repeat([1.9, 2.0], 24),
    }
    means_by_site = {
        site: (levels + rng.normal(0, 0.002, len(levels))).round(4)
        for site, levels in true_levels.items()
    }
    series_df = make_hourly_series(
        "ch4_avg",
        {
            site: dict(zip(range(0, 900, 3), means.tolist()))
            for site, means in means_by_site.items()
        },
    )
    hours = [time_at(hours=hour) for hour in range(0, 900, 3)]
    expected = [
        row
        for site, means in means_by_site.items()
        for row in brute_force_segments(site, hours[: len(means)], means)
    ]
    assert len(expected) == 5
    assert_rows(
        find_steady_segments(series_df, points_per_task=points_per_task), expected
    )


def least_squares_levels(hourly: pd.DataFrame) -> list[tuple]:
    overlapping = hourly[hourly.groupby("utc_hour")["site"].transform("size") >= 2]
    site_dummies, hour_dummies = (
        pd.get_dummies(overlapping[name]).to_numpy(float)
        for name in ("site", "utc_hour")
    )
    demean_by_site = np.eye(len(overlapping)) - site_dummies @ np.linalg.pinv(
        site_dummies
    )
    # The minimum-norm least-squares hour effects have zero mean within each connected component of sites.
    hour_effects = np.linalg.lstsq(
        demean_by_site @ hour_dummies,
        demean_by_site @ overlapping["co2"].to_numpy(),
        rcond=1e-10,
    )[0]
    site_groups = overlapping.assign(
        level=overlapping["co2"] - hour_dummies @ hour_effects
    ).groupby("site")
    return [
        (site, len(group), group["co2"].mean(), group["level"].mean())
        for site, group in site_groups
    ]


def test_site_levels_match_dense_least_squares(spark: SparkSession, data_dir: str):
    expected = least_squares_levels(load_expected_frame("utc_hourly_co2", data_dir))
    assert_rows(models.comparable_site_levels(spark, data_dir), expected)


def test_site_levels_handle_chains_disconnected_components_and_isolated_sites():
    hours_by_site = {f"link{k}": [k, k + 1] for k in range(6)} | {
        "left": [50, 51],
        "right": [50, 51, 52],
        "loner": [90],
    }
    rng = np.random.default_rng(1)
    levels_by_site = {
        site: {hour: round(rng.normal(420, 5), 2) for hour in hours}
        for site, hours in hours_by_site.items()
    }
    rows = [
        (site, hour, level)
        for site, levels in levels_by_site.items()
        for hour, level in levels.items()
    ]
    expected = least_squares_levels(
        pd.DataFrame(rows, columns=["site", "utc_hour", "co2"])
    )
    assert_rows(
        estimate_site_levels(
            make_hourly_series("co2_avg", levels_by_site),
            network(sites=list(levels_by_site)).sites,
        ),
        expected,
    )


def test_daily_cycles_match_ordinary_least_squares(spark: SparkSession, data_dir: str):
    expected = []
    for key, group in load_expected_frame("hourly_means", data_dir).groupby(
        ["site", "gas"]
    ):
        angle = group["hour_start"].dt.hour.to_numpy() * 2 * np.pi / 24
        if len(set(angle)) >= 12:
            days = (group["hour_start"] - group["hour_start"].mean()) / pd.Timedelta(
                days=1
            )
            harmonics = [
                trig_fn(k * angle) for k in (1, 2) for trig_fn in (np.sin, np.cos)
            ]
            design_matrix = np.column_stack([np.ones(len(group)), days, *harmonics])
            fitted = design_matrix @ np.linalg.lstsq(design_matrix, group["mean"])[0]
            expected += [
                (*key, *point)
                for point in zip(group["hour_start"], group["mean"], fitted)
            ]
    assert_rows(models.daily_cycle_fit(spark, data_dir), expected)


def test_gas_mix_scores_match_squared_mahalanobis_distance(
    spark: SparkSession, data_dir: str
):
    gases = ["co_avg", "co2_avg", "ch4_avg"]
    expected = []
    for site, group in (
        load_expected_frame("stored_minutes", data_dir)
        .dropna(subset=gases)
        .groupby("site")
    ):
        features = group[gases]
        if (
            len(group) >= 30
            and (features.nunique() > 1).all()
            and np.linalg.det(features.corr()) >= 1e-6
        ):
            centred = (features - features.mean()).to_numpy()
            scores = (
                (centred @ np.linalg.inv(features.cov()) * centred).sum(axis=1).tolist()
            )
            expected += [
                (site, time, score, score > 16.27)
                for time, score in zip(group["local_time"], scores)
            ]
    assert_rows(models.gas_mix_anomaly_scores(spark, data_dir), expected)


def test_seasonal_fit_recovers_known_trend_and_seasonality(tmp_path):
    rng = np.random.default_rng(2)
    days = np.flatnonzero(rng.random(1500) < 0.8)
    years = days / 365.25
    trend = 400 + 2 * years + 0.1 * years**2
    seasonal = 3 * np.sin(2 * np.pi * years) + np.cos(4 * np.pi * years)
    levels = (trend + seasonal + rng.normal(0, 0.3, len(days))).round(3)
    levels_by_site = {
        "long": dict(zip((24 * days).tolist(), levels.tolist())),
        "one day": {0: 400.0, 1: 500.0, 2: 401.0},
    }
    curves = (
        fit_seasonal_curves(
            make_hourly_series("co2_avg", levels_by_site), str(tmp_path)
        )
        .toPandas()
        .sort_values("day")
    )

    long_fit = curves[curves["site"] == "long"]
    short_fit = curves[curves["site"] == "one day"]
    assert (
        np.abs(long_fit["trend"] - trend).max() < 0.1
        and np.abs(long_fit["seasonal"] - seasonal).max() < 0.1
    )
    assert np.abs(long_fit["curve"] - trend - seasonal).max() < 0.2
    assert (
        np.abs(long_fit["growth_rate"] - (2 + 0.2 * years))
        < 3 * long_fit["growth_error"]
    ).all()
    assert long_fit["growth_error"].between(0.005, 0.05).all()
    assert (
        short_fit["curve"].tolist() == [401.0] and short_fit["growth_rate"].isna().all()
    )
    assert short_fit["seasonal"].isna().all() and short_fit["model"].tolist() == [
        "level"
    ]
    assert set(long_fit["model"]) == {
        "level, slope, curvature, harmonic 1, harmonic 2, harmonic 3"
    }


def test_two_point_linear_fit_has_null_growth_error(tmp_path):
    curve = fit_seasonal_curves(
        make_hourly_series("co2_avg", {"s0": {0: 400.0, 340 * 24: 431.0}}),
        str(tmp_path),
    ).first()
    assert curve.growth_rate == pytest.approx(31 / 340 * 365.25)
    assert (curve.growth_error, curve.seasonal, curve.model) == (
        None,
        None,
        "level, slope",
    )


@pytest.mark.parametrize(
    ("query", "source", "gate"),
    [
        (models.seasonal_baseline_curve, "l0_minutes", 30),
        (models.seasonal_history_curve, "l0_history", 1),
    ],
)
def test_seasonal_curves_match_least_squares_fit_of_model_terms(
    spark, datasets, query, source: str, gate: int
):
    curves = (
        query(spark, datasets["given"])
        .where("gas = 'co2'")
        .toPandas()
        .sort_values(["site", "day"])
    )
    hourly_sql = f"SELECT site, date_trunc('hour', local_time) AS hour, avg(co2_avg) AS mean FROM {source} GROUP BY ALL"
    hourly_sql += f" HAVING count(co2_avg) >= {gate}"
    daily_sql = f"SELECT site, hour::DATE, median(mean) AS observed FROM ({hourly_sql}) GROUP BY ALL"
    np.testing.assert_allclose(
        curves["observed"],
        run_sql(f"{daily_sql} ORDER BY ALL", datasets["given"])["observed"],
    )
    assert curves["seasonal"].notna().any() == (source == "l0_history")
    for (_, model), group in curves.groupby(["site", "model"]):
        years = np.array([day.toordinal() - 737_000 for day in group["day"]]) / 365.25
        terms = {"level": [years**0], "slope": [years], "curvature": [years**2]}
        terms |= {
            f"harmonic {k}": [
                trig_fn(2 * np.pi * k * years) for trig_fn in (np.sin, np.cos)
            ]
            for k in (1, 2, 3)
        }
        design_matrix = np.column_stack(
            [column for name in model.split(", ") for column in terms[name]]
        )
        fitted = design_matrix @ np.linalg.lstsq(design_matrix, group["observed"])[0]
        np.testing.assert_allclose(
            group["trend"] + group["seasonal"].fillna(0), fitted, atol=1e-5
        )
