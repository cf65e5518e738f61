"""Tests for the ML models: output rows, accuracy on held-out data, and absence of data leakage."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.compare import load_expected_frame
from tests.rows import time_at, make_hour_rows, minute, table, values
from tracegrid.models.air_masses import FEATURE_COLUMNS, cluster_hours
from tracegrid.models.apportionment import apportion_sources
from tracegrid.models.estimates import forecast_co2, impute_methane
from tracegrid.models.faults import score_hours
from tracegrid.sources.tables import Dataset


@pytest.fixture
def data(spark: SparkSession, datasets: dict[str, str]) -> Dataset:
    """Return the largest dataset, which has enough rows to train on."""
    return Dataset(spark, str(Path(datasets["given"]).with_name("sf0.1")))


def rmse(predicted: pd.Series, actual: pd.Series) -> float:
    return float(np.sqrt(((predicted - actual) ** 2).mean()))


def test_forecast_beats_persistence_baseline_on_holdout(
    spark: SparkSession, data: Dataset, tmp_path: Path
):
    hourly = (
        load_expected_frame("hourly_means", data.folder)
        .query("gas == 'co2'")
        .drop(columns="gas")
    )
    lagged = hourly.assign(hour_start=hourly["hour_start"] + pd.Timedelta(hours=1))
    examples = hourly.merge(lagged, on=["site", "hour_start"]).sort_values(
        ["site", "hour_start"]
    )
    expected = pd.concat(
        group.tail(len(group) // 4) for _, group in examples.groupby("site")
    )

    result = (
        forecast_co2(data["l0_minutes"], str(tmp_path))
        .toPandas()
        .sort_values(["site", "hour_start"])
    )
    assert result["hour_start"].tolist() == expected["hour_start"].tolist()
    np.testing.assert_allclose(
        result[["actual", "previous"]], expected[["mean_x", "mean_y"]]
    )
    errors = rmse(result["predicted"], result["actual"]), rmse(
        result["previous"], result["actual"]
    )
    assert errors[0] < 0.95 * errors[1]
    assert values(spark.read.parquet(str(tmp_path / "report"))) == [
        pytest.approx((len(result), *errors))
    ]


def test_forecast_does_not_leak_target_hour(tmp_path: Path):
    def get_predictions(last_co2: float) -> list:
        co2_values = [400.0 + hour * 7 % 5 for hour in range(40)] + [last_co2]
        rows = [
            row
            for hour, co2 in enumerate(co2_values)
            for row in make_hour_rows(hour, co2_avg=co2)
        ]
        forecasts = forecast_co2(
            table("l0_minutes", rows), str(tmp_path / str(last_co2))
        )
        return values(forecasts, "hour_start", "predicted")

    assert get_predictions(400.0) == get_predictions(900.0) != []


def test_imputation_beats_site_mean_baseline_without_leakage(
    spark, data: Dataset, tmp_path: Path
):
    minutes = load_expected_frame("stored_minutes", data.folder).dropna(
        subset="co2_avg"
    )
    training = minutes[
        minutes["ch4_avg"].notna() & (minutes["local_time"].dt.hour % 5 != 0)
    ]
    result = (
        impute_methane(data["l0_minutes"], str(tmp_path / "real"))
        .toPandas()
        .sort_values(["site", "local_time"])
    )
    assert len(result) == minutes["site"].isin(training["site"]).sum() - len(training)
    assert (
        np.isfinite(result["predicted"]).all()
        and (result["actual"].isna() == (result["kind"] == "gap")).all()
    )

    site_means = result["site"].map(training.groupby("site")["ch4_avg"].mean())
    errors = rmse(result["predicted"], result["actual"]), rmse(
        site_means, result["actual"]
    )
    assert errors[0] < 0.6 * errors[1]
    assert values(
        spark.read.parquet(str(tmp_path / "real/report")), "rmse", "baseline_rmse"
    ) == [pytest.approx(errors)]

    perturbed_df = data["l0_minutes"].withColumn(
        "ch4_avg", F.col("ch4_avg") + (F.hour("local_time") % 5 == 0).cast("int")
    )
    rerun = (
        impute_methane(perturbed_df, str(tmp_path / "spoiled"))
        .toPandas()
        .sort_values(["site", "local_time"])
    )
    assert rerun["predicted"].tolist() == result["predicted"].tolist()


def test_fault_scores_rank_held_out_hours_without_label_leakage(
    spark, data: Dataset, tmp_path: Path
):
    key_columns = ["site", "hour_start"]
    reviews = data["hour_reviews"]
    result = (
        score_hours(data["l0_minutes"], reviews, str(tmp_path / "real"))
        .toPandas()
        .set_index(key_columns)
        .sort_index()
    )
    latest_labels = (
        reviews.toPandas()
        .dropna()
        .sort_values("review_id")
        .groupby(key_columns)["faulty"]
        .last()
    )
    assert len(result) == len(
        load_expected_frame("hourly_means", data.folder).query("gas == 'co2'")
    )
    assert (
        result["faulty"].dropna().to_dict()
        == latest_labels[latest_labels.index.isin(result.index)].to_dict()
    )
    assert result["score"].between(0, 1).all()

    normal_scores, faulty_scores = (
        group["score"].to_numpy()
        for _, group in result[result["kind"] == "test"].groupby("faulty")
    )
    auc = (np.sign(faulty_scores[:, None] - normal_scores).mean() + 1) / 2
    assert auc > 0.85
    assert values(spark.read.parquet(str(tmp_path / "real/report"))) == [
        (len(faulty_scores), len(normal_scores), pytest.approx(auc))
    ]

    flipped_reviews = reviews.withColumn(
        "faulty", F.col("faulty") != (F.hour("hour_start") % 4 == 0)
    )
    rerun = (
        score_hours(data["l0_minutes"], flipped_reviews, str(tmp_path / "flipped"))
        .toPandas()
        .set_index(key_columns)
        .sort_index()
    )
    assert rerun["score"].equals(result["score"])


def test_scores_default_to_half_with_single_class_training_data(tmp_path: Path):
    series = table(
        "l0_minutes",
        [row for hour in range(3) for row in make_hour_rows(hour, co2_avg=400.0)],
    )
    reviews = table(
        "hour_reviews",
        [
            (1, "s0", time_at(), True),
            (2, "s0", time_at(60), False),
            (3, "s0", time_at(60), None),
        ],
    )
    scores = values(
        score_hours(series, reviews, str(tmp_path)), "kind", "faulty", "score"
    )
    assert scores == [
        ("test", True, 0.5),
        ("train", False, 0.5),
        ("unreviewed", None, 0.5),
    ]


def converged_cost(points: np.ndarray, seed: int) -> float:
    centroids, labels = (
        np.random.default_rng(seed).choice(points, 4, replace=False),
        None,
    )
    while not np.array_equal(
        labels,
        labels := ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1),
    ):
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(4)]
        )
    return ((points - centroids[labels]) ** 2).sum()


def test_clustering_is_near_best_of_ten_runs_and_independent_of_partitioning(
    spark: SparkSession, data_dir: str, tmp_path: Path
):
    gas_columns = ["co_avg", "co2_avg", "ch4_avg"]
    minutes = load_expected_frame("stored_minutes", data_dir).dropna(subset=gas_columns)
    by_hour = minutes.groupby(["site", minutes["local_time"].dt.floor("h")])[
        gas_columns
    ]
    means = by_hour.mean()[by_hour.size() >= 30].round(11)
    by_site = means.groupby("site")
    standardised = (means - by_site.transform("mean")) / by_site.transform(
        "std", ddof=0
    )
    expected = standardised.where(by_site.transform("nunique") > 1, 0)

    series = Dataset(spark, data_dir)["l0_minutes"]
    result = (
        cluster_hours(series, str(tmp_path / "a"))
        .toPandas()
        .sort_values(["site", "hour_start"])
    )
    points = result[FEATURE_COLUMNS]
    np.testing.assert_allclose(points, expected, atol=1e-6)
    cost = (
        ((points - points.groupby(result["cluster_id"]).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert cost <= 1.02 * min(
        converged_cost(points.to_numpy(), seed) for seed in range(10)
    )
    assert sorted(set(result["cluster_id"])) == values(
        spark.read.parquet(str(tmp_path / "a/centres")), "cluster_id"
    )

    rerun = (
        cluster_hours(series.repartition(5), str(tmp_path / "b"))
        .toPandas()
        .sort_values(["site", "hour_start"])
    )
    assert rerun["cluster_id"].tolist() == result["cluster_id"].tolist()


def test_extreme_outlier_does_not_cause_empty_clusters(tmp_path: Path):
    co2_values = [400 + hour / 1000 for hour in range(100)] + [9000.0]
    constant_gases = {"co_avg": 0.1, "ch4_avg": 2.0}
    rows = [
        row
        for hour, co2 in enumerate(co2_values)
        for row in make_hour_rows(hour, co2_avg=co2, **constant_gases)
    ]
    assert set(
        values(cluster_hours(table("l0_minutes", rows), str(tmp_path)), "cluster_id")
    ) == {0, 1, 2, 3}


def test_apportionment_recovers_known_sources(tmp_path: Path):
    rows = [
        row
        for hour in range(30)
        for row in make_hour_rows(hour, co_avg=0.1, co2_avg=400.0, ch4_avg=1.9)
    ]
    for offset, co in enumerate(np.linspace(0, 0.4, 41).tolist()):
        rows.append(
            minute(
                time_at(offset, hours=30),
                co_avg=0.1 + co,
                co2_avg=400 + 50 * co,
                ch4_avg=1.9 + 0.1 * co,
            )
        )
    rows += make_hour_rows(
        31, co_avg=0.2, co2_avg=412.0, ch4_avg=1.95
    ) + make_hour_rows(32, co2_avg=403.0)
    contributions = apportion_sources(table("l0_minutes", rows), str(tmp_path)).where(
        "contribution > 1e-9"
    )
    assert values(
        contributions.select(
            "hour_start", "gas", "source", F.round("contribution", 6).alias("amount")
        )
    ) == [
        (time_at(hours=30), "ch4", "traffic", 0.02),
        (time_at(hours=30), "co", "traffic", 0.2),
        (time_at(hours=30), "co2", "traffic", 10.0),
        (time_at(hours=31), "ch4", "gas_leak", 0.04),
        (time_at(hours=31), "ch4", "traffic", 0.01),
        (time_at(hours=31), "co", "traffic", 0.1),
        (time_at(hours=31), "co2", "respiration", 7.0),
        (time_at(hours=31), "co2", "traffic", 5.0),
        (time_at(hours=32), "co2", "unattributed", 3.0),
    ]


def test_site_without_plumes_falls_back_to_network_ratio_and_reports_source(
    tmp_path: Path,
):
    quiet_rows = [
        row
        for hour in range(30)
        for row in make_hour_rows(hour, "quiet", co_avg=0.1, co2_avg=400.0)
    ]
    quiet_rows += make_hour_rows(31, "quiet", co_avg=0.2, co2_avg=412.0)
    plume_rows = [
        minute(time_at(offset), co_avg=0.1 + offset / 100, co2_avg=400 + 0.7 * offset)
        for offset in range(41)
    ]

    def get_co2_contributions(rows: list[dict], subdir: str) -> list[tuple]:
        contributions = apportion_sources(
            table("l0_minutes", rows), str(tmp_path / subdir)
        ).where("gas = 'co2' AND contribution > 1e-9")
        return values(
            contributions.select(
                "source", F.round("contribution", 6).alias("amount"), "ratio_source"
            )
        )

    assert get_co2_contributions(quiet_rows + plume_rows, "both") == [
        ("respiration", 5.0, "network"),
        ("traffic", 7.0, "network"),
    ]
    assert get_co2_contributions(quiet_rows, "alone") == [("unattributed", 12.0, None)]


def test_contributions_sum_to_enhancement(
    spark: SparkSession, data_dir: str, tmp_path: Path
):
    key_columns = ["site", "gas", "hour_start"]
    contributions = apportion_sources(
        Dataset(spark, data_dir)["l0_minutes"], str(tmp_path)
    ).toPandas()
    expected = (
        load_expected_frame("background_enhancement", data_dir)
        .set_index(key_columns)["enhancement"]
        .sort_index()
    )
    assert (contributions["contribution"] >= 0).all()
    np.testing.assert_allclose(
        contributions.groupby(key_columns)["contribution"].sum(),
        expected.clip(lower=0),
        atol=1e-9,
    )
