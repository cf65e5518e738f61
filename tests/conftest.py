"""Shared fixtures for the Spark session and the test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import build_edge_case_tables, with_duplicate_timestamps
from tests.rows import write_dataset
from tracegrid.operators.samples import MIN_SKEWED_MINUTE_ROWS
from tracegrid.session import start_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving time to expose expressions that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


class Datasets(dict[str, str]):
    """Dataset directories by name. Only tests that use the ``given`` dataset require ``TEST_DATA_DIR``."""

    def __missing__(self, name: str) -> str:
        if name != "given":
            raise KeyError(name)
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR is not set")
        return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def datasets(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Input datasets: ``given`` (external), ``awkward`` (edge cases), ``stuck`` (plus timestamp skew) and ``empty``."""
    edge_case_tables = build_edge_case_tables()
    skewed_tables = edge_case_tables | {
        "raw_samples": with_duplicate_timestamps(
            edge_case_tables["raw_samples"], MIN_SKEWED_MINUTE_ROWS
        )
    }
    return Datasets(
        awkward=write_dataset(tmp_path_factory.mktemp("awkward"), edge_case_tables),
        stuck=write_dataset(tmp_path_factory.mktemp("stuck"), skewed_tables),
        empty=write_dataset(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture(params=["given", "awkward"])
def data_dir(request: pytest.FixtureRequest, datasets: dict[str, str]) -> str:
    return datasets[request.param]
