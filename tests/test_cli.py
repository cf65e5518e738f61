"""End-to-end CLI tests, from importing spreadsheets and legacy files to writing new exports."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.rows import time_at, make_co2_samples, values, write_file, write_log
from tracegrid.cli import main
from tracegrid.sources.tables import Dataset

# Synthetic configuration.
SHEETS = {
    "sites": "Site,Height,UTC\ns0,10,-6\ns1,,-5.5\n",
    "descriptions": 'Site,Name,State,North,West,MASL,UT\ns0,"Ridge, North",Example,19.10,98.60,2300,6\n',
    "thresholds": "CO2_Avg,Height\n2,45\n",
    "variables_raw": ",species,CO2_dry,N2O\n,,ppm,ppb\ns0,x,1,\ns1,x,,x\n",
    "variables_L0": ",Height,CO2_Avg\n,m,ppm\ns0,x,x\n",
    "variables_L1": "Site,CO2_Avg\nUnit,ppm\ns0,x\n",
}


@pytest.fixture
def config(tmp_path: Path) -> str:
    for name, text in SHEETS.items():
        write_file(tmp_path, f"sheets/{name}.csv", text)
    main(["sheets", "--sheets", f"{tmp_path}/sheets", "--config", f"{tmp_path}/config"])
    return f"{tmp_path}/config"


def test_sheets_command_creates_config_tables(spark: SparkSession, config: str):
    tables = Dataset(spark, config)
    assert values(tables["sites"]) == [("s0", 10.0, -6.0), ("s1", None, -5.5)]
    assert values(tables["site_descriptions"], "name", "north") == [
        ("Ridge, North", "19.10")
    ]
    assert values(tables["thresholds"].filter("variable = 'Height'"), "min_count") == [
        1,
        4,
        8,
        23,
        45,
    ]
    assert values(tables["site_variables"].filter("stage <> 'L0'")) == [
        ("s0", "L1", 0, "CO2_Avg", "ppm"),
        ("s0", "raw", 0, "species", None),
        ("s0", "raw", 1, "CO2_dry", "ppm"),
        ("s1", "raw", 0, "species", None),
        ("s1", "raw", 2, "N2O", "ppb"),
    ]


def test_runs_resume_from_imported_archive(
    config: str, tmp_path: Path, capsys: pytest.CaptureFixture
):
    legacy_lines = [
        *"012345",
        "Time,CO2_Avg",
        "units",
        "2019-08-01 00:00:00,400.0",
        "2019-08-01 00:01:00,402.0",
    ]
    write_file(
        tmp_path, "archive/s0/L0/2019-08-S0_L0_gei.dat", "\r\n".join(legacy_lines)
    )
    write_file(
        tmp_path,
        "archive/s0/L0/s0_record.txt",
        "Last upload\r\n2019-08-01 00:01:00\r\n",
    )
    samples = [
        row
        for step in range(3)
        for row in make_co2_samples(time_at(step, hours=6), 406.0)
    ]
    write_log(tmp_path, "logs/s0/201908.dat", samples)
    common_args = ["--store", f"{tmp_path}/store", "--config", config]
    common_args += ["--exports", f"{tmp_path}/archive", "--network-name", "Net"]

    def read_export(path: str) -> list[str]:
        return (tmp_path / "archive/s0" / path).read_text().splitlines()

    main(
        ["adopt", "--store", f"{tmp_path}/store", "--published", f"{tmp_path}/archive"]
    )
    main(
        [
            "l0",
            "--logs",
            f"{tmp_path}/logs",
            "--months",
            "2019-08",
            "--sites",
            "s0",
            *common_args,
        ]
    )
    main(["l1", *common_args])
    assert (
        capsys.readouterr().out
        == "Published 1 site-months of L0.\nPublished 1 site-months of L1.\n"
    )
    assert read_export("L0/2019-08-S0_L0_gei.dat")[:2] == [
        "Net",
        "Ridge, North (s0), Example",
    ]
    assert read_export("L0/2019-08-S0_L0_gei.dat")[8:] == [
        "2019-08-01 00:00:00,null,400.0",
        "2019-08-01 00:01:00,10.0,404.0",
        "2019-08-01 00:02:00,10.0,406.0",
    ]
    assert read_export("L1/Hora/2019-08-S0_L1_gei.dat")[8:] == [
        "2019-08-01 00:00:00,403.3"
    ]
    main(
        ["refresh", "--months", "2019-08", "--unrounded", "--no-reports", *common_args]
    )
    assert read_export("L1/Hora/2019-08-S0_L1_gei.dat")[8:] == [
        "2019-08-01 00:00:00,403.3333"
    ]


def test_continuous_watch_publishes_logs_as_they_arrive(
    spark: SparkSession, config: str, tmp_path: Path
):
    export_path = tmp_path / "public/s0/L0/2019-08-S0_L0_gei.dat"
    path_args = [
        "--logs",
        f"{tmp_path}/logs",
        "--store",
        f"{tmp_path}/store",
        "--exports",
        f"{tmp_path}/public",
    ]
    (tmp_path / "logs/s0").mkdir(parents=True)

    def upload_log(minute: int) -> None:
        write_log(
            tmp_path,
            "upload.dat",
            make_co2_samples(time_at(minute, hours=6), 400.0 + minute),
        )
        (tmp_path / "upload.dat").rename(tmp_path / f"logs/s0/{minute}.dat")

    def wait_until(condition: Callable[[], bool]) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert not watch_future.done(), watch_future.exception()
            assert time.monotonic() < deadline
            time.sleep(0.2)

    spark.streams.resetTerminated()
    with ThreadPoolExecutor(1) as pool:
        watch_future = pool.submit(
            main, ["watch", "--every", "1 second", "--config", config, *path_args]
        )
        try:
            wait_until(lambda: len(spark.streams.active) == 2)
            for minute in range(2):
                upload_log(minute)
                wait_until(
                    (tmp_path / f"store/watch/checkpoint/commits/{minute}").exists
                )
        finally:
            for query in spark.streams.active:
                query.stop()
    assert export_path.read_text().splitlines()[8:] == [
        "2019-08-01 00:00:00,10.0,400.0",
        "2019-08-01 00:01:00,10.0,401.0",
    ]


def test_reversed_month_range_is_a_usage_error(capsys: pytest.CaptureFixture):
    with pytest.raises(SystemExit):
        main(
            [
                "reprocess",
                "--store",
                "s",
                "--config",
                "c",
                "--logs",
                "l",
                "--months",
                "2020-02:2020-01",
            ]
        )
    assert "2020-02 is after 2020-01" in capsys.readouterr().err
