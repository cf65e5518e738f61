"""Test reading logs, sheets and published files from disk, and verify written output byte for byte."""

import gzip
import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.compare import assert_same_table, load_expected_frame
from tests.rows import time_at, minute, network, sample, table, values, write_file
from tracegrid.operators.merge import with_month
from tracegrid.operators.rollup import compute_bucket_means
from tracegrid.plans.migrate import import_published_archive
from tracegrid.plans.publish import Store
from tracegrid.quality.archive import compare_exports
from tracegrid.queries.files import project_site_variables
from tracegrid.sinks.archive import unpack_logs
from tracegrid.sinks.exports import Exporter, AnnotatedFileWriter
from tracegrid.sinks.text import write_text
from tracegrid.sources.logs import build_log_format, to_wide_readings
from tracegrid.sources.published import read_series_lines
from tracegrid.sources.tables import Dataset
from tracegrid.sources.text import FileSelection, FileTree
from tracegrid.streaming.live import start_query
from tracegrid.streaming.watch import LogWatcher
from tracegrid.variables import GASES_ONLY_ANALYZER

# Synthetic log with a duplicate timestamp, a line with missing fields, a line with an extra field and an invalid date.
LOG = """\
DATE        TIME          species  CO     CO2_dry  CH4_dry
2019-08-01  06:00:00.000  1        0.12   410.0    1.90
2019-08-01  06:00:01.000  2        0.12   -9999    1.90
2019-08-01  06:00:02.000  3        0.12   411.0    NAN
2019-08-01  06:00:02.000  4        0.50   411.0    1.91
2019-08-01  06:00:03.000  4        0.14
2019-08-01  06:00:04.000  3        0.14   412.0    1.92   extra
2019-13-01  06:00:05.000  3        0.14   412.0    1.92
"""

BANNER = """\
Example Observatory Network
Peña Alta (s0), Example State
Lat 19.10 N, Lon 98.60 W, Alt 2300 masl
Time UTC-6h
"""
REPORT = (
    f"{BANNER}Missing data\n \nTime,CO_Avg,CO2_Avg,CH4_Avg\n2019-08-01,1439,1439,1440\n"
)


@pytest.fixture
def letterhead() -> AnnotatedFileWriter:
    return AnnotatedFileWriter(
        table(
            "site_descriptions",
            [("s0", "Peña Alta", "Example State", "19.10", "98.60", "2300", "6")],
        )
    )


@pytest.fixture
def exporter(tmp_path: Path, letterhead: AnnotatedFileWriter) -> Exporter:
    return Exporter(
        str(tmp_path), letterhead, network(analyzer=GASES_ONLY_ANALYZER).catalog
    )


@pytest.fixture
def series():
    measured_row = minute(
        time_at(1),
        co_avg=0.125,
        co_sd=0.0005,
        co2_avg=415.5,
        co2_sd=8.80340843,
        ch4_sd=-1e-6,
        height=10.0,
    )
    return with_month(table("l0_minutes", [measured_row, minute(time_at())]))


def list_files(folder: Path) -> list[str]:
    return sorted(
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    )


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (FileSelection("201908"), ["s0/BACKUP/a_20190801.dat", "s0/a_20190801.dat"]),
        (FileSelection(["201908", "A_"], exclude="Backup"), ["s0/a_20190801.dat"]),
        (FileSelection(sites=["s1"]), ["s1/a_20190901.dat"]),
        (FileSelection("2019.."), []),
        (FileSelection(sites=["s2"]), []),
    ],
)
def test_selection_terms_match_as_literal_substrings_of_relative_path(
    spark, tmp_path: Path, selection: FileSelection, expected
):
    for path in ("s0/a_20190801.dat", "s0/BACKUP/a_20190801.dat", "s1/a_20190901.dat"):
        write_file(tmp_path / "backup-201908", path, "A\n1")
    assert (
        values(
            FileTree(spark, str(tmp_path / "backup-201908"), selection).lines(
                build_log_format()
            ),
            "path",
        )
        == expected
    )


def test_excluded_files_are_never_opened(spark: SparkSession, tmp_path: Path):
    for name in ("wanted", "backup"):
        write_file(tmp_path, f"s0/{name}.dat", "A\n1")
    lines_df = FileTree(spark, str(tmp_path), FileSelection(exclude="backup")).lines(
        build_log_format()
    )
    (tmp_path / "s0/backup.dat").unlink()
    assert values(lines_df, "path", "line") == [("s0/wanted.dat", "1")]


def test_files_with_different_columns_are_aligned_by_name(
    spark: SparkSession, tmp_path: Path
):
    write_file(tmp_path, "s0/1.dat", "DATE TIME A B\n2019-08-01 00:00:00 1 2")
    write_file(
        tmp_path, "s0/2.dat", "C\tA\tTIME\tDATE\r\n3\t4\t00:00:01\t2019-08-01\r\n"
    )
    readings_df = to_wide_readings(
        FileTree(spark, str(tmp_path)).lines(build_log_format()), ["A", "B", "C"]
    )
    assert values(readings_df, "a", "b", "c") == [(1.0, 2.0, None), (4.0, None, 3.0)]


def test_readings_are_null_unless_enabled_in_catalog(
    datasets: dict[str, str], spark: SparkSession
):
    projected_counts = (
        project_site_variables(spark, datasets["awkward"])
        .toPandas()
        .groupby("site")
        .count()
    )
    ingested_counts = (
        load_expected_frame("ingest_raw_logs", datasets["awkward"])
        .groupby("site")
        .count()
    )
    assert projected_counts["line_no"].equals(ingested_counts["line_no"])
    assert (
        projected_counts.loc["plain", "ch4_dry"]
        == ingested_counts.loc["plain", "ch4_dry"]
    )
    assert (
        projected_counts.loc["007", "ch4_dry"]
        == projected_counts.loc["uncatalogued", "co"]
        == 0
    )
    assert projected_counts.loc["plain", "cell_°c"] > 0


def test_arbitrary_variable_names_map_to_unique_columns(
    spark: SparkSession, tmp_path: Path
):
    names = ["CO", "Cav.Temp", "Site", "`a`", "co", "co_2", "header", "reason"]
    write_file(
        tmp_path,
        "s0/1.dat",
        f"DATE TIME {' '.join(names)}\n2019-08-01 00:00:00 1 2 3 4 5 6 7 8",
    )
    catalog_df = table(
        "site_variables", [("s0", "raw", 0, name, None) for name in names[:-1]]
    )
    (row,) = to_wide_readings(
        FileTree(spark, str(tmp_path)).lines(build_log_format()), names, catalog_df
    ).collect()
    expected = {
        "co": 1,
        "cav.temp": 2,
        "site_2": 3,
        "`a`": 4,
        "co_2": 5,
        "co_2_2": 6,
        "header": 7,
        "reason": None,
    }
    assert row.site == "s0" and {name: row[name] for name in expected} == expected


def test_splitting_large_files_across_tasks_preserves_result(
    spark, datasets: dict[str, str], tmp_path: Path
):
    unpack_logs(Dataset(spark, datasets["awkward"])["raw_logs"], str(tmp_path))
    split_df = FileTree(spark, str(tmp_path), split_bytes=9_000).lines(
        build_log_format([1])
    )
    assert_same_table(
        split_df.toArrow(),
        FileTree(spark, str(tmp_path)).lines(build_log_format([1])).toArrow(),
    )


@pytest.mark.parametrize("split_bytes", [3, 10_000])
def test_batch_and_stream_read_raw_bytes_regardless_of_file_name_or_size(
    spark, tmp_path: Path, split_bytes: int
):
    # Synthetic files that other readers would skip as hidden, strip or decompress.
    contents = {
        "s0/marked.dat": "\xef\xbb\xbfA B\r\n1 2\r\n3",
        "s0/plain.dat.gz": "A\n1\n",
        "s0/packed.dat.gz": gzip.compress(
            b"A\n1\n" * 99, compresslevel=0, mtime=0
        ).decode("latin-1"),
        "s0/_u.dat": "\n \n\n\n\n\nLate header\n\na line that is longer than several splits\n2\n",
        "s0/_old/.b.dat": "A\n1",
        "_s1/.raw/2019/08/a:1.dat": "A\n1",
        "s0/blank.dat": "\n" * 9,
        "s0/empty.dat": "",
    }
    expected = []
    for path, content in contents.items():
        write_file(tmp_path, f"logs/{path}", content)
        lines = [
            (line_no, line)
            for line_no, line in enumerate(content.split("\n"))
            if line.strip(" \t\r")
        ]
        expected += [
            (path, line_no, line, re.findall("[^ \t\r]+", lines[0][1]))
            for line_no, line in lines[1:]
        ]
    tree = FileTree(spark, str(tmp_path / "logs"), split_bytes=split_bytes)
    writer = (
        LogWatcher(tree, str(tmp_path / "journal"))
        .lines()
        .writeStream.option("path", str(tmp_path / "lines"))
    )
    start_query(writer, str(tmp_path / "checkpoint")).awaitTermination()
    for lines in (
        tree.lines(build_log_format()),
        spark.read.parquet(str(tmp_path / "lines")),
    ):
        assert values(lines, "path", "line_no", "line", "header") == sorted(expected)


def test_unpack_logs_prevents_path_traversal(spark: SparkSession, tmp_path: Path):
    # Synthetic path traversal attempts, plus one safe path.
    paths = ["../out.dat", "s0/../../out.dat", "s0/raw/ok.dat"]
    unpack_logs(
        table("raw_logs", [(path, "s0", time_at(), "A\n1") for path in paths]),
        str(tmp_path / "tree"),
    )
    assert all(path.startswith("tree/") for path in list_files(tmp_path))
    assert "tree/s0/raw/ok.dat" in list_files(tmp_path)
    assert (
        values(
            FileTree(spark, str(tmp_path / "tree")).lines(build_log_format()), "path"
        )
        == paths
    )


def test_failed_write_preserves_existing_file_and_can_be_retried(
    spark: SparkSession, tmp_path: Path
):
    def write_rows(text_expr: str) -> None:
        df = spark.range(0, 50_000, 1, 1)
        write_text(
            df.selectExpr(
                "if(id = 49999, 's0/a.dat', NULL) AS location", f"{text_expr} AS text"
            ),
            str(tmp_path),
        )

    write_file(tmp_path, "s0/a.dat", "old")
    with pytest.raises(Exception, match="lost on the way"):
        write_rows("if(id < 45000, 'x', raise_error('lost on the way'))")
    assert values(FileTree(spark, str(tmp_path)).files(), "content") == ["old"]
    write_rows("'é'")
    assert values(FileTree(spark, str(tmp_path)).files(), "content") == ["é" * 50_000]


def test_l0_exports_match_published_layout(exporter: Exporter, series, tmp_path: Path):
    write_file(tmp_path, "s0/L0/2019-08-S0_L0_gei.dat", "an older export\n" * 100)
    exporter.write_series(series, "L0")
    exporter.write_reports(series, "L0")
    assert list_files(tmp_path) == [
        "s0/L0/2019-08-S0_L0_gei.dat",
        "s0/L0/2019-08-S0_L0_gei_STAT.csv",
    ]
    assert (tmp_path / "s0/L0/2019-08-S0_L0_gei.dat").read_bytes().decode(
        "latin-1"
    ) == (
        f"{BANNER}Greenhouse Gas data\n \n"
        "Time,CO_Avg,CO_SD,CO2_Avg,CO2_SD,CH4_Avg,CH4_SD,Height\n"
        "yyyy-mm-dd HH:MM:SS,ppm,ppm,ppm,ppm,ppm,ppm,m\n"
        "2019-08-01 00:00:00,null,null,null,null,null,null,null\n"
        "2019-08-01 00:01:00,0.125,0.0005,415.5,8.8034,null,0.0,10.0\n"
    )
    assert (tmp_path / "s0/L0/2019-08-S0_L0_gei_STAT.csv").read_bytes().decode(
        "latin-1"
    ) == REPORT


def test_l1_exports_have_a_folder_per_resolution_and_one_for_reports(
    exporter: Exporter, series, tmp_path: Path
):
    means_df = compute_bucket_means(series, table("thresholds"))
    exporter.write_series(means_df, "L1")
    exporter.write_reports(means_df, "L1")
    expected = [
        f"s0/L1/{folder}/2019-08-S0_L1_gei.dat"
        for folder in ("10min", "1min", "30min", "5min", "Hora")
    ]
    assert list_files(tmp_path) == [*expected, "s0/L1/stat/2019-08-S0_L1_gei_STAT.csv"]
    assert (tmp_path / "s0/L1/stat/2019-08-S0_L1_gei_STAT.csv").read_text(
        "latin-1"
    ) == REPORT


def test_reconciliation_detects_missing_extra_and_changed_minutes(
    spark, exporter: Exporter, series, tmp_path: Path
):
    exporter.write_series(series, "L0")
    stored_df = table(
        "l0_minutes", [minute(time_at(1), co_avg=0.5), minute(time_at(2))]
    )
    comparison_df = compare_exports(stored_df, read_series_lines(spark, str(tmp_path)))
    assert values(
        comparison_df, "matching", "changed", "not_exported", "not_stored"
    ) == [(0, 1, 1, 1)]


def test_reconciliation_compares_only_columns_present_in_file(
    spark: SparkSession, tmp_path: Path
):
    lines = [
        *"012345",
        "Time,CO2_Avg",
        "units",
        "2019-08-01 00:00:00,999",
        "2019-08-01 00:01:00,400",
    ]
    write_file(tmp_path, "s0/L0/2019-08-S0_L0_gei.dat", "\n".join(lines))
    stored_df = table(
        "l0_minutes",
        [minute(time_at(step), co2_avg=400.0, co_avg=0.1) for step in range(2)],
    )
    assert values(
        compare_exports(stored_df, read_series_lines(spark, str(tmp_path))),
        "matching",
        "changed",
    ) == [(1, 1)]


def test_archive_import_keeps_all_l1_months_regardless_of_site_name(
    spark, exporter: Exporter, tmp_path: Path
):
    sites = ["station", "l0"]
    rows = [
        {**minute(time_at(days=-day), site, co2_avg=400.123456), "freq": freq}
        for site in sites
        for freq in (5, 60)
        for day in (0, 0, 20, 50)
    ]
    archive_exporter = replace(
        exporter,
        folder=str(tmp_path / "archive"),
        catalog=network(sites=sites).catalog,
        places=None,
    )
    archive_exporter.write_series(with_month(table("l1_stored", rows)), "L1")
    write_file(
        tmp_path, "archive/l0/L1/l0_record_L1.txt", "Last upload\n2019-08-01 00:00:00\n"
    )
    write_file(
        tmp_path,
        "archive/l0/L1/1min/2019-08-L0_L1_gei.dat",
        "\n".join([*"012345", "Time", "units", "never"]),
    )
    store = Store(spark, str(tmp_path / "store"))
    import_published_archive(archive_exporter.folder, store)
    assert values(store.l1.read().drop("month")) == values(table("l1_stored", rows))
    assert store.l0.read().isEmpty() and values(
        store.ledger.read(), "site", "level"
    ) == [("l0", "L1")]
    assert values(
        spark.read.parquet(f"{store.folder}/rejected/L1"), "freq", "line_no", "line"
    ) == [(1, 8, "never")]


def test_full_series_round_trips_through_export_and_import(
    spark: SparkSession, data_dir: str, tmp_path: Path
):
    dataset = Dataset(spark, data_dir)
    stored_df = dataset["l0_minutes"]
    catalog_df = dataset["site_variables"]
    Exporter(
        str(tmp_path), AnnotatedFileWriter(dataset["site_descriptions"]), catalog_df
    ).write_series(with_month(stored_df), "L0")
    comparison_df = compare_exports(stored_df, read_series_lines(spark, str(tmp_path)))
    assert values(comparison_df.groupBy().sum()) == [(stored_df.count(), 0, 0, 0)]
