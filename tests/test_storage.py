"""Tests for scratch storage, partitioned tables, and performance-critical query plans."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.compare import assert_same_table, get_physical_plan, run_sql
from tests.rows import (
    time_at,
    make_hour_rows,
    network,
    sample,
    table,
    values,
    write_dataset,
)
from tracegrid.analysis import network as comparisons
from tracegrid.operators import lookup
from tracegrid.operators.merge import with_month
from tracegrid.operators.minutes import compute_minute_statistics
from tracegrid.operators.rollup import compute_bucket_means
from tracegrid.operators.samples import MIN_SKEWED_MINUTE_ROWS
from tracegrid.quality import duplicates
from tracegrid.queries import analysis, files
from tracegrid.queries.definitions import load_sql
from tracegrid.sinks import tables
from tracegrid.sources.tables import Dataset
from tracegrid.storage import (
    Location,
    materialize,
    materialize_and_cleanup,
    create_scratch_folder,
    scratch_scope,
)


def test_scratch_folder_is_under_checkpoint_dir_and_deleted_on_scope_exit(
    spark: SparkSession,
):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    unscoped_dir = create_scratch_folder(spark, "lasting")
    with scratch_scope():
        scoped_dir = create_scratch_folder(spark, "passing")
        assert (
            scoped_dir.startswith(checkpoint_dir)
            and Location(spark, scoped_dir).exists()
        )
    assert (
        Location(spark, unscoped_dir).exists()
        and not Location(spark, scoped_dir).exists()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "anything")


@pytest.mark.parametrize("named_limit", [0, 100])
def test_reads_only_requested_partitions(
    spark: SparkSession, tmp_path: Path, monkeypatch, named_limit: int
):
    monkeypatch.setattr(tables, "MAX_NAMED_PARTITIONS", named_limit)
    schema = "value int, site string, month string"
    partitioned_table = tables.Table(
        spark, str(tmp_path / "table"), schema, ["site", "month"]
    )
    assert partitioned_table.read().isEmpty()
    rows = [
        (1, "007", "2019-08"),
        (2, "{a},[b]*", "2019-09"),
        (3, "007", "2019-09"),
        (4, "7", "2019-08"),
    ]
    partitioned_table.replace(table(schema, rows))
    pruned_df = partitioned_table.read_partitions(
        table(schema, [*rows[:2], (0, "absent", "2019-08")])
    )
    assert values(pruned_df) == rows[:2]
    assert values(partitioned_table.stored_partitions()) == sorted(
        row[1:] for row in rows
    )
    if named_limit:
        assert not any("site=7/" in path for path in pruned_df.inputFiles())


@pytest.mark.parametrize("unbounded", [False, True])
def test_write_sorts_files_and_splits_large_partition(
    spark, tmp_path: Path, monkeypatch, unbounded: bool
):
    monkeypatch.setattr(tables, "TASK_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    df = session.range(0, 100_000, 1, 8).selectExpr(
        "xxhash64(id) AS value", "'busy' AS site"
    )
    tables.write_table(df, str(tmp_path), ["site"], ["value"], unbounded=unbounded)
    parts = [
        pq.read_table(path)["value"].to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    assert (len(parts) > 1) == unbounded
    assert sum(map(len, parts)) == 100_000 and all(
        part == sorted(part) for part in parts
    )


def test_no_broadcast_hint_above_size_limit(
    spark: SparkSession, datasets: dict[str, str]
):
    sites = Dataset(spark, datasets["given"])["sites"]
    assert lookup.broadcast_if_small(sites, limit=10) is sites
    assert lookup.broadcast_if_small(sites) is not sites


def test_highly_compressed_table_is_not_broadcast_based_on_disk_size(
    spark: SparkSession,
):
    headers = materialize(
        spark.range(200_000).selectExpr("array_repeat('CO2_dry', 12) AS header"),
        "headers",
    )
    assert lookup.estimated_bytes(headers) < lookup.BROADCAST_LIMIT_BYTES / 10
    assert "Broadcast" not in get_physical_plan(
        headers.join(lookup.broadcast_if_fits(headers), "header", "left_semi")
    )
    assert lookup.fits_in_memory(materialize(headers.limit(1000), "headers"))


def test_salted_join_spreads_skewed_timestamp_across_partitions(
    spark: SparkSession, monkeypatch
):
    monkeypatch.setattr(duplicates, "FILES_PER_SLICE", 4)
    samples = table(
        "raw_samples", [sample(time_at(), file=f"{i:02}.dat") for i in range(40)]
    )
    assert values(duplicates.find_file_overlaps(samples), "shared_times") == [1] * (
        40 * 39 // 2
    )
    pairs = duplicates._salted_pair_join(samples, samples, ["site", "utc_time"])
    assert pairs.selectExpr("spark_partition_id()").distinct().count() > 3


def test_tiled_site_correlation_matches_sql_for_state_with_many_sites(
    spark: SparkSession, tmp_path: Path, monkeypatch
):
    monkeypatch.setattr(comparisons, "SITES_PER_TILE", 3)
    site_names = [f"s{i}" for i in range(11)]
    readings = [
        (hour, site, 400.0 + hour * i % 7)
        for hour in range(6)
        for i, site in enumerate(site_names)
    ]
    minutes = [
        row
        for hour, site, co2 in readings
        for row in make_hour_rows(hour, site, co2_avg=co2)
    ]
    sites = [{"site": site, "utc_offset": 0.0, "state": "A"} for site in site_names]
    folder = write_dataset(
        tmp_path, {"l0_minutes": minutes, "sites": sites, "site_descriptions": sites}
    )
    pairs = analysis.site_pair_correlation(spark, folder).toArrow()
    assert len(pairs) == 55
    assert_same_table(pairs, run_sql(load_sql("site_pair_correlation"), folder))


@pytest.mark.parametrize("query", [files.l0_export_files])
def test_results_match_sql_with_broadcast_disabled(
    spark, datasets: dict[str, str], monkeypatch, query
):
    monkeypatch.setattr(lookup, "estimated_bytes", lambda _: 2**40)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    folder = datasets["awkward"]
    assert_same_table(
        query(session, folder).toArrow(), run_sql(load_sql(query.__name__), folder)
    )


def test_skewed_timestamp_is_partially_aggregated_before_shuffle():
    skewed_rows = [
        sample(time_at(), line_no=line_no, co2_dry=400.0 + line_no)
        for line_no in range(MIN_SKEWED_MINUTE_ROWS)
    ]
    minutes = compute_minute_statistics(
        table("raw_samples", [*skewed_rows, sample(time_at(0, 59), co2_dry=402.0)]),
        network().sites,
    )
    assert re.search(
        r"Exchange hashpartitioning\(utc_time#\d+, site#\d+.*\n.*partial_min",
        get_physical_plan(minutes),
    )
    assert "REPARTITION" not in get_physical_plan(minutes)
    assert values(minutes.filter("gas = 'co2'"), "n", "mean") == [(2, 401.0)]


def test_all_five_resolutions_share_one_shuffle(
    spark: SparkSession, datasets: dict[str, str]
):
    data = Dataset(spark, datasets["given"])
    plan = get_physical_plan(
        compute_bucket_means(
            with_month(data["l0_minutes"]), data["thresholds"], rounding=False
        )
    )
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*site", plan)) == 1


@pytest.mark.parametrize("stored", [False, True])
def test_means_and_precision_share_one_scan(
    spark: SparkSession, datasets: dict[str, str], tmp_path, stored
):
    data = Dataset(spark, datasets["awkward"])
    series = with_month(data["l0_minutes"])
    if stored:
        l0_table = tables.l0_table(spark, f"{tmp_path}/l0")
        l0_table.replace(series)
        series = l0_table.read_partitions(series)
    means = compute_bucket_means(series, data["thresholds"])
    means.collect()
    executed_plan = (
        means._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*co2_avg", executed_plan)) == 1


def test_cleanup_deletes_intermediate_tables_and_keeps_result(spark: SparkSession):
    intermediate_files = []

    def build():
        intermediate_df = materialize(spark.range(3), "step")
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert values(materialize_and_cleanup(spark, build, "result")) == [0, 1, 2]
    assert intermediate_files and not any(
        Location(spark, file).exists() for file in intermediate_files
    )
