"""Bootstrap a store from an archive that consists only of published files and spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegrid.plans.ingest import accepted_lines
from tracegrid.plans.publish import Store
from tracegrid.session import run_concurrently
from tracegrid.sources.published import read_progress_records
from tracegrid.sources.sheets import (
    read_variable_catalog,
    read_site_descriptions,
    read_sites,
    read_thresholds,
)
from tracegrid.variables import L1_FREQUENCIES, Level

STAGES = ("raw", "L0", "L1")


def convert_sheets(spark: SparkSession, sheets_dir: str, config_dir: str) -> None:
    """Convert a directory of CSV sheets into the four Parquet configuration tables.

    The sheets are ``sites.csv``, ``descriptions.csv``, ``thresholds.csv`` and ``variables_<stage>.csv``.
    """
    tables = {
        "sites": read_sites(spark, f"{sheets_dir}/sites.csv"),
        "site_descriptions": read_site_descriptions(
            spark, f"{sheets_dir}/descriptions.csv"
        ),
        "site_variables": read_variable_catalog(
            spark, {stage: f"{sheets_dir}/variables_{stage}.csv" for stage in STAGES}
        ),
        "thresholds": read_thresholds(
            spark, f"{sheets_dir}/thresholds.csv", L1_FREQUENCIES
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{config_dir}/{name}.parquet")


def import_published_archive(
    archive_dir: str, store: Store, keep_duplicates: bool = False
) -> None:
    """Load an archive's L0 and L1 files into a new store, followed by its progress records.

    Later runs resume from the checkpoints in those records. L0 rows with the same site and timestamp are averaged, as
    in a regular run, unless ``keep_duplicates`` is set. L1 rows are loaded unchanged. Rejected lines are written to
    ``<store>/rejected/<level>``.
    """
    spark, analyzer = store.spark, store.analyzer

    def read_level(level: Level) -> DataFrame:
        return accepted_lines(
            spark, archive_dir, level, f"{store.folder}/rejected/{level}", analyzer
        )

    l0, l1, progress_records = run_concurrently(
        spark,
        lambda: read_level("L0"),
        lambda: read_level("L1"),
        lambda: read_progress_records(spark, archive_dir),
    )
    if not keep_duplicates:
        l0 = l0.groupBy("site", "local_time").agg(
            *(F.avg(name).alias(name) for name in analyzer.l0_columns)
        )
    store.adopt(l0=l0, l1=l1)
    store.adopt(ledger=progress_records)
