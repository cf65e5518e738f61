"""Schemas and readers for the Parquet tables of an observatory network."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tracegrid.operators.minutes import Network
from tracegrid.variables import DEFAULT_ANALYZER, Analyzer


def double_columns_ddl(columns: Sequence[str]) -> str:
    """Return a DDL fragment that declares each measurement column as a double."""
    return ", ".join(f"`{name}` double" for name in columns)


SCHEMAS = {
    "raw_logs": "path string, site string, arrived_at timestamp_ntz, content string",
    "raw_samples": (
        "site string, source_file string, line_no bigint, utc_time timestamp_ntz, species int, "
        f"{double_columns_ddl(DEFAULT_ANALYZER.readings)}, arrived_at timestamp_ntz"
    ),
    "l0_minutes": f"site string, local_time timestamp_ntz, {double_columns_ddl(DEFAULT_ANALYZER.l0_columns)}",
    "l0_history": f"site string, local_time timestamp_ntz, {double_columns_ddl(DEFAULT_ANALYZER.l0_columns)}",
    "l1_stored": f"site string, freq int, local_time timestamp_ntz, {double_columns_ddl(DEFAULT_ANALYZER.l1_columns)}",
    "ledger": "site string, level string, last_time timestamp_ntz, run_id bigint",
    "published_lines": "site string, file_name string, line_no bigint, line string",
    "hour_reviews": "review_id bigint, site string, hour_start timestamp_ntz, faulty boolean",
    "sites": "site string, height double, utc_offset double",
    "site_descriptions": "site string, name string, state string, north string, west string, masl string, ut string",
    "site_variables": "site string, stage string, ordinal int, variable string, unit string",
    "thresholds": "freq int, variable string, min_count int",
}


@dataclass(frozen=True)
class Dataset:
    """A directory that stores each table as ``<name>.parquet``. Only the tables that are read need to exist."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def as_written(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, so missing columns are not filled with nulls."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def network(self, analyzer: Analyzer = DEFAULT_ANALYZER) -> Network:
        """Build a :class:`Network` from the site registry and the variable catalog."""
        return Network(self["sites"], self["site_variables"], analyzer)
