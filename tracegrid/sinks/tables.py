"""Partitioned Parquet tables that are updated by overwriting whole partitions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracegrid.operators.lookup import estimated_bytes
from tracegrid.operators.merge import MONTH_KEY
from tracegrid.session import get_shuffle_partitions
from tracegrid.sources.tables import SCHEMAS, double_columns_ddl
from tracegrid.storage import Location
from tracegrid.variables import DEFAULT_ANALYZER, Analyzer

# Up to this many partitions are selected with an IN filter, so the rest are pruned. Larger sets use a semi join.
MAX_NAMED_PARTITIONS = 10_000

# Maximum write size that a single task can safely handle.
TASK_BYTES = 64 * 1024 * 1024

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Table:
    """A partitioned Parquet table with a declared schema.

    Attributes:
        spark: The Spark session.
        path: The table directory, which need not exist yet.
        schema: The schema as a DDL string, including partition columns.
        partitions: The partition columns.
        order: The columns to sort by within each file.
        spread: The columns to repartition by before writing. Defaults to the partition columns; an empty sequence
            skips the shuffle.
        unbounded: Whether partition size is unbounded, so a large write may need to split a partition across tasks.
    """

    spark: SparkSession
    path: str
    schema: str
    partitions: Sequence[str]
    order: Sequence[str] = ()
    spread: Sequence[str] | None = None
    unbounded: bool = False

    def read(self) -> DataFrame:
        """Read the table's current rows, or return an empty DataFrame if it has never been written."""
        return self._scan(
            [self.path] if Location(self.spark, self.path).exists() else []
        )

    def read_partitions(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions whose keys appear in ``keys_df``.

        Other partitions are not opened, and other top-level directories are not listed.
        """
        partitions_df = keys_df.select(*self.partitions).distinct()
        partition_key = F.concat_ws("/", *self.partitions)
        key_rows = partitions_df.select(
            F.col(self.partitions[0]).cast("string"), partition_key
        ).take(MAX_NAMED_PARTITIONS + 1)
        if len(key_rows) > MAX_NAMED_PARTITIONS:
            rows = self._scan(self._top_folders(self._tops(partitions_df)))
            return rows.join(partitions_df, list(self.partitions), "left_semi").select(
                *self._fields.names
            )
        return self._scan(self._top_folders(value for value, _ in key_rows)).filter(
            partition_key.isin([key for _, key in key_rows])
        )

    def stored_partitions(self, below: DataFrame | None = None) -> DataFrame:
        """Return the non-empty partitions, optionally limited to the top-level partition values in ``below``.

        Partition values come from directory names; no file is opened.
        """
        directories = self._top_folders(None if below is None else self._tops(below))
        if not directories:
            return self._scan([]).select(*self.partitions)
        listing_schema = StructType(
            [
                *StructType.fromDDL(_BINARY_FILE_SCHEMA),
                *(self._fields[name] for name in self.partitions),
            ]
        )
        files_df = self.spark.read.load(
            directories, "binaryFile", listing_schema, basePath=self.path
        )
        return files_df.select(*self.partitions).distinct()

    def _tops(self, rows: DataFrame) -> list[str]:
        return [
            value
            for (value,) in rows.select(F.col(self.partitions[0]).cast("string"))
            .distinct()
            .collect()
        ]

    def _top_folders(self, partition_values: Iterable[str] | None) -> list[str]:
        prefix = f"{self.partitions[0]}="
        if partition_values is None:
            return Location(self.spark, self.path).child_paths(
                lambda name: name.startswith(prefix)
            )
        dir_names = {f"{prefix}{value}" for value in partition_values}
        return Location(self.spark, self.path).child_paths(
            lambda name: unquote(name) in dir_names
        )

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _scan(self, directories: Sequence[str]) -> DataFrame:
        if not directories:
            return self.spark.range(0).to(self._fields).limit(0)
        return (
            self.spark.read.schema(self._fields)
            .option("basePath", self.path)
            .parquet(*directories)
            .to(self._fields)
        )

    def _shared_out(self, rows: DataFrame) -> DataFrame:
        shuffle_keys = self.partitions if self.spread is None else self.spread
        if not shuffle_keys:
            return rows
        if self.unbounded and estimated_bytes(rows) > TASK_BYTES:
            return rows.hint("rebalance", *shuffle_keys)
        return rows.repartition(get_shuffle_partitions(self.spark), *shuffle_keys)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``. This operation is idempotent."""
        # Dynamic overwrite commits one partition at a time; append avoids that cost on the first write.
        mode = "overwrite" if Location(self.spark, self.path).children() else "append"
        (
            self._shared_out(rows)
            .select(*self._fields.names)
            .sortWithinPartitions(*self.partitions, *self.order)
            .write.partitionBy(*self.partitions)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode=mode)
        )


def l0_table(
    spark: SparkSession, path: str, analyzer: Analyzer = DEFAULT_ANALYZER
) -> Table:
    """Return the table of 1-minute series, partitioned by site and local month."""
    schema = f"site string, local_time timestamp_ntz, {double_columns_ddl(analyzer.l0_columns)}, month string"
    return Table(spark, path, schema, MONTH_KEY, ["local_time"])


def l1_table(
    spark: SparkSession,
    path: str,
    analyzer: Analyzer = DEFAULT_ANALYZER,
    repeats: bool = False,
) -> Table:
    """Return the table of downsampled means, partitioned by frequency, site and local month.

    Set ``repeats`` if a time bucket may have multiple rows.
    """
    schema = f"site string, freq int, local_time timestamp_ntz, {double_columns_ddl(analyzer.l1_columns)}, month string"
    return Table(
        spark,
        path,
        schema,
        ["freq", *MONTH_KEY],
        ["local_time"],
        spread=MONTH_KEY,
        unbounded=repeats,
    )


def ledger_table(spark: SparkSession, path: str) -> Table:
    """Return the ledger table.

    Each run's entries share a ``page``, and many pages are compacted into the single file of a ``volume`` partition.
    """
    schema = f"{SCHEMAS['ledger']}, page string, volume string"
    return Table(spark, path, schema, ["volume"], ["site", "last_time"], unbounded=True)


def write_table(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    order: Sequence[str] = (),
    spread: Sequence[str] | None = None,
    unbounded: bool = False,
) -> DataFrame:
    """Write ``rows`` to a :class:`Table` using the DataFrame's schema, then read the table back."""
    table = Table(
        rows.sparkSession,
        path,
        rows.schema.toNullable().toDDL(),
        partition_cols,
        order,
        spread,
        unbounded,
    )
    table.replace(rows)
    return table.read()
