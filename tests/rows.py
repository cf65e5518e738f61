"""Helpers for building small test tables and input files."""

import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracegrid.operators.minutes import Network
from tracegrid.sources.tables import SCHEMAS
from tracegrid.variables import DEFAULT_ANALYZER, Analyzer

START = datetime(2019, 8, 1)

Rows = Iterable[Sequence | Mapping]


def time_at(
    minutes: float = 0, seconds: float = 0, hours: float = 0, days: float = 0
) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(days=days, hours=hours, minutes=minutes, seconds=seconds)


def _to_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(schema: str, rows: Rows = ()) -> DataFrame:
    """Create a DataFrame from a DDL schema or an input table name. Columns omitted from a mapping row are null."""
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return SparkSession.active().createDataFrame(
        _to_arrow_table(struct_type, rows), struct_type
    )


def write_dataset(directory: Path, tables: Mapping[str, Rows]) -> str:
    """Write every input table to a directory as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(StructType.fromDDL(schema), tables.get(name, ())),
            directory / f"{name}.parquet",
        )
    return str(directory)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as sorted tuples, or as scalars if there is only one column."""
    selected_df = df.select(*(columns or df.columns))
    sorted_rows = [
        tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()
    ]
    return (
        [row[0] for row in sorted_rows]
        if len(selected_df.columns) == 1
        else sorted_rows
    )


def minute(time: datetime, site: str = "s0", **columns: float | None) -> dict:
    """Build an ``l0_minutes`` row."""
    return {"site": site, "local_time": time, **columns}


def make_hour_rows(
    hour: int, site: str = "s0", count: int = 30, **columns: float
) -> list[dict]:
    """Build constant-valued minute rows for one hour. The default count is the minimum needed for hourly means."""
    return [minute(time_at(step, hours=hour), site, **columns) for step in range(count)]


def sample(
    time: datetime | None,
    species: int | None = 2,
    site: str = "s0",
    file: str = "a.dat",
    **columns,
) -> dict:
    """Build a ``raw_samples`` row. ``line_no`` is derived from the timestamp unless provided."""
    line_no = int((time - START).total_seconds() * 1000) % 10**9 if time else 0
    row = {
        "site": site,
        "source_file": f"{site}/{file}",
        "line_no": line_no,
        "utc_time": time,
        "species": species,
    }
    return {**row, "arrived_at": START, **columns}


def make_co2_samples(
    start: datetime, concentration: float, count: int = 30, **columns
) -> list[dict]:
    """Build samples with a constant CO2 concentration at one-second intervals."""
    return [
        sample(start + timedelta(seconds=step), co2_dry=concentration, **columns)
        for step in range(count)
    ]


def network(
    offset: float = 0.0,
    sites: Sequence[str] = ("s0",),
    analyzer: Analyzer = DEFAULT_ANALYZER,
) -> Network:
    """Build a network whose sites each have a 10 m inlet and every variable enabled."""
    stages = {
        "raw": analyzer.log_variables,
        "L0": analyzer.l0_variables,
        "L1": analyzer.l1_variables,
    }
    catalog = [
        (site, stage, ordinal, variable, "m" if variable == "Height" else "ppm")
        for site in sites
        for stage, variables in stages.items()
        for ordinal, variable in enumerate(variables)
    ]
    return Network(
        table("sites", [(site, 10.0, offset) for site in sites]),
        table("site_variables", catalog),
        analyzer,
    )


def write_log(directory: Path, path: str, samples: Iterable[Mapping]) -> None:
    """Write CO2 samples as a log file."""
    lines = [
        f"{row['utc_time'].isoformat(' ')} {row['species']} {row['co2_dry']}"
        for row in samples
    ]
    write_file(directory, path, "\n".join(["DATE TIME species CO2_dry", *lines]))


def write_file(directory: Path, path: str, text: str) -> None:
    """Write a Latin-1 file at ``path`` relative to ``directory``."""
    target = directory / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(text.encode("latin-1"))


def corrupt_file(path: Path) -> None:
    """Overwrite a file with invalid content, preserving its size and modification time."""
    original_stat = path.stat()
    path.write_bytes((b"?\n" * original_stat.st_size)[: original_stat.st_size])
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
