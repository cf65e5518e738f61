"""Helpers for comparing Spark results with their SQL definitions, ignoring row order."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tracegrid.queries.definitions import load_sql
from tracegrid.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL on the Parquet tables in ``data_dir``, which may be single files or Spark output directories."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(statement).to_arrow_table()


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    scalar_fields = (
        field for field in table.schema if not pa.types.is_nested(field.type)
    )
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()


def assert_same_table(
    actual: pa.Table, expected: pa.Table, rtol: float = 1e-9, atol: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, comparing floating-point values within the tolerances."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=rtol, atol=atol
    )


def load_expected_frame(name: str, data_dir: str) -> pd.DataFrame:
    """Run a SQL definition or shared fragment and return its rows as input for a brute-force reference computation."""
    return run_sql(
        f"WITH samples AS (FROM raw_samples) FROM ({load_sql(name)})", data_dir
    ).to_pandas()


def assert_rows(df: DataFrame, expected_rows: list[tuple], rtol: float = 1e-9) -> None:
    """Assert that ``df`` contains exactly ``expected_rows``, which must not be empty."""
    actual = df.toArrow()
    assert expected_rows
    expected = pa.Table.from_pylist(
        [dict(zip(actual.column_names, row, strict=True)) for row in expected_rows],
        actual.schema,
    )
    assert_same_table(actual, expected, rtol)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
