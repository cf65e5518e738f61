"""Reshape reports from wide form (one column per gas) to long form (one row per gas), and label subtotals.

Jobs aggregate in wide form, which shuffles a third as many rows, and reshape their results afterwards.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.functions.numbers import ColumnOrName, as_column
from tracegrid.variables import GASES, Gas

GasColumnsFactory = Callable[[Gas], Mapping[str, ColumnOrName]]


def _gas_struct_array(columns_fn: GasColumnsFactory, gases: Sequence[Gas]) -> Column:
    def build_struct(gas: Gas) -> Column:
        fields = (
            as_column(value).alias(name) for name, value in columns_fn(gas).items()
        )
        return F.struct(F.lit(gas.name).alias("gas"), *fields)

    return F.array(*map(build_struct, gases))


def select_per_gas(
    df: DataFrame,
    id_columns: Sequence[ColumnOrName],
    columns_fn: GasColumnsFactory,
    gases: Sequence[Gas] = GASES,
) -> DataFrame:
    """Return one row per input row and gas, with ``id_columns``, ``gas`` and the expressions from ``columns_fn``."""
    return df.select(*id_columns, F.inline(_gas_struct_array(columns_fn, gases)))


def aggregate_per_gas(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    aggregates_fn: GasColumnsFactory,
    gases: Sequence[Gas] = GASES,
) -> DataFrame:
    """Return one row per group and gas, with ``keys``, ``gas`` and the aggregates from ``aggregates_fn``."""
    aggregated = df.groupBy(*keys).agg(
        _gas_struct_array(aggregates_fn, gases).alias("gases")
    )
    return aggregated.select("*", F.inline("gases")).drop("gases")


def gas_values(series: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot the non-null minute means to ``site, local_time, gas, value``, keeping any ``extra_columns``."""
    values = select_per_gas(
        series, ["site", "local_time", *extra_columns], lambda gas: {"value": gas.avg}
    )
    return values.filter(F.col("value").isNotNull())


def scope_columns() -> list[Column]:
    """Return ``scope``, ``site`` and ``month`` labels for a cube or rollup, with ``*`` for rolled-up dimensions."""
    dimensions = F.concat_ws(
        "_", *(F.when(F.col(name).isNotNull(), name) for name in ("site", "month"))
    )
    scope = F.when(dimensions == "", "network").otherwise(dimensions)
    return [
        scope.alias("scope"),
        *(F.coalesce(name, F.lit("*")).alias(name) for name in ("site", "month")),
    ]
