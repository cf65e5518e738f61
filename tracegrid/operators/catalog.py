"""The variable catalog: the variables each site has enabled at each stage, with their column order and units."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracegrid.functions.numbers import as_column
from tracegrid.operators.lookup import broadcast_if_small
from tracegrid.variables import DEFAULT_ANALYZER, Analyzer

# Fields that come first in every list of raw variables, mapped to their units.
TIME_FIELDS = {"DATE": "yyyy-mm-dd", "TIME": "HH:MM:SS"}

# Maximum number of raw variables per run, since each one becomes a column.
MAX_VARIABLES = 1000


def _get_required_entries(analyzer: Analyzer) -> dict[str, list[str]]:
    """Map each L0 column to the catalog entries it requires to be non-null, formatted as ``stage variable``."""
    required_entries = {"height": ["L0 Height"]}
    for gas in analyzer.gases:
        for variable in gas.variables:
            required_entries[variable.lower()] = [
                "raw species",
                f"raw {gas.header}",
                f"L0 {variable}",
            ]
    for variable in analyzer.averaged:
        required_entries[analyzer.column(variable)] = [
            f"raw {variable}",
            f"L0 {variable}",
        ]
    return required_entries


def _mask_unlisted_columns(
    df: DataFrame, catalog_df: DataFrame, required_entries: Mapping[str, list[str]]
) -> DataFrame:
    site_entries_df = catalog_df.groupBy("site").agg(
        F.collect_set(F.concat_ws(" ", "stage", "variable")).alias("listed")
    )
    enabled_flags_df = site_entries_df.withColumns(
        {
            f"has_{name}": F.size(F.array_except(F.lit(entries), "listed")) == 0
            for name, entries in required_entries.items()
        }
    ).drop("listed")
    return (
        df.join(broadcast_if_small(enabled_flags_df), "site", "left")
        .withColumns(
            {
                name: F.when(as_column(f"has_{name}"), as_column(name))
                for name in required_entries
            }
        )
        .select(*df.columns)
    )


def mask_disabled_columns(
    minutes_df: DataFrame, catalog_df: DataFrame, analyzer: Analyzer = DEFAULT_ANALYZER
) -> DataFrame:
    """Set L0 columns to null where the site has not enabled them or their raw inputs.

    A disabled reading always produces a null mean, so the raw-stage mask is applied here, to the minute aggregates,
    instead of to every sample.
    """
    return _mask_unlisted_columns(
        minutes_df, catalog_df, _get_required_entries(analyzer)
    )


def mask_disabled_readings(
    samples_df: DataFrame, catalog_df: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Set each raw variable to null for sites that have not enabled it."""
    required_entries = {
        analyzer.column(variable): [f"raw {variable}"]
        for variable in analyzer.log_variables
    }
    return _mask_unlisted_columns(samples_df, catalog_df, required_entries)


def get_raw_variables(catalog_df: DataFrame) -> list[str]:
    """Return the sorted names of readings enabled at any site. Raises ``ValueError`` above ``MAX_VARIABLES``."""
    entries_df = catalog_df.filter(
        (F.col("stage") == "raw") & ~F.col("variable").isin(*TIME_FIELDS)
    )
    variable_rows = entries_df.select("variable").distinct().take(MAX_VARIABLES + 1)
    if len(variable_rows) > MAX_VARIABLES:
        raise ValueError(
            f"The catalog enables more than {MAX_VARIABLES} raw variables; split it by groups of sites."
        )
    return sorted(row.variable for row in variable_rows)


def add_extras_to_catalog(catalog_df: DataFrame, extras: Sequence[str]) -> DataFrame:
    """Append each site's extra raw variables to its L0 and L1 entries if missing, keeping their raw units."""
    raw_extras_df = catalog_df.filter(
        (F.col("stage") == "raw") & F.col("variable").isin(*extras)
    )
    candidates_df = raw_extras_df.withColumn("stage", F.explode(F.lit(["L0", "L1"])))
    new_entries_df = candidates_df.join(
        catalog_df, ["site", "stage", "variable"], "left_anti"
    ).withColumn("added", F.lit(True))
    window = Window.partitionBy("site", "stage").orderBy(
        F.asc_nulls_first("added"), "ordinal", "variable"
    )
    entries_df = catalog_df.unionByName(new_entries_df, allowMissingColumns=True)
    return entries_df.withColumn("ordinal", F.row_number().over(window)).drop("added")


def get_column_layouts(
    catalog_df: DataFrame, stage: str, variables: Sequence[str]
) -> DataFrame:
    """Return the ``names`` and ``units`` of the given variables that each site has enabled, in column order.

    ``slots`` holds their 0-based indexes in ``variables``. Sites with none of them enabled are omitted.
    """
    variable_index = (
        F.array_position(F.lit(list(variables)), F.col("variable")) - 1
    ).cast("int")
    entry = F.struct(
        "ordinal",
        "variable",
        F.coalesce("unit", F.lit("")).alias("unit"),
        variable_index.alias("slot"),
    )
    return (
        catalog_df.filter(
            (F.col("stage") == stage) & F.col("variable").isin(*variables)
        )
        .groupBy("site")
        .agg(F.sort_array(F.collect_set(entry)).alias("entries"))
        .select("site", "entries.variable", "entries.unit", "entries.slot")
        .toDF("site", "names", "units", "slots")
    )


def get_reported_variables(headers_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """List, in column order, the raw variables that are enabled for a site and appear in one of its log headers.

    ``headers_df`` has one row per log with its ``site`` and ``header``. Every site's list starts with the time fields.
    """
    logged_df = headers_df.select(
        "site", F.explode_outer("header").alias("variable")
    ).distinct()
    enabled_df = catalog_df.filter(
        (F.col("stage") == "raw") & ~F.col("variable").isin(*TIME_FIELDS)
    )
    readings_df = enabled_df.join(
        logged_df, ["site", "variable"], "left_semi"
    ).withColumn("is_reading", F.lit(True))

    time_field_map = F.map_from_arrays(
        F.lit(list(TIME_FIELDS)), F.lit(list(TIME_FIELDS.values()))
    )
    time_fields_df = headers_df.select("site").distinct()
    time_fields_df = time_fields_df.select(
        "site", F.posexplode(time_field_map).alias("ordinal", "variable", "unit")
    )

    window = Window.partitionBy("site").orderBy(
        F.asc_nulls_first("is_reading"), "ordinal", "variable"
    )
    entries_df = readings_df.unionByName(time_fields_df, allowMissingColumns=True)
    return entries_df.select(
        "site", F.row_number().over(window).alias("column_no"), "variable", "unit"
    )
