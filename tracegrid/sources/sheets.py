"""Read CSV exports of configuration spreadsheets into the input tables that the jobs expect."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _read_csv(spark: SparkSession, path: str, header: bool) -> DataFrame:
    return spark.read.csv(path, header=header, multiLine=True, escape='"')


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``sites`` table from a sheet with the columns ``Site``, ``Height`` and ``UTC``."""
    return _read_csv(spark, path, header=True).select(
        F.col("Site").alias("site"),
        F.col("Height").cast("double").alias("height"),
        F.col("UTC").cast("double").alias("utc_offset"),
    )


def read_site_descriptions(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``site_descriptions`` table from a sheet with matching columns, keeping all values as raw strings."""
    columns = ["Site", "Name", "State", "North", "West", "MASL", "UT"]
    return _read_csv(spark, path, header=True).select(
        *(F.col(name).alias(name.lower()) for name in columns)
    )


def read_variable_catalog(
    spark: SparkSession, paths_by_stage: Mapping[str, str]
) -> DataFrame:
    """Read the ``site_variables`` table from one sheet per stage.

    Each sheet has a row of variable names, a row of units, and then one row per site with the site name in the first
    column. Any non-empty cell enables that variable for the site.
    """

    def read_stage_sheet(stage: str, path: str) -> DataFrame:
        sheet_df = _read_csv(spark, path, header=False)
        site_col, *variable_cols = sheet_df.columns
        variables, units = (
            F.lit(list(row[1:])).cast("array<string>") for row in sheet_df.head(2)
        )
        sites_df = sheet_df.offset(2).withColumnRenamed(site_col, "site")
        cells_df = sites_df.select(
            "site", F.posexplode(F.array(*variable_cols)).alias("ordinal", "cell")
        )
        return cells_df.dropna().select(
            "site",
            F.lit(stage).alias("stage"),
            "ordinal",
            F.get(variables, "ordinal").alias("variable"),
            F.get(units, "ordinal").alias("unit"),
        )

    return reduce(
        DataFrame.unionByName,
        (read_stage_sheet(stage, path) for stage, path in paths_by_stage.items()),
    )


def read_thresholds(
    spark: SparkSession, path: str, frequencies: Sequence[int] = (60,)
) -> DataFrame:
    """Read the ``thresholds`` table from a single-row sheet with one column per variable.

    Each value is the minimum number of minutes required for an hourly mean. Thresholds for other frequencies are
    scaled proportionally and rounded up.
    """
    sheet_df = _read_csv(spark, path, header=True)
    hourly_df = sheet_df.unpivot([], None, "variable", "per_hour").withColumn(
        "freq", F.explode(F.lit(list(frequencies)))
    )
    min_count = F.ceil(F.col("per_hour").cast("double") * F.col("freq") / 60).cast(
        "int"
    )
    return hourly_df.select("freq", "variable", min_count.alias("min_count"))
