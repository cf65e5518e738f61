"""Infer each site's decimal precision so that L1 means are no more precise than their 1-minute inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegrid.functions.numbers import decimal_places
from tracegrid.operators.merge import MONTH_KEY


def compute_modal_precision(series: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the most common number of decimal ``places`` per site, month and column, choosing the smallest on ties.

    ``n`` counts the non-null values and ``n_at_places`` those with exactly that many decimals. A column with no values
    in a site and month produces no row.
    """
    # Unpivot first so the counting expression is generated once; one per column is too much code for the JIT compiler.
    # Count local_time so this reads the same columns as the means do, which lets both reuse one shuffle.
    counts = (
        series.unpivot([*MONTH_KEY, "local_time"], list(columns), "variable", "value")
        .dropna(subset="value")
        .groupBy(*MONTH_KEY, "variable", decimal_places("value").alias("places"))
        .agg(F.count("local_time").alias("values"))
        .repartition(*MONTH_KEY)
    )
    return counts.groupBy(*MONTH_KEY, "variable").agg(
        F.min_by("places", F.struct(-F.col("values"), "places")).alias("places"),
        F.sum("values").alias("n"),
        F.max("values").alias("n_at_places"),
    )


def compute_monthly_scales(series: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``<column>_scale`` per site and month: ``10 ** places`` from :func:`compute_modal_precision`."""
    variable = F.col("variable")
    scale = F.pow(10.0, "places")
    scales = (
        F.max(F.when(variable == name, scale)).alias(f"{name}_scale")
        for name in columns
    )
    return compute_modal_precision(series, columns).groupBy(*MONTH_KEY).agg(*scales)
