"""Grouped least squares regression, which MLlib does not support.

A single Spark aggregation reduces each group, regardless of size, to the covariance matrix of its features. Only that
small matrix is passed to NumPy.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.storage import save

_SOLUTION_SCHEMA = "slopes array<double>, covariance array<double>"


def _solve_normal_equations(
    n: int, upper_triangle: np.ndarray, num_terms: int, ridge: float
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the slopes and their covariance, given the upper triangle of the terms' and target's covariance matrix."""
    cov_matrix = np.zeros((num_terms + 1, num_terms + 1))
    cov_matrix[np.triu_indices(num_terms + 1)] = np.nan_to_num(
        np.asarray(upper_triangle, dtype=float)
    )
    cov_matrix += np.triu(cov_matrix, 1).T
    cov_xx = cov_matrix[:-1, :-1]
    cov_xy = cov_matrix[:-1, -1]

    # Invert the correlation matrix instead of the covariance matrix so that units do not affect the condition number.
    std = np.sqrt(np.diag(cov_xx))
    inv_std = np.divide(1, std, out=np.zeros(num_terms), where=std > 0)
    scaling = np.outer(inv_std, inv_std)
    inverse = scaling * np.linalg.pinv(
        cov_xx * scaling + np.eye(num_terms) * ridge / max(n, 1),
        rcond=1e-12,
        hermitian=True,
    )
    slopes = inverse @ cov_xy
    residual_variance = max(cov_matrix[-1, -1] - slopes @ cov_xy, 0)
    dof = n - np.count_nonzero(inv_std) - 1
    return slopes, (inverse * residual_variance / dof).ravel() if dof > 0 else None


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    terms: Sequence[str],
    target: str,
    ridge: float = 0,
) -> DataFrame:
    """Fit a linear regression with an intercept per group. Inputs must be non-null; constant terms get slope 0.

    Returns the keys, the term names (``terms``), the row count (``n``), the target mean (``level``), the term means
    (``centres``), the ``slopes``, and their ``covariance`` matrix in row-major order, which is null if there are no
    residual degrees of freedom. ``ridge`` is the L2 penalty, as a number of pseudo-observations with zero effect.
    """
    num_terms = len(terms)

    @F.pandas_udf(_SOLUTION_SCHEMA)
    def solve(counts: pd.Series, moments: pd.Series) -> pd.DataFrame:
        solutions = [
            _solve_normal_equations(n, upper_triangle, num_terms, ridge)
            for n, upper_triangle in zip(counts, moments)
        ]
        return pd.DataFrame(solutions, columns=["slopes", "covariance"])

    covariances = (
        F.covar_pop(a, b) for a, b in combinations_with_replacement([*terms, target], 2)
    )
    stats_df = df.groupBy(*keys).agg(
        F.lit(list(terms)).alias("terms"),
        F.count("*").alias("n"),
        F.avg(target).alias("level"),
        F.array(*map(F.avg, terms)).alias("centres"),
        F.array(*covariances).alias("moments"),
    )
    return (
        stats_df.withColumn("fit", solve("n", "moments"))
        .select("*", "fit.*")
        .drop("fit", "moments")
    )


def fitted_value(terms: Sequence[str]) -> Column:
    """Return the model's prediction. Rows must contain both the fit columns and the term columns."""
    slopes, means = F.col("slopes"), F.col("centres")
    return F.col("level") + sum(
        slopes[index] * (F.col(term) - means[index]) for index, term in enumerate(terms)
    )


def _term_index(term: str) -> Column:
    return (F.array_position("terms", term) - 1).cast("int")


def slope_of(term: str) -> Column:
    """Return the slope of a term. Rows must contain the fit columns."""
    return F.get("slopes", _term_index(term))


def slope_covariance(term_a: str, term_b: str) -> Column:
    """Return the covariance of two terms' slopes. Rows must contain the fit columns."""
    return F.get(
        "covariance", _term_index(term_a) * F.size("terms") + _term_index(term_b)
    )


def fit_global_model(
    df: DataFrame, terms: Sequence[str], target: str, path: str, ridge: float = 0
) -> Column:
    """Fit and save one model for all rows, and return the reloaded model as an expression (0 for empty input)."""
    fit = save(fit_least_squares(df, [], terms, target, ridge=ridge), path).first()
    if not fit.n:
        return F.lit(0.0)
    effects = (
        slope * (F.col(term) - mean)
        for term, slope, mean in zip(fit.terms, fit.slopes, fit.centres)
    )
    return fit.level + sum(effects)


def harmonic_terms(phase: Column, *harmonics: int) -> dict[str, Column]:
    """Return the sine and cosine terms for each harmonic of ``phase``, which is measured in cycles."""
    trig_functions = {"sin": F.sin, "cos": F.cos}
    return {
        f"{name}{k}": func(2 * np.pi * k * phase)
        for k in harmonics
        for name, func in trig_functions.items()
    }


def compute_rmse_report(predictions_df: DataFrame, baseline: str) -> DataFrame:
    """Return one row with the test row count and the RMSE of the ``predicted`` and baseline columns."""

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("actual")) ** 2))

    return predictions_df.agg(
        F.count("actual").alias("test_rows"),
        rmse("predicted").alias("rmse"),
        rmse(baseline).alias("baseline_rmse"),
    )
