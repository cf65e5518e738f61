"""Column expressions shared by the corpus operators."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column as a string, replacing null with the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Return the join key for per-document results: the document id and a hash of its text.

    Unlike the id alone, this key distinguishes different texts with duplicate or null ids.
    """
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def row_hash() -> Column:
    """Hash all columns, regardless of type, to give rows a deterministic pseudo-random order."""
    return F.xxhash64(F.to_json(F.struct("*")))


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite component."""
    all_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return F.coalesce(all_finite, F.lit(False))


def constant_array(numbers: Iterable[int]) -> Column:
    """Build a literal array of longs in a single JVM call, regardless of its length."""
    return F.expr(f"array({', '.join(f'{int(number)}L' for number in numbers)})")
