"""Column expressions for parsing, rounding and formatting measurements."""

import math
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracegrid.variables import PUBLISHED_DECIMAL_PLACES

ColumnOrName = Column | str

# Sentinel values that analyzers write for missing readings.
MISSING_CODES = (-9999.0, -99999.0)

# Values with up to this many decimal places are summed without rounding error.
EXACT_PLACES = 8

_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Cached because columns are immutable and creating one takes several JVM calls.
_named_column = cache(F.col)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return _named_column(value) if isinstance(value, str) else value


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division, exact for any ``bigint`` or interval."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal with an optional exponent. A plain cast would also accept ``1d``, ``0x1p3`` and ``NaN``."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.cast("double"))


def null_if_missing(
    value: ColumnOrName, codes: Sequence[float] = MISSING_CODES
) -> Column:
    """Replace NaN, infinity and missing-value codes with null. NaN would otherwise propagate through aggregates."""
    value = as_column(value)
    return F.when((F.abs(value) < math.inf) & ~value.isin(*codes), value)


def round_scaled(value: ColumnOrName, places: int = PUBLISHED_DECIMAL_PLACES) -> Column:
    """Round to ``places`` decimals as NumPy does: scale, round half to even, and scale back.

    Ties are determined by the scaled binary value. Spark's ``round`` and ``bround`` use the decimal representation
    instead, and would differ from published files in the last digit.
    """
    scale = 10.0**places
    return F.rint(as_column(value) * scale) / scale


def decimal_places(value: ColumnOrName) -> Column:
    """Count the decimal places (at least 1) in a value's shortest non-scientific form. Null input returns null."""
    value = as_column(value)
    # Check values at published precision arithmetically; only longer ones need a cast to string.
    places = F.when(value.isNull(), None)
    for num_places in range(1, PUBLISHED_DECIMAL_PLACES + 1):
        places = places.when(round_scaled(value, num_places) == value, num_places)
    text = value.cast("string")
    fraction = F.regexp_extract(text, r"\.(\d*[1-9])", 1)
    exponent = F.zeroifnull(F.regexp_extract(text, r"E(-?\d+)", 1).try_cast("int"))
    return places.otherwise(F.greatest(F.length(fraction) - exponent, F.lit(1)))


def to_fixed_point(value: ColumnOrName) -> Column:
    """Scale a value by ``10**EXACT_PLACES``. The result is integral unless the value has more decimals than that."""
    value = as_column(value)
    scale = 10.0**EXACT_PLACES
    scaled = value * scale
    rounded = F.rint(scaled)
    return F.when(rounded / scale == value, rounded).otherwise(scaled)


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate function: compute an order-independent mean of decimal values using fixed-point sums.

    Integers sum exactly in a double while the total stays below 2**53, or about 90 million ppm. Within that limit, the
    mean of identical values is exact and reruns are bit-identical; above it, this is an ordinary floating-point mean.
    """
    return F.try_divide(
        F.sum(to_fixed_point(value)), F.count(value) * 10.0**EXACT_PLACES
    )


def rounded_mean(
    fixed_point_sum: ColumnOrName, count: ColumnOrName, scale: ColumnOrName
) -> Column:
    """Compute a mean from a sum of :func:`to_fixed_point` values and a count, rounded to a multiple of ``1 / scale``.

    Exact ties round half to even: a single division of two integers yields a tie only if the true quotient is a tie.
    """
    scale = as_column(scale)
    return (
        F.rint(
            F.try_divide(
                fixed_point_sum, as_column(count) * (10.0**EXACT_PLACES / scale)
            )
        )
        / scale
    )


def format_decimals(values: ColumnOrName, null_value: str) -> Column:
    """Format an array as comma-separated text with no exponents and minimal decimals (at least 1): ``10.0,0.0005``."""
    values = as_column(values)
    # Casting is several times faster than format_number. Among published values, it uses scientific notation only for
    # 0.0001 to 0.0009, which the regex rewrites. Fall back to format_number if any other exponent remains.
    fast_path = F.regexp_replace(
        F.array_join(values.cast("array<string>"), ",", null_value),
        r"(\d)\.0E-4\b",
        "0.000$1",
    )
    fallback = F.transform(
        values,
        lambda value: F.call_function("format_number", value, F.lit("0.0" + "#" * 30)),
    )
    return F.coalesce(
        F.regexp_substr(fast_path, F.lit(r"\A[^E]*+\z")),
        F.array_join(fallback, ",", null_value),
    )


def sorted_quantile(values: ColumnOrName, quantile: float) -> Column:
    """Compute the exact quantile of a sorted, non-empty array using linear interpolation."""
    position = (F.size(values) - 1) * quantile
    lower_index = F.floor(position).cast("int")
    upper_index = F.ceil(position).cast("int")
    lower_value = F.get(values, lower_index)
    return lower_value + (F.get(values, upper_index) - lower_value) * (
        position - lower_index
    )


def bit_mask(value: Column) -> Column:
    """Aggregate function: encode the distinct integers from 0 to 63 in a group as a ``bigint`` bitmask."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), value.cast("int"))
    )


def count_distinct_small_ints(value: Column) -> Column:
    """Aggregate function: count distinct integers from 0 to 63, avoiding the shuffle of a distinct count."""
    return F.bit_count(bit_mask(value)).cast("long")
