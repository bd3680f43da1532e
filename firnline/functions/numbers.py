"""Missing values, strict number parsing and the warehouse's precision rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

# Differences below this are floating-point noise.
TOLERANCE = 1e-9

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Spark's cast also accepts "NaN", "1d" and hexadecimal literals, none of which is a valid measurement.
_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < float("inf"), value)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double. Return null if it is malformed or not finite."""
    return finite_or_null(when(text.rlike(_DECIMAL_NUMBER), text).cast("double"))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round the scaled double half to even, matching NumPy. `bround` uses the decimal representation and can differ."""
    scale = float(10**decimals)
    return coalesce(finite_or_null(rint(value * scale) / scale), value)


def outside_int32(value: Column) -> Column:
    """Check whether a value overflows the warehouse's 32-bit integer reading column. Return null for null input."""
    return ~value.between(INT32_MIN, INT32_MAX)


def scale_to_unit(value: Column, min_value: Column, max_value: Column) -> Column:
    """Apply min-max scaling, mapping `min_value` to 0 and `max_value` to 1. Return 0 if the bounds are equal."""
    return when(
        value.isNotNull(),
        coalesce(try_divide(value - min_value, max_value - min_value), lit(0.0)),
    )
