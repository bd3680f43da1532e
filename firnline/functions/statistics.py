"""Aggregates that return null for constant and single-row groups instead of raising or returning numerical noise."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, tanh, try_divide, var_pop, when

from firnline.functions.numbers import TOLERANCE


def has_variance(value: Column | str) -> Column:
    """Return an aggregate that checks whether the group's range is at least the floating-point tolerance."""
    return F.max(value) - F.min(value) >= TOLERANCE


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the group's Pearson correlation, or null if either column is constant. Expects non-null pairs.

    The built-in `corr` raises a divide-by-zero error for a constant column in ANSI mode.
    """
    return when(
        has_variance(x) & has_variance(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def slope(y: Column | str, x: Column | str) -> Column:
    """Return the group's least-squares slope of `y` on `x`, or null if `x` is constant. Expects non-null pairs."""
    return when(has_variance(x), try_divide(covar_pop(x, y), var_pop(x)))


def normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 0.00015, using the logistic form of Page (1977)."""
    return (tanh((z + z * z * z * 0.044715) * math.sqrt(2 / math.pi)) + 1) / 2
