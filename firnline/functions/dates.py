"""Date expressions. Periods are stored by start date; resampled years are labelled by end date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_date, pmod, rint, when


def month_start(year: Column | str, month: Column | str) -> Column:
    return make_date(year, month, lit(1))


def year_start(year: Column | str) -> Column:
    return month_start(year, lit(1))


def year_end(year: Column | str) -> Column:
    return make_date(year, lit(12), lit(31))


def decade(year: Column) -> Column:
    return year - pmod(year, lit(10))


def four_digit_year(value: Column) -> Column:
    """Cast a four-digit whole number to an integer. Return null for any other value."""
    return when(value.between(1000, 9999) & (value == rint(value)), value).cast("int")
