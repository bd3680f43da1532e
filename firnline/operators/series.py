"""The long-format schema shared by all series operators.

A series DataFrame has key columns, `reading_date`, `sensor_reading_id` as a tiebreaker for equal dates, and
`value`, which is null for a missing observation. Operators take the key columns as an argument, so the same code
handles series per sensor, per station and per country.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    try_divide,
    when,
    year,
)

from firnline.functions.readings import numeric_value
from firnline.schemas import TIME_ORDER

BY_SENSOR = ("sensor_id",)


def sensor_series(readings: DataFrame) -> DataFrame:
    """Convert stored readings to one series per sensor, dropping rows with a null sensor ID or date."""
    valid_df = readings.where("sensor_id IS NOT NULL AND reading_date IS NOT NULL")
    return valid_df.select("sensor_id", *TIME_ORDER, numeric_value().alias("value"))


def filter_non_null_values(series: DataFrame) -> DataFrame:
    """Return the readings with a non-null `value`."""
    return series.where(isnotnull("value"))


def filter_null_values(series: DataFrame) -> DataFrame:
    return series.where(isnull("value"))


def date_range_aggregates() -> list[Column]:
    """Return aggregate expressions for the `first_date` and `last_date` of a group of readings."""
    return [
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
    ]


def compute_coverage(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute null and non-null counts per series, plus the year range, mean gap and mean of the non-null values."""
    observed_date = when(isnotnull("value"), col("reading_date"))
    first_date = F.min(observed_date)
    last_date = F.max(observed_date)
    return series.groupBy(*keys).agg(
        count("value").alias("n_values"),
        count_if(isnull("value")).alias("n_missing"),
        year(first_date).alias("first_year"),
        year(last_date).alias("last_year"),
        try_divide(datediff(last_date, first_date), count(observed_date) - 1).alias(
            "mean_gap_days"
        ),
        avg("value").alias("mean_value"),
    )
