"""Expressions for the three typed reading columns and a reading's location level."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, when

from firnline.functions.numbers import finite_or_null
from firnline.measures import COUNTRY, NEW_SNOW, STATION
from firnline.schemas import READING_COLUMNS


def numeric_value() -> Column:
    """Coalesce the float and integer readings, for use when the sensor type is unknown. Return null if missing."""
    return finite_or_null(coalesce("float_reading", col("int_reading").cast("double")))


def measured_value() -> Column:
    """Return the value from the reading column that matches the row's `sensor_type`, or null if missing."""
    return when(_is_snow(), col("int_reading").cast("double")).otherwise(
        finite_or_null("float_reading")
    )


def typed_readings(value: Column) -> dict[str, Column]:
    """Build the three reading columns, with `value` in the one that matches `sensor_type` and null in the others."""
    return {
        "int_reading": when(_is_snow(), value).cast("int"),
        "float_reading": when(~_is_snow(), value),
        "bool_reading": lit(None).cast("boolean"),
    }


def count_non_null_readings() -> Column:
    """Count the non-null reading columns in a row. The warehouse allows at most one."""
    return expr(" + ".join(f"int({column} IS NOT NULL)" for column in READING_COLUMNS))


def place_level() -> Column:
    return when(at_level(COUNTRY), COUNTRY).otherwise(STATION)


def at_level(level: str) -> Column:
    """Return a predicate that matches rows at the given level (station or country)."""
    if level not in (STATION, COUNTRY):
        raise ValueError(f"level must be {STATION!r} or {COUNTRY!r}, not {level!r}")
    return isnull("region") if level == COUNTRY else isnotnull("region")


def _is_snow() -> Column:
    return col("sensor_type") == NEW_SNOW.sensor_type
