"""Normalize the staged rows of all six series to a common schema, and validate them for loading.

An observation has `row_id`, the four columns of `schemas.READING_KEY`, `value` as it would be stored, the
location's `latitude`, `longitude` and `alpha_3`, the source `period`, and a rejection `reason`, null if it is valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from firnline.functions.dates import four_digit_year, year_start
from firnline.functions.numbers import finite_or_null, outside_int32, round_half_even
from firnline.functions.text import too_long
from firnline.measures import (
    ANOMALY,
    CO2,
    NEW_SNOW,
    STATION_SHEETS,
    STATION_TYPES,
    Measure,
)
from firnline.sources.staging import StagedData, read_station_files
from firnline.warehouse.store import Warehouse


def station_observations(stations: DataFrame) -> DataFrame:
    """Convert staged station rows to observations, keeping extra columns such as `file_id`."""
    is_snow = col("sheet") == NEW_SNOW.feed_column
    type_by_sheet = map_from_arrays(lit(list(STATION_SHEETS)), lit(list(STATION_TYPES)))
    normalized = stations.withColumns(
        {
            "sensor_type": try_element_at(type_by_sheet, "sheet"),
            "reading_date": year_start(four_digit_year(col("obs_year"))),
            "period": col("obs_year").cast("string"),
            "value": when(is_snow, F.round(finite_or_null("reading"))).otherwise(
                finite_or_null("reading")
            ),
            "latitude": finite_or_null("latitude"),
            "longitude": finite_or_null("longitude"),
        }
    )
    reason = (
        _country_rejection_reason()
        .when(isnull("region"), "no_region")
        .when(too_long("region"), "region_too_long")
        .when(isnull("sensor_type"), "unknown_sheet")
        .when(isnull("reading_date"), "bad_year")
        .when(is_snow & outside_int32(col("value")), "int_range")
    )
    return normalized.withColumn("reason", reason)


def station_file_observations(
    warehouse: Warehouse, paths: str | list[str]
) -> DataFrame:
    """Read station CSV files as observations, quarantining unreadable input."""
    files = read_station_files(warehouse.spark, paths)
    warehouse.quarantine("station_files", files.rejects)
    return station_observations(files.rows)


def country_observations(temperature: DataFrame, co2: DataFrame) -> DataFrame:
    """Convert staged temperature anomalies and CO2 emissions to country-level observations."""
    return _to_country_observations(temperature, ANOMALY).unionByName(
        _to_country_observations(co2, CO2)
    )


def all_observations(staged: StagedData) -> DataFrame:
    countries = country_observations(staged.temperature, staged.co2)
    return countries.unionByName(
        station_observations(staged.stations).select(countries.columns)
    )


def filter_valid(observations: DataFrame) -> DataFrame:
    return observations.where(isnull("reason"))


def select_rejected(observations: DataFrame) -> DataFrame:
    """Return the rejected observations in the quarantine schema."""
    with_type = observations.withColumn("sensor_type", coalesce("sensor_type", "sheet"))
    return to_quarantine_rows(
        with_type.where(isnotnull("reason")).withColumn("n_rows", lit(1).cast("bigint"))
    )


def to_quarantine_rows(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "string(row_id) AS row_id",
        "country",
        "region",
        "sensor_type",
        "period",
        "value",
        "reason",
        "n_rows",
    )


def _country_rejection_reason() -> Column:
    return when(isnull("country"), "no_country").when(
        too_long("country"), "country_too_long"
    )


def _to_country_observations(df: DataFrame, measure: Measure) -> DataFrame:
    return df.select(
        "row_id",
        "country",
        lit(measure.sensor_type).alias("sensor_type"),
        col("obs_date").alias("reading_date"),
        col("obs_date").cast("string").alias("period"),
        round_half_even(finite_or_null(measure.feed_column), measure.decimals).alias(
            "value"
        ),
        *(expr(f"string(NULL) AS {name}") for name in ("region", "alpha_3", "sheet")),
        *(expr(f"double(NULL) AS {name}") for name in ("latitude", "longitude")),
        _country_rejection_reason().when(isnull("obs_date"), "no_date").alias("reason"),
    )
