"""Yearly climate by station. A station is keyed by country and region and may have multiple locations and sensors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, first, when, year

from firnline.functions.dates import decade
from firnline.functions.readings import at_level, measured_value
from firnline.measures import COUNTRY, STATION, STATION_TYPES, TEMPERATURE
from firnline.operators.correlation import correlate
from firnline.operators.resample import yearly_means
from firnline.operators.series import filter_non_null_values
from firnline.operators.skew import lookup_join
from firnline.schemas import LOCATION_KEY
from firnline.sources.folders import materialize
from firnline.warehouse.store import WarehouseTables
from firnline.warehouse.views import enrich_readings


def station_years(
    tables: WarehouseTables, sensor_types: Sequence[str] = STATION_TYPES
) -> DataFrame:
    """Return yearly means pivoted by sensor type, with one row per station and year that has data."""
    mean_exprs = (
        avg(when(col("sensor_type") == sensor_type, col("value"))).alias(sensor_type)
        for sensor_type in sensor_types
    )
    readings_df = _read_values_at_level(tables, STATION, sensor_types)
    return readings_df.groupBy(*LOCATION_KEY, year("reading_date").alias("year")).agg(
        *mean_exprs
    )


def snow_decades(yearly_df: DataFrame) -> DataFrame:
    """Return mean snow and temperature per station and decade with snow data, and snow change since the first one."""
    decades_df = yearly_df.groupBy(
        *LOCATION_KEY, decade(col("year")).alias("decade")
    ).agg(
        count("new_snow").alias("n_years"),
        avg("new_snow").alias("mean_snow"),
        avg("temperature").alias("mean_temperature"),
    )
    baseline_snow = first("mean_snow").over(
        Window.partitionBy(*LOCATION_KEY).orderBy("decade")
    )
    return decades_df.where("n_years > 0").withColumn(
        "snow_change", col("mean_snow") - baseline_snow
    )


def correlate_with_country(tables: WarehouseTables) -> DataFrame:
    """Return the correlation and regression slope of each station's yearly temperature on its country's anomaly."""
    yearly_df = materialize(
        yearly_means(
            _read_values_at_level(tables, None, [TEMPERATURE.sensor_type]), LOCATION_KEY
        )
    )
    anomalies_df = yearly_df.where(at_level(COUNTRY)).selectExpr(
        "country", "year", "value AS anomaly"
    )
    joined_df = lookup_join(
        yearly_df.where(at_level(STATION)),
        anomalies_df,
        ["country", "year"],
        row_key=[*LOCATION_KEY, "year"],
    )
    return correlate(joined_df, LOCATION_KEY, "anomaly", "value").select(
        *LOCATION_KEY, "n_years", "pearson_r", "slope"
    )


def _read_values_at_level(
    tables: WarehouseTables, level: str | None, sensor_types: Sequence[str]
) -> DataFrame:
    readings_df = enrich_readings(tables, level, sensor_types).where(
        "country IS NOT NULL AND reading_date IS NOT NULL"
    )
    return filter_non_null_values(readings_df.withColumn("value", measured_value()))
