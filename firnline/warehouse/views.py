"""Read-only views of the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from firnline.functions.readings import at_level
from firnline.operators.skew import fits_broadcast, lookup_join
from firnline.schemas import READING_ID
from firnline.warehouse.store import WarehouseTables


def enrich_sensors(
    locations: DataFrame, sensors: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join sensors to their locations."""
    return lookup_join(sensors, locations, ["location_id"], how, row_key=["sensor_id"])


def enrich_readings(
    tables: WarehouseTables,
    level: str | None = None,
    sensor_types: Sequence[str] | None = None,
    country: str | None = None,
) -> DataFrame:
    """Join readings to their sensors and locations, dropping readings that lack either.

    The optional filters are applied to the two dimensions before the join. Small dimensions are
    broadcast; large ones are joined to each other first, so that the readings are shuffled only once.
    """
    locations, sensors, readings = tables
    if level is not None:
        locations = locations.where(at_level(level))
    if country is not None:
        locations = locations.where(col("country") == country)
    if sensor_types is not None:
        sensors = sensors.where(col("sensor_type").isin(list(sensor_types)))
    if fits_broadcast(sensors) and fits_broadcast(locations):
        return readings.join(broadcast(sensors), "sensor_id").join(
            broadcast(locations), "location_id"
        )
    return lookup_join(
        readings, enrich_sensors(locations, sensors), ["sensor_id"], row_key=READING_ID
    )


def get_readings_after(tables: WarehouseTables, reading_id: int) -> DataFrame:
    """Return the readings loaded after `reading_id`, joined to their sensors and locations."""
    new_readings = tables.sensor_readings.where(col("sensor_reading_id") > reading_id)
    return enrich_readings(
        WarehouseTables(tables.locations, tables.sensors, new_readings)
    )


def join_to_all_sensors(
    tables: WarehouseTables, sensor_stats: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Left-join all sensors, with their type and location, to `sensor_stats`. Null `count_columns` default to 0."""
    sensors = enrich_sensors(tables.locations, tables.sensors, "left")
    sensor_attributes = sensors.select("sensor_id", "sensor_type", "country", "region")
    return sensor_attributes.join(sensor_stats, "sensor_id", "left").fillna(
        0, list(count_columns)
    )


def run_sql(
    tables: WarehouseTables, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Register the tables as temp views by name and run Spark SQL. `:name` parameters are bound, never interpolated."""
    for name, df in tables.by_name().items():
        df.createOrReplaceTempView(name)
    return tables.locations.sparkSession.sql(statement, dict(parameters or {}))
