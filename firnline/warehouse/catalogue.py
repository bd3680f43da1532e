"""Resolve incoming series to existing or new ids and look up their stored readings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, when

from firnline.concurrency import run_in_parallel
from firnline.functions.readings import measured_value, typed_readings
from firnline.functions.text import too_long
from firnline.operators.ordering import number_rows_unordered
from firnline.operators.series import date_range_aggregates
from firnline.operators.skew import lookup_join
from firnline.schemas import LOCATION_KEY, READING_COLUMNS, READING_ID, SERIES_KEY
from firnline.sources.folders import materialize
from firnline.warehouse.dimensions import (
    derive_location_attributes,
    highest_ids,
    match_series,
    assign_new_series_ids,
)
from firnline.warehouse.store import (
    Warehouse,
    WarehouseTables,
    filter_by_decades,
    reading_decade,
)
from firnline.warehouse.views import enrich_sensors

# A reading's key once its series has an id. The id determines the type, which is included to select the reading column.
SENSOR_DATE_KEY = ("sensor_id", "sensor_type", "reading_date")


@dataclass(frozen=True)
class SeriesCatalogue:
    """One row per incoming series with its ids and its location's date range, plus the reading id high-water mark."""

    series: DataFrame
    stored: WarehouseTables
    after_reading_id: int

    @classmethod
    def of(
        cls,
        observations: DataFrame,
        warehouse: Warehouse,
        countries: DataFrame | None = None,
    ) -> SeriesCatalogue:
        """Resolve the series of valid observations. New locations get their country code from `countries`, if given."""
        tables = warehouse.read_for_update()
        max_fact_ids = warehouse.readings.highest_ids()
        matched, max_dimension_ids = run_in_parallel(
            observations.sparkSession,
            lambda: match_series(
                _aggregate_incoming_series(observations, countries),
                tables.locations,
                tables.sensors,
            ),
            lambda: highest_ids(
                location_id=[tables.locations, tables.sensors],
                sensor_id=[tables.sensors],
            ),
        )
        # Ids that appear only as foreign keys count as used; otherwise orphaned rows would join to a new parent.
        max_sensor_id = max(max_dimension_ids["sensor_id"], max_fact_ids["sensor_id"])
        series = materialize(
            assign_new_series_ids(
                matched, max_dimension_ids["location_id"], max_sensor_id
            )
        )
        return cls(series, tables, max_fact_ids["sensor_reading_id"])

    def with_sensor_ids(self, observations: DataFrame, *columns: str) -> DataFrame:
        """Look up each observation's sensor id and select `SENSOR_DATE_KEY` plus `columns`."""
        ids = self.series.select(*SERIES_KEY, "sensor_id")
        return lookup_join(
            observations, ids, SERIES_KEY, row_key=["row_id"], nulls_match=True
        ).select(*SENSOR_DATE_KEY, *columns)

    def with_places(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Add country and region by joining to the incoming series on `sensor_id`."""
        return lookup_join(
            df,
            self.series.select("sensor_id", *LOCATION_KEY),
            ["sensor_id"],
            row_key=row_key,
        )

    def held_readings(self) -> DataFrame:
        """Return the id, `SENSOR_DATE_KEY` and `value` of stored readings that incoming rows could conflict with."""
        existing_series = self.series.where("NOT new_sensor").withColumnRenamed(
            "sensor_id", "lowest_id"
        )
        readings = get_stored_readings(
            self.stored, existing_series, ["lowest_id", "sensor_type"]
        )
        return readings.withColumnRenamed("lowest_id", "sensor_id")

    def with_reading_ids(self, df: DataFrame, only: Column | None = None) -> DataFrame:
        """Materialize `df`, assigning the next available reading ids to all rows or to those matching `only`."""
        return number_rows_unordered(
            df, "sensor_reading_id", self.after_reading_id, only
        )

    def new_rows(self, new_readings: DataFrame) -> WarehouseTables:
        """Build the rows to insert into each table, given one reading id and `value` per new `SENSOR_DATE_KEY`."""
        typed_df = new_readings.withColumns(typed_readings(col("value")))
        new_locations = self.series.where("new_location AND first_of_place")
        return WarehouseTables(
            new_locations.select(
                "location_id", "latitude", "longitude", "region", "country", "alpha_3"
            ),
            self.series.where("new_sensor").select(
                "sensor_id", "sensor_type", "location_id"
            ),
            typed_df.select(*READING_ID, "reading_date", *READING_COLUMNS, "sensor_id"),
        )


def incoming_range_aggregates() -> list[Column]:
    """Return aggregate expressions for the date range and `decades` of a group of observations."""
    return [*date_range_aggregates(), collect_set(reading_decade()).alias("decades")]


def get_stored_readings(
    tables: WarehouseTables, series: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each series' stored readings, under any location or sensor, within its `incoming_range_aggregates` range.

    The result has the reading id, date and `value`, plus the given `columns` of `series`. Matching sensors are
    resolved first, so a small delivery filters the readings during the scan without shuffling them. Only the
    incoming decades are scanned; their number is bounded by the range of possible dates.
    """
    decades = (
        series.select(explode("decades").alias("decade"))
        .agg(collect_set("decade"))
        .first()[0]
    )
    sensors = enrich_sensors(tables.locations, tables.sensors).select(
        "sensor_id", *SERIES_KEY
    )
    matched_sensors = lookup_join(
        sensors, series, SERIES_KEY, row_key=["sensor_id"], nulls_match=True
    )
    date_ranges = matched_sensors.select(
        "sensor_id", "first_date", "last_date", *columns
    )
    if not decades:
        # None of the series exist yet, as in an initial load. An explicit limit(0) lets Spark prune all three scans.
        date_ranges = date_ranges.limit(0)
    return (
        lookup_join(
            filter_by_decades(tables.sensor_readings, decades),
            date_ranges,
            ["sensor_id"],
            row_key=READING_ID,
        )
        .where("reading_date BETWEEN first_date AND last_date")
        .select(*READING_ID, *columns, "reading_date", measured_value().alias("value"))
    )


def _aggregate_incoming_series(
    observations: DataFrame, countries: DataFrame | None
) -> DataFrame:
    """Return each series with its location attributes in a single pass. A location has at most four sensor types."""
    valid_code = when(~too_long("alpha_3"), col("alpha_3"))
    sensor_types = collect_set("sensor_type").alias("sensor_type")
    locations = derive_location_attributes(
        observations.withColumn("alpha_3", valid_code),
        countries,
        sensor_types,
        *incoming_range_aggregates(),
    )
    return locations.withColumn("alpha_3", valid_code).withColumn(
        "sensor_type", explode("sensor_type")
    )
