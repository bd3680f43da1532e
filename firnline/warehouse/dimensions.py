"""Derive locations and series from observations, and assign their surrogate keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    max_by,
    row_number,
    when,
)

from firnline.operators.ordering import OrderedSeries
from firnline.operators.skew import join_null_safe, lookup_join
from firnline.schemas import LOCATION_KEY, SERIES_KEY
from firnline.sources.folders import materialize
from firnline.sources.lookups import country_codes
from firnline.warehouse.views import enrich_sensors


def derive_location_attributes(
    observations: DataFrame, countries: DataFrame | None, *extra_aggs: Column
) -> DataFrame:
    """Return one row per location: its last non-null latitude and longitude, chosen independently, and `extra_aggs`.

    `alpha_3` comes from the country lookup. Without a lookup it is the last non-null code in the observations.
    """
    attributes = ["latitude", "longitude", *(["alpha_3"] if countries is None else [])]
    locations = observations.groupBy(*LOCATION_KEY).agg(
        *(_last_non_null(c).alias(c) for c in attributes), *extra_aggs
    )
    if countries is None:
        return locations
    return lookup_join(
        locations, country_codes(countries), ["country"], "left", row_key=LOCATION_KEY
    )


def highest_ids(**sources: list[DataFrame]) -> dict[str, int]:
    """Return the maximum of each named id column across its DataFrames, or 0 if they contain no ids."""
    ids = [df.select(column) for column, dfs in sources.items() for df in dfs]
    all_ids = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), ids
    )
    return (
        all_ids.selectExpr(
            *(f"coalesce(max({column}), 0) AS {column}" for column in sources)
        )
        .first()
        .asDict()
    )


def match_series(
    series: DataFrame, locations: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Add the lowest matching stored `location_id` and `sensor_id` to the given distinct series.

    `new_location` and `new_sensor` flag the ids without a match; `first_of_place` marks one series per location.
    """
    location_ids = locations.groupBy(*LOCATION_KEY).agg(
        F.min("location_id").alias("location_id")
    )
    sensor_ids = (
        enrich_sensors(locations, sensors)
        .groupBy(*SERIES_KEY)
        .agg(F.min("sensor_id").alias("sensor_id"))
    )
    matched = join_null_safe(
        join_null_safe(series, sensor_ids, SERIES_KEY, "left"),
        location_ids,
        LOCATION_KEY,
        "left",
    )
    flagged = matched.withColumns(
        {
            "new_location": isnull("location_id"),
            "new_sensor": isnull("sensor_id"),
            "first_of_place": row_number().over(
                Window.partitionBy(*LOCATION_KEY).orderBy("sensor_type")
            )
            == 1,
        }
    )
    return materialize(flagged)


def assign_new_series_ids(
    matched: DataFrame, after_location_id: int, after_sensor_id: int
) -> DataFrame:
    """Assign consecutive ids where `match_series` found none, ordered by country, region and sensor type."""
    numbered = OrderedSeries.of(
        matched, [], SERIES_KEY, row_key=SERIES_KEY
    ).running_totals(
        {
            "place_no": expr("int(new_location AND first_of_place)"),
            "series_no": expr("int(new_sensor)"),
        }
    )
    return numbered.withColumns(
        {
            "location_id": coalesce("location_id", col("place_no") + after_location_id),
            "sensor_id": coalesce("sensor_id", col("series_no") + after_sensor_id),
        }
    ).drop("place_no", "series_no")


def _last_non_null(column: str) -> Column:
    return max_by(column, when(isnotnull(column), col("row_id")))
