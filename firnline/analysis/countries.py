"""Country-level analysis of temperature anomalies and CO2 emissions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    when,
    year,
)

from firnline.functions.dates import year_end
from firnline.functions.numbers import finite_or_null
from firnline.measures import CO2, COUNTRY, COUNTRY_MEASURES, COUNTRY_TYPES, Measure
from firnline.operators.correlation import correlate
from firnline.operators.quantiles import exact_quantiles
from firnline.operators.sequences import rolling_means
from firnline.operators.series import date_range_aggregates, filter_non_null_values
from firnline.operators.skew import lookup_join
from firnline.schemas import READING_ID, TIME_ORDER
from firnline.sources.folders import materialize
from firnline.warehouse.store import WarehouseTables
from firnline.warehouse.views import enrich_readings

BY_COUNTRY = ("country",)
BY_COUNTRY_AND_TYPE = ("country", "sensor_type")

# Emission records begin in 1960, and most temperature reports end in 2013.
EMISSIONS_START_DATE = date(1960, 1, 1)
TEMPERATURES_END_DATE = date(2013, 1, 1)
RECENT_START_DATE = date(1995, 1, 1)
ROLLING_WINDOW_SIZES = (6, 72)


def country_series(
    tables: WarehouseTables, measures: Sequence[Measure] = COUNTRY_MEASURES
) -> DataFrame:
    """Return dated country-level readings from all sensors as time series keyed by country and sensor type."""
    readings_df = enrich_readings(
        tables, COUNTRY, [measure.sensor_type for measure in measures]
    )
    valid_df = readings_df.where("country IS NOT NULL AND reading_date IS NOT NULL")
    return valid_df.select(
        *BY_COUNTRY_AND_TYPE,
        *TIME_ORDER,
        finite_or_null("float_reading").alias("value"),
    )


def is_co2() -> Column:
    return col("sensor_type") == CO2.sensor_type


def yearly_climate(series: DataFrame) -> DataFrame:
    """Return the mean `temperature` and median `co2` for each country and year that has either measure.

    Using the median avoids double counting a year that was loaded twice.
    """
    return _pivot_yearly_measures(_pre_aggregate_readings(series))


def temperature_co2_correlation(
    series: DataFrame,
    after: date = EMISSIONS_START_DATE,
    until: date = TEMPERATURES_END_DATE,
) -> DataFrame:
    """Correlate temperatures dated later than `after` (exclusive) with emissions dated up to `until` (inclusive)."""
    reading_date = col("reading_date")
    return _correlate_co2_temperature(
        yearly_climate(
            series.where(
                when(is_co2(), reading_date <= until).otherwise(reading_date > after)
            )
        )
    )


def recent_correlation(series: DataFrame, after: date = RECENT_START_DATE) -> DataFrame:
    """Correlate temperatures dated later than `after` (exclusive) with emissions in the same date range.

    The range runs between the year-end dates of a country's first and last yearly mean. Emissions are dated
    1 January, so the first year's emissions are excluded.
    """
    aggregated_df = _pre_aggregate_readings(series.where(col("reading_date") > after))
    date_ranges_df = (
        aggregated_df.where(~is_co2()).groupBy("country").agg(*date_range_aggregates())
    )
    joined_df = lookup_join(
        aggregated_df, date_ranges_df, BY_COUNTRY, row_key=READING_ID
    )
    return _correlate_co2_temperature(
        _pivot_yearly_measures(
            joined_df.where("reading_date BETWEEN first_date AND last_date")
        )
    )


def trend_panel(
    series: DataFrame,
    after: date = EMISSIONS_START_DATE,
    lengths: Sequence[int] = ROLLING_WINDOW_SIZES,
) -> DataFrame:
    """Return rolling mean temperatures and raw emissions in long format, one row per `series` and reading.

    Rolling means are computed over the full history before temperatures are filtered to dates later than `after`.
    """
    map_entries_sql = ", ".join(
        f"'temperature_{length}', mean_{length}" for length in lengths
    )
    series_map = when(is_co2(), create_map("sensor_type", "value")).otherwise(
        expr(f"map({map_entries_sql})")
    )
    return (
        rolling_means(series, BY_COUNTRY_AND_TYPE, lengths)
        .where(is_co2() | (col("reading_date") > after))
        .select("country", *TIME_ORDER, explode(series_map).alias("series", "value"))
        .selectExpr(
            "series", "sensor_reading_id", "country", "reading_date AS date", "value"
        )
    )


def _pre_aggregate_readings(series: DataFrame) -> DataFrame:
    """In one pass, average temperatures by year (dated at year end) and merge duplicate emissions into weighted rows."""
    group_date = when(is_co2(), col("reading_date")).otherwise(
        year_end(year("reading_date"))
    )
    grouped = filter_non_null_values(series).groupBy(
        *BY_COUNTRY_AND_TYPE,
        group_date.alias("reading_date"),
        when(is_co2(), col("value")).alias("emission"),
    )
    aggregated_df = grouped.agg(
        avg("value").alias("value"),
        count("*").alias("weight"),
        F.min(*READING_ID).alias(*READING_ID),
    )
    return materialize(
        aggregated_df.withColumn("value", coalesce("emission", "value")).drop(
            "emission"
        )
    )


def _pivot_yearly_measures(aggregated_df: DataFrame) -> DataFrame:
    with_year_df = aggregated_df.withColumn("year", year("reading_date"))
    medians_df = exact_quantiles(
        with_year_df.where(is_co2()),
        [*BY_COUNTRY_AND_TYPE, "year"],
        {"value": 0.5},
        weight="weight",
    )
    yearly_df = medians_df.unionByName(
        with_year_df.where(~is_co2()), allowMissingColumns=True
    )
    pivot_exprs = (
        F.max(when(col("sensor_type") == sensor_type, col("value"))).alias(sensor_type)
        for sensor_type in COUNTRY_TYPES
    )
    return yearly_df.groupBy("country", "year").agg(*pivot_exprs)


def _correlate_co2_temperature(yearly_df: DataFrame) -> DataFrame:
    return correlate(yearly_df, BY_COUNTRY, "co2", "temperature").drop("slope")
