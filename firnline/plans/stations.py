"""Station-level analyses of snow, sunshine, precipitation and temperature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firnline.analysis import stations
from firnline.measures import STATION_TYPES
from firnline.models.blending import blend_stations
from firnline.models.clusters import climate_clusters
from firnline.models.forecasts import backtest_snowfall
from firnline.models.outlook import project_snow
from firnline.operators.correlation import correlation_matrix
from firnline.schemas import LOCATION_KEY
from firnline.sources.folders import resolve_output_path
from firnline.warehouse.store import WarehouseTables

_SNOW_AND_TEMPERATURE = ("new_snow", "temperature")


def station_year_panel(
    spark: SparkSession, data_dir: str, *, sensor_types: Sequence[str] = STATION_TYPES
) -> DataFrame:
    """Pivot measures into columns, with one row per station and year."""
    return stations.station_years(WarehouseTables.read(spark, data_dir), sensor_types)


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the four measures for each station."""
    return correlation_matrix(
        station_year_panel(spark, data_dir), LOCATION_KEY, STATION_TYPES
    )


def snow_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean snowfall and temperature per station and decade, and the snowfall change since the first decade."""
    return stations.snow_decades(
        station_year_panel(spark, data_dir, sensor_types=_SNOW_AND_TEMPERATURE)
    )


def station_vs_country_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each station's yearly temperature with its country's temperature anomaly."""
    return stations.correlate_with_country(WarehouseTables.read(spark, data_dir))


def blend_station_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend each country's stations into one yearly anomaly, accounting for differing altitudes and record periods."""
    return blend_stations(
        station_year_panel(spark, data_dir, sensor_types=["temperature"]), "temperature"
    )


def snowfall_model(
    spark: SparkSession,
    data_dir: str,
    *,
    first_test_year: int = 2010,
    output: str | None = None,
) -> DataFrame:
    """Train a yearly snowfall model on temperature, precipitation and sunshine, and predict the test years.

    Error metrics for the test years are written to `snowfall_scorecard`.
    """
    backtest = backtest_snowfall(station_year_panel(spark, data_dir), first_test_year)
    backtest.report(f"{resolve_output_path(spark, output)}/snowfall_scorecard")
    return backtest.predictions.selectExpr(
        *LOCATION_KEY, "year", "new_snow AS actual_snow", "prediction AS predicted_snow"
    )


def station_climate_clusters(
    spark: SparkSession, data_dir: str, *, n_clusters: int = 4
) -> DataFrame:
    """Cluster stations into climate types by their long-term snow, sunshine, precipitation and temperature."""
    return climate_clusters(station_year_panel(spark, data_dir), n_clusters)


def snow_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    decades: Sequence[int] = (2030, 2040, 2050, 2060),
    skiable_snow_cm: float = 100.0,
) -> DataFrame:
    """Project each station's yearly snowfall for future decades, with uncertainty, to assess skiing viability."""
    panel_df = station_year_panel(spark, data_dir, sensor_types=_SNOW_AND_TEMPERATURE)
    return project_snow(panel_df, decades, skiable_snow_cm)
