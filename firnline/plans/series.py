"""Per-sensor time series statistics over stored readings.

Readings without a sensor or a date are excluded from the series. Null, NaN and infinite values are treated as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, year

from firnline.functions.readings import at_level, numeric_value, place_level
from firnline.measures import STATION
from firnline.operators import (
    correlation,
    distributions,
    quantiles,
    resample,
    sequences,
    sketches,
    trimming,
)
from firnline.operators.series import BY_SENSOR, compute_coverage, sensor_series
from firnline.sources.tables import read_table
from firnline.warehouse.store import WarehouseTables
from firnline.warehouse.views import (
    join_to_all_sensors,
    enrich_readings,
    enrich_sensors,
)

_READING_BASE_COLUMNS = ("sensor_reading_id", "sensor_id", "reading_date")
_BY_MEASURE = ("level", "sensor_type")


def preview_rows(
    spark: SparkSession, data_dir: str, *, n_rows: int = 3, skip: int = 0
) -> DataFrame:
    """Return the first non-missing readings of each series."""
    preview_df = sequences.first_readings(
        _read_sensor_series(spark, data_dir), BY_SENSOR, n_rows, skip
    )
    return preview_df.select(
        "sensor_id", "row_no", "sensor_reading_id", "reading_date", "value"
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's reading count (including undated readings), missing count and covered year range."""
    tables = WarehouseTables.read(spark, data_dir)
    coverage_df = compute_coverage(
        tables.sensor_readings.withColumn("value", numeric_value()), BY_SENSOR
    ).selectExpr(
        "sensor_id",
        "n_values + n_missing AS n_readings",
        "n_missing",
        "first_year",
        "last_year",
    )
    return join_to_all_sensors(tables, coverage_df, ["n_readings", "n_missing"])


def missing_year_histogram(
    spark: SparkSession, data_dir: str, *, n_bins: int = 50
) -> DataFrame:
    """Compute a histogram of the years of each series' missing readings."""
    return distributions.missing_year_histogram(
        _read_sensor_series(spark, data_dir), BY_SENSOR, n_bins
    )


def missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs of consecutive missing readings (outages) in each series."""
    return sequences.missing_runs(_read_sensor_series(spark, data_dir), BY_SENSOR)


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap in days between each non-missing reading and the previous one."""
    return sequences.reading_gaps(
        _read_sensor_series(spark, data_dir), BY_SENSOR
    ).select(*_READING_BASE_COLUMNS, "gap_days")


def mean_sampling_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum interval between non-missing readings for each series."""
    return sequences.sampling_intervals(_read_sensor_series(spark, data_dir), BY_SENSOR)


def yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to calendar-year means, keeping empty years."""
    means_df = resample.fill_missing_years(
        resample.yearly_means(_read_sensor_series(spark, data_dir), BY_SENSOR),
        BY_SENSOR,
    )
    return (
        resample.label_year_end(means_df)
        .fillna(0, ["n_values"])
        .withColumnRenamed("value", "mean_value")
    )


def yearly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to exact calendar-year medians, keeping empty years."""
    medians_df = resample.yearly_medians(
        _read_sensor_series(spark, data_dir), BY_SENSOR
    ).drop("n_values")
    all_years_df = resample.fill_missing_years(medians_df, BY_SENSOR)
    return resample.label_year_end(all_years_df).withColumnRenamed(
        "value", "median_value"
    )


def rolling_mean(
    spark: SparkSession, data_dir: str, *, lengths: Sequence[int] = (6, 72)
) -> DataFrame:
    """Compute trailing means over windows of `lengths` readings for each series, regardless of series length."""
    means_df = sequences.rolling_means(
        _read_sensor_series(spark, data_dir), BY_SENSOR, lengths
    )
    return means_df.select(
        *_READING_BASE_COLUMNS, *(f"mean_{length}" for length in lengths)
    )


def change_from_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station reading's change from the first reading of its series."""
    locations_df, sensors_df, readings_df = WarehouseTables.read(spark, data_dir)
    station_sensors_df = enrich_sensors(
        locations_df.where(at_level(STATION)), sensors_df, "left_semi"
    )
    return sequences.change_from_first(
        sensor_series(readings_df), BY_SENSOR, station_sensors_df
    ).select(*_READING_BASE_COLUMNS, "change")


def series_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series' yearly means to measure warming, snow loss and emission growth per decade."""
    return correlation.linear_trend(
        resample.yearly_means(_read_sensor_series(spark, data_dir), BY_SENSOR),
        BY_SENSOR,
    )


def autocorrelation(
    spark: SparkSession, data_dir: str, *, max_lag: int = 10
) -> DataFrame:
    """Compute each series' autocorrelation at lags of up to `max_lag` readings in either direction."""
    return sequences.autocorrelation(
        _read_sensor_series(spark, data_dir), BY_SENSOR, max_lag
    )


def yearly_autocorrelation(
    spark: SparkSession, data_dir: str, *, max_lag: int = 10
) -> DataFrame:
    """Compute the autocorrelation of each series' yearly means."""
    return sequences.yearly_autocorrelation(
        _read_sensor_series(spark, data_dir), BY_SENSOR, max_lag
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' exact quartiles, whiskers and outlier count."""
    return quantiles.box_stats(_read_sensor_series(spark, data_dir), BY_SENSOR)


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings outside their series' IQR fences."""
    flagged_df = quantiles.flag_outliers(
        _read_sensor_series(spark, data_dir), BY_SENSOR
    )
    return flagged_df.where(isnotnull("side")).select(
        *_READING_BASE_COLUMNS, "value", "side"
    )


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust mean for each series by iteratively trimming IQR outliers until none remain."""
    return trimming.trim_outliers(_read_sensor_series(spark, data_dir), BY_SENSOR)


def value_histogram(
    spark: SparkSession, data_dir: str, *, n_bins: int | None = None
) -> DataFrame:
    """Compute a density histogram for each series. The bin count defaults to the square-root rule."""
    return distributions.histogram(
        _read_sensor_series(spark, data_dir), BY_SENSOR, n_bins
    )


def density_curve(
    spark: SparkSession, data_dir: str, *, n_points: int = 100
) -> DataFrame:
    """Compute a Gaussian kernel density estimate for each series."""
    return distributions.density_curve(
        _read_sensor_series(spark, data_dir), BY_SENSOR, n_points
    )


def approx_series_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each series in a single pass, without sorting."""
    min_max_aggs = (
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return sketches.approximate_quantiles(
        _read_sensor_series(spark, data_dir),
        BY_SENSOR,
        quantiles.QUARTILES,
        *min_max_aggs,
    )


def approx_yearly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct sensor count and value quantiles per measure and year across all locations."""
    dated_df = (
        _read_pooled_readings(spark, data_dir)
        .withColumn("year", year("reading_date"))
        .where(isnotnull("reading_date"))
    )
    n_sensors = sketches.approximate_distinct("sensor_id").alias("n_sensors")
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return sketches.approximate_quantiles(
        dated_df, [*_BY_MEASURE, "year"], probabilities, n_sensors
    )


def approx_density_curve(
    spark: SparkSession, data_dir: str, *, n_points: int = 100
) -> DataFrame:
    """Compute a binned Gaussian kernel density estimate per measure, pooling readings from all locations."""
    return distributions.binned_density_curve(
        _read_pooled_readings(spark, data_dir), _BY_MEASURE, n_points
    )


def _read_sensor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_series(read_table(spark, data_dir, "sensor_readings"))


def _read_pooled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings_df = enrich_readings(WarehouseTables.read(spark, data_dir)).where(
        isnotnull("sensor_type")
    )
    return readings_df.withColumns({"level": place_level(), "value": numeric_value()})
