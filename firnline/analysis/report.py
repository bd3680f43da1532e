"""Write the exploratory analysis for all countries as one set of report tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from firnline.analysis import countries
from firnline.concurrency import run_in_parallel
from firnline.operators import distributions, quantiles, sequences
from firnline.operators.series import compute_coverage
from firnline.operators.skew import estimate_key_stats, estimate_shuffle_partitions
from firnline.schemas import READING_ID
from firnline.sources.folders import (
    Folder,
    resolve_current_path,
    materialize,
    materialize_in_buckets,
    releasing_scratch,
)
from firnline.warehouse.store import WarehouseTables

_KEYS = countries.BY_COUNTRY_AND_TYPE


@releasing_scratch()
def write_climate_report(
    tables: WarehouseTables, folder: str, max_lag: int = 10
) -> None:
    """Write all report tables as one new version of `folder`. Readings are joined and bucketed once, then reused."""
    spark = tables.locations.sparkSession
    parts = _bucket_series(countries.country_series(tables))
    table_builders = {
        "density_curves": partial(distributions.density_curve, keys=_KEYS),
        "box_stats": partial(quantiles.box_stats, keys=_KEYS),
        "overview": _summarize_series,
        "smoothed_trends": countries.trend_panel,
        "histograms": partial(distributions.histogram, keys=_KEYS),
        "missing_years": partial(distributions.missing_year_histogram, keys=_KEYS),
        "correlation": countries.temperature_co2_correlation,
        "recent_correlation": countries.recent_correlation,
        "autocorrelation": partial(
            _temperature_autocorrelation, sequences.autocorrelation, max_lag
        ),
        "yearly_autocorrelation": partial(
            _temperature_autocorrelation, sequences.yearly_autocorrelation, max_lag
        ),
    }
    with Folder(spark, folder).new_version() as version:
        write_actions = (
            partial(_write_report_table, build, parts, f"{version.path}/{name}")
            for name, build in table_builders.items()
        )
        run_in_parallel(spark, *write_actions)


def read_report_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{resolve_current_path(spark, folder)}/{name}")


def _bucket_series(series: DataFrame) -> list[DataFrame]:
    """Bucket the series to avoid a shuffle per report table. No country is split across the returned DataFrames.

    Hot country keys would skew the buckets, so they go into a second, unbucketed DataFrame that the operators chunk.
    """
    spark = series.sparkSession
    n_rows, hot_keys = estimate_key_stats(series, countries.BY_COUNTRY, READING_ID)
    n_buckets = (
        estimate_shuffle_partitions(spark, n_rows)
        or spark.sparkContext.defaultParallelism
    )
    if hot_keys is None:
        return [materialize_in_buckets(series, _KEYS, n_buckets)]
    bucketed_df = materialize_in_buckets(
        series.where(~hot_keys.matches), _KEYS, n_buckets
    )
    return [bucketed_df, materialize(series.where(hot_keys.matches))]


def _temperature_autocorrelation(
    autocorrelation: Callable[..., DataFrame], max_lag: int, series: DataFrame
) -> DataFrame:
    return autocorrelation(series.where(~countries.is_co2()), _KEYS, max_lag).drop(
        "sensor_type"
    )


def _summarize_series(series: DataFrame) -> DataFrame:
    medians_df = quantiles.exact_quantiles(series, _KEYS, {"median_value": 0.5}).drop(
        "n_values"
    )
    return compute_coverage(series, _KEYS).join(medians_df, list(_KEYS), "left")


def _write_report_table(
    build: Callable[[DataFrame], DataFrame], parts: list[DataFrame], path: str
) -> None:
    reduce(DataFrame.unionByName, map(build, parts)).write.parquet(path)
