"""Streaming jobs over the tables in a data directory.

Each run processes the files that have arrived since the last run with the same `output`, at most `files_per_batch` per
micro-batch, and returns the current result. To keep a job running, call `start` on its `StreamJob` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firnline.schemas import READING_KEY
from firnline.sources.folders import resolve_output_path
from firnline.sources.landing import stream_landed_reports
from firnline.sources.tables import read_table
from firnline.streaming import anomalies, stations, validation
from firnline.streaming.runner import stream_table
from firnline.warehouse.store import get_or_create_working_copy


def stream_append(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append staged station rows, or the CSV files in `landing`, to the warehouse at `output` as they arrive."""
    warehouse = get_or_create_working_copy(spark, data_dir, output)
    if landing:
        job = stations.append_files(
            landing,
            warehouse,
            f"{warehouse.root}/streams/station_files",
            files_per_batch,
        )
    else:
        stream_df = stream_table(spark, data_dir, "staged_stations", files_per_batch)
        job = stations.append_rows(
            stream_df, warehouse, f"{warehouse.root}/streams/staged_stations"
        )
    return job.catch_up().select(*READING_KEY, "int_reading", "float_reading")


def stream_ingest_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert monthly anomalies from incoming reports, with newer reports overwriting older values."""
    if landing:
        stream_df = stream_landed_reports(spark, landing, files_per_batch)
    else:
        stream_df = stream_table(spark, data_dir, "trend_reports", files_per_batch)
    country_lookup_df = read_table(spark, data_dir, "country_lookup")
    return anomalies.ingest_reports(
        stream_df, country_lookup_df, resolve_output_path(spark, output)
    ).catch_up()


def stream_validate_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate incoming readings against row-level constraints, dropping duplicates and quarantining invalid rows."""
    stream_df = stream_table(spark, data_dir, "pending_readings", files_per_batch)
    sensors_df = read_table(spark, data_dir, "sensors")
    return validation.validate_readings(
        stream_df, sensors_df, resolve_output_path(spark, output)
    ).catch_up()


def stream_yearly_anomaly(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each country's yearly mean and peak anomaly as monthly rows arrive."""
    stream_df = stream_table(spark, data_dir, "staged_temperature", files_per_batch)
    return anomalies.yearly_anomalies(
        stream_df, resolve_output_path(spark, output)
    ).catch_up()


def stream_rolling_anomaly(
    spark: SparkSession,
    data_dir: str,
    *,
    lengths: Sequence[int] = (6, 72),
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each country's rolling mean anomalies (6 and 72 months by default), handling late and revised rows."""
    stream_df = stream_table(spark, data_dir, "staged_temperature", files_per_batch)
    return anomalies.rolling_anomalies(
        stream_df, resolve_output_path(spark, output), lengths
    ).catch_up()


def stream_latest_station_reading(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest non-missing reading per station and measure, handling out-of-order files."""
    stream_df = stream_table(spark, data_dir, "staged_stations", files_per_batch)
    return (
        stations.latest_readings(stream_df, resolve_output_path(spark, output))
        .catch_up()
        .drop("issued_at", "row_id")
    )


def stream_delivery_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count incoming station files, rows, missing values and backfilled rows per issue date and sheet."""
    stream_df = stream_table(spark, data_dir, "staged_stations", files_per_batch)
    return stations.delivery_monitor(
        stream_df, resolve_output_path(spark, output)
    ).catch_up()
