"""Streaming jobs that load station files, track the latest readings and monitor deliveries."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    min_by,
    struct,
    to_date,
    year,
)

from firnline.concurrency import run_in_parallel
from firnline.functions.numbers import finite_or_null
from firnline.schemas import READING_KEY, SERIES_KEY
from firnline.sources.folders import Folder, materialize
from firnline.sources.landing import stream_files
from firnline.sources.tables import Table
from firnline.streaming.runner import KeyedTable, StreamJob, build_upsert_job
from firnline.warehouse.catalogue import incoming_range_aggregates, get_stored_readings
from firnline.warehouse.corrections import apply_updates_to_decades
from firnline.warehouse.loader import load
from firnline.warehouse.observations import (
    station_file_observations,
    station_observations,
    filter_valid,
)
from firnline.warehouse.store import Warehouse
from firnline.warehouse.views import get_readings_after

# A file normally reports the year before it was issued. Anything older counts as backfill.
BACKFILL_YEARS = 2
DEFAULT_FILES_PER_BATCH = 10_000


def append_rows(
    stations: DataFrame, warehouse: Warehouse, output_dir: str
) -> StreamJob:
    """Load a stream of staged station rows into the warehouse."""
    return _build_load_job(stations, station_observations, warehouse, output_dir)


def append_files(
    landing_dir: str,
    warehouse: Warehouse,
    output_dir: str,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Load station CSV files into the warehouse as they arrive under `landing_dir`.

    A file's measure can only be determined from its header, so the stream emits a limited number of paths per
    batch and each batch reads its own files.
    """
    file_stream = stream_files(
        warehouse.spark,
        landing_dir,
        "*.csv",
        files_per_batch or DEFAULT_FILES_PER_BATCH,
    )

    def read_batch(batch_df: DataFrame) -> DataFrame:
        # Spark treats paths as globs, so escape any glob metacharacters.
        paths = [
            re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", file.path)
            for file in batch_df.collect()
        ]
        return station_file_observations(warehouse, paths)

    return _build_load_job(
        file_stream.select("path"), read_batch, warehouse, output_dir
    )


def latest_readings(stations: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the latest reading per station and sheet, by year and then issue time, with one state row per key."""
    keys = ["country", "region", "sheet"]
    precedence = ["year", "issued_at", "row_id"]
    latest = (
        stations.withColumns(
            {"year": col("obs_year"), "reading": finite_or_null("reading")}
        )
        .dropna(subset=["country", "region", "year", "reading"])
        .groupBy(*keys)
        .agg(F.max(struct(*precedence, "reading", "file_id")).alias("latest"))
        .select(*keys, "latest.*")
    )
    return build_upsert_job(latest, output_dir, "latest_readings", keys, precedence)


def delivery_monitor(stations: DataFrame, output_dir: str) -> StreamJob:
    """Count the files, rows, missing values and backfilled years received per issue day and sheet.

    Streaming aggregations do not support distinct counts, so the state holds one row per file, and the days
    affected by each batch are re-aggregated from those rows.
    """
    spark = stations.sparkSession
    day_keys = ["issue_day", "sheet"]
    metrics = ["n_rows", "n_missing", "n_backfill"]
    file_stats = stations.groupBy(
        to_date("issued_at").alias("issue_day"), "sheet", "file_id"
    ).agg(
        count("*").alias("n_rows"),
        count_if(finite_or_null("reading").isNull()).alias("n_missing"),
        count_if(col("obs_year") <= year("issued_at") - BACKFILL_YEARS).alias(
            "n_backfill"
        ),
    )

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return df.groupBy(*day_keys).agg(
            count("*").alias("n_files"), *(F.sum(name).alias(name) for name in metrics)
        )

    file_table = KeyedTable(
        spark,
        f"{output_dir}/files",
        file_stats.schema,
        [*day_keys, "file_id"],
        ["n_rows"],
    )
    daily_table = KeyedTable(
        spark,
        f"{output_dir}/deliveries",
        aggregate_daily(file_stats).schema,
        day_keys,
        ["n_rows"],
    )

    def write_batch(changed_files: DataFrame, _: int) -> None:
        changed_files.persist()
        try:
            file_table.upsert(changed_files)
            changed_days = changed_files.select(*day_keys).distinct()
            daily_table.upsert(
                aggregate_daily(file_table.read_around(changed_files)).join(
                    changed_days, day_keys, "left_semi"
                )
            )
        finally:
            changed_files.unpersist()

    return StreamJob(
        file_stats, output_dir, write_batch, daily_table.read, [file_table, daily_table]
    )


def _build_load_job(
    stream: DataFrame,
    to_observations: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    output_dir: str,
) -> StreamJob:
    """Build a job that loads each batch. Its result is all readings added since the stream first started.

    Loads skip existing keys, so replays are idempotent. Files may arrive out of `row_id` order, so each batch logs
    its first row per key. The log is read only when a batch has a `row_id` below the highest one seen so far.
    """
    spark = warehouse.spark
    origin = Folder(warehouse.spark, f"{output_dir}/origin")
    baseline_id = origin.lasting_note(warehouse.readings.highest_ids)[
        "sensor_reading_id"
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        observations = to_observations(batch_df)
        _, first_rows = run_in_parallel(
            spark,
            lambda: load(warehouse, observations),
            lambda: materialize(_deduplicate_keep_first(filter_valid(observations))),
        )
        log_table, latest_table = (
            Table(spark, f"{output_dir}/{name}", first_rows.schema)
            for name in ("first_rows", "latest_row")
        )
        log_table.append_delivery(first_rows, str(batch_id))
        latest_row = (
            latest_table.read() if latest_table.exists() else latest_table.empty()
        )
        if (
            latest_table.exists()
            and not first_rows.where(
                col("row_id") < latest_row.select("row_id").scalar()
            ).isEmpty()
        ):
            candidates = log_table.read().join(
                first_rows, list(READING_KEY), "left_semi"
            )
            _update_streamed_readings(
                warehouse, materialize(_deduplicate_keep_first(candidates)), baseline_id
            )
        latest_table.replace(
            first_rows.union(latest_row).orderBy(desc("row_id")).limit(1)
        )

    return StreamJob(
        stream,
        output_dir,
        write_batch,
        lambda: get_readings_after(warehouse.read(), baseline_id),
    )


def _deduplicate_keep_first(df: DataFrame) -> DataFrame:
    return df.groupBy(*READING_KEY).agg(
        F.min("row_id").alias("row_id"), min_by("value", "row_id").alias("value")
    )


def _update_streamed_readings(
    warehouse: Warehouse, source_df: DataFrame, baseline_id: int
) -> None:
    """Update readings added by the stream with values from `source_df`. Ids up to `baseline_id` are unaffected."""
    tables = warehouse.read_for_update()
    existing = get_stored_readings(
        tables,
        materialize(source_df.groupBy(*SERIES_KEY).agg(*incoming_range_aggregates())),
        SERIES_KEY,
    )
    streamed = existing.where(col("sensor_reading_id") > baseline_id)
    matched = streamed.join(
        source_df.withColumnRenamed("value", "new_value"), list(READING_KEY)
    )
    updates = materialize(matched.where("NOT value <=> new_value"))
    corrected, decades = apply_updates_to_decades(tables.sensor_readings, updates)
    if decades:
        warehouse.readings.append(corrected, superseding=decades)
