"""Bulk load readings that already have ids, quarantining rows that fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from firnline.functions.numbers import outside_int32
from firnline.functions.readings import count_non_null_readings
from firnline.operators.skew import lookup_join
from firnline.schemas import READING_ID, TABLE_SCHEMAS
from firnline.sources.csv_files import read_csv
from firnline.sources.folders import materialize
from firnline.sources.tables import compute_content_hash
from firnline.warehouse.store import Warehouse

QUARANTINE_TABLE = "pending_readings"
STATUS_APPENDED = "appended"


def read_pending_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, TABLE_SCHEMAS["pending_readings"])


def with_validation_errors(pending: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add `sensor_type` and `fault`, the first row-level rule violated. Expects deduplicated input."""
    sensor_lookup = sensors.select(
        "sensor_id", "sensor_type", lit(True).alias("sensor_known")
    )
    error = (
        when(isnull("sensor_reading_id"), "null_id")
        .when(isnotnull("sensor_id") & isnull("sensor_known"), "unknown_sensor")
        .when(count_non_null_readings() > 1, "several_readings")
        .when(outside_int32(col("int_reading")), "int_range")
    )
    joined = lookup_join(
        pending, sensor_lookup, ["sensor_id"], "left", row_key=pending.columns
    )
    return joined.select(*pending.columns, "sensor_type", error.alias("fault"))


def bulk_copy(warehouse: Warehouse, pending: DataFrame) -> DataFrame:
    """Append valid rows, quarantine the rest, and return every distinct row with its `status`."""
    deduplicated = materialize(pending.distinct())
    validated = with_validation_errors(deduplicated, warehouse.tables["sensors"].read())
    conflicts = materialize(
        _find_id_conflicts(
            deduplicated, _read_stored_in_id_range(warehouse, deduplicated)
        )
    )
    with_conflicts = lookup_join(
        validated, conflicts, READING_ID, "left", row_key=pending.columns
    )
    status = coalesce("clash", "fault", lit(STATUS_APPENDED))
    results = materialize(
        with_conflicts.select(*pending.columns, status.alias("status"))
    )

    # Write rejects first and once per delivery, so a replay does not quarantine the rows that this run appends.
    is_accepted = col("status") == STATUS_APPENDED
    warehouse.quarantine(
        QUARANTINE_TABLE,
        results.where(~is_accepted),
        compute_content_hash(deduplicated),
    )
    warehouse.readings.append(results.where(is_accepted).drop("status"))
    return results


def _read_stored_in_id_range(warehouse: Warehouse, pending: DataFrame) -> DataFrame:
    """Read the stored readings in the range of pending ids that could conflict.

    Ids above the high-water mark cannot conflict, so a delivery with only such ids reads no stored files. Otherwise
    the range predicate is pushed down to the scan to skip row groups outside it.
    """
    reading_id = col("sensor_reading_id")
    candidates = pending.where(
        reading_id <= warehouse.readings.highest_ids()["sensor_reading_id"]
    )
    min_id, max_id = candidates.agg(F.min(reading_id), F.max(reading_id)).first()
    if min_id is None:
        return warehouse.readings.empty()
    return warehouse.readings.read().where(reading_id.between(min_id, max_id))


def _find_id_conflicts(deduplicated: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the ids that are shared by distinct pending rows or already stored, with their conflict status."""
    id_counts = (
        deduplicated.where(isnotnull("sensor_reading_id")).groupBy(*READING_ID).count()
    )
    duplicate_ids = id_counts.where("count > 1").select(
        *READING_ID, lit("repeated_id").alias("clash")
    )
    # Ids are unique on both sides, so this join cannot be skewed, and a small delivery is broadcast to the scan.
    existing = readings.join(
        id_counts.where("count = 1"), list(READING_ID), "left_semi"
    )
    return duplicate_ids.union(
        existing.select(*READING_ID, lit("stored_id")).distinct()
    )
