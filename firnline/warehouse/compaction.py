"""Remove the duplicates that repeated loads have left in a warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, when

from firnline.operators.skew import lookup_join
from firnline.schemas import LOCATION_KEY, READING_COLUMNS, READING_ID
from firnline.sources.folders import materialize
from firnline.warehouse.checks import IntegrityError, count_violations
from firnline.warehouse.store import Warehouse, WarehouseTables

log = logging.getLogger(__name__)


def compact(source: WarehouseTables, target: Warehouse) -> DataFrame:
    """Write `source` to `target` with locations, sensors and readings deduplicated, keeping the lowest ids.

    `source` may be read from `target` itself. Distinct values on the same date are all kept. Returns, per surviving
    sensor, the number of sensors merged and their reading counts before and after.
    """
    locations = _with_survivor_id(
        source.locations, "location_id", LOCATION_KEY, required=["country"]
    )
    remapped_sensors = _remap_foreign_keys(
        source.sensors, locations, "location_id", ["sensor_id"]
    )
    sensor_key = ["location_id", "sensor_type"]
    sensors = _with_survivor_id(
        remapped_sensors, "sensor_id", sensor_key, required=sensor_key
    )
    readings = _deduplicate_readings(
        _remap_foreign_keys(source.sensor_readings, sensors, "sensor_id", READING_ID)
    )
    compacted = WarehouseTables(
        _select_survivors(locations, "location_id"),
        _select_survivors(sensors, "sensor_id"),
        readings,
    )
    _publish(compacted, source, target)

    def count_per_sensor(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("sensor_id").agg(count("*").alias(alias))

    return (
        sensors.join(
            count_per_sensor(source.sensor_readings, "n_before"), "sensor_id", "left"
        )
        .join(
            count_per_sensor(target.read().sensor_readings, "n_after"),
            "sensor_id",
            "left",
        )
        .fillna(0, ["n_before", "n_after"])
        .groupBy(col("survivor").alias("sensor_id"), *sensor_key)
        .agg(
            count("*").alias("n_sensors"),
            *(F.sum(name).alias(name) for name in ("n_before", "n_after")),
        )
    )


def _with_survivor_id(
    df: DataFrame, id_column: str, natural_key: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Add `survivor`, the lowest id per natural key. Rows with a null in a `required` column keep their own id."""
    min_ids = (
        df.dropna(subset=list(required))
        .groupBy(*natural_key)
        .agg(F.min(id_column).alias("survivor"))
    )
    joined = lookup_join(
        df, min_ids, natural_key, "left", row_key=[id_column], nulls_match=True
    )
    return materialize(joined.withColumn("survivor", coalesce("survivor", id_column)))


def _select_survivors(df: DataFrame, id_column: str) -> DataFrame:
    return df.where(col(id_column) == col("survivor")).drop("survivor")


def _remap_foreign_keys(
    children: DataFrame, parents: DataFrame, id_column: str, row_key: Sequence[str]
) -> DataFrame:
    """Replace each foreign key with the surviving parent's id. Only parents whose id changes are joined."""
    id_mapping = parents.where(col(id_column) != col("survivor")).select(
        id_column, "survivor"
    )
    joined = lookup_join(children, id_mapping, [id_column], "left", row_key=row_key)
    return joined.withColumn(id_column, coalesce("survivor", id_column)).drop(
        "survivor"
    )


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    # A reading with a null sensor or date cannot be identified as a duplicate, so also group it by its own id.
    fallback_key = when(
        isnull("sensor_id") | isnull("reading_date"), col("sensor_reading_id")
    ).alias("apart")
    groups = readings.groupBy(
        "sensor_id", "reading_date", *READING_COLUMNS, fallback_key
    )
    return groups.agg(F.min("sensor_reading_id").alias("sensor_reading_id")).drop(
        "apart"
    )


def _publish(
    compacted: WarehouseTables, source: WarehouseTables, target: Warehouse
) -> None:
    """Write and validate all three tables, then commit the new versions, child tables first.

    Survivors are a subset of the old parents, so referential integrity holds if the job fails at any point.
    Violations already in the source are logged; any increase aborts the commit.
    """
    with ExitStack() as stack:
        tables = target.tables.values()
        written = [
            stack.enter_context(table.replacing(df))
            for table, df in zip(tables, compacted)
        ]
        violations = count_violations(WarehouseTables(*written))
        if not violations:
            return
        preexisting = count_violations(source)
        introduced = {
            key: n_rows
            for key, n_rows in violations.items()
            if n_rows > preexisting.get(key, 0)
        }
        if introduced:
            raise IntegrityError(introduced)
        log.warning(
            "The warehouse already broke some rules before it was compacted: %s",
            violations,
        )
