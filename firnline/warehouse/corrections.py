"""Upsert corrected station files into the warehouse, replacing stored values with the latest issued ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit, max_by, struct

from firnline.concurrency import run_in_parallel
from firnline.functions.readings import typed_readings
from firnline.operators.series import filter_non_null_values
from firnline.operators.skew import lookup_join
from firnline.schemas import READING_COLUMNS, READING_ID, READING_KEY
from firnline.sources.folders import materialize
from firnline.warehouse.catalogue import SENSOR_DATE_KEY, SeriesCatalogue
from firnline.warehouse.checks import validate_integrity
from firnline.warehouse.loader import QUARANTINE_TABLE
from firnline.warehouse.observations import select_rejected, filter_valid
from firnline.warehouse.store import Warehouse, filter_by_decades, reading_decade


def upsert(warehouse: Warehouse, observations: DataFrame) -> DataFrame:
    """Insert new keys and update existing ones; return one row per changed key.

    Nulls never overwrite stored values, and updated readings keep their ids. Only decade partitions with updates are
    rewritten, and they become visible only once complete, so an interrupted run loses no stored readings.
    """
    valid = filter_non_null_values(filter_valid(observations))
    catalogue, _ = run_in_parallel(
        warehouse.spark,
        lambda: SeriesCatalogue.of(valid, warehouse),
        lambda: warehouse.quarantine(QUARANTINE_TABLE, select_rejected(observations)),
    )
    inserts, updates = _find_inserts_and_updates(valid, catalogue)
    new_rows = catalogue.new_rows(inserts.withColumnRenamed("new_value", "value"))
    _, (corrected, decades) = run_in_parallel(
        warehouse.spark,
        lambda: validate_integrity(new_rows, catalogue.stored),
        lambda: apply_updates_to_decades(catalogue.stored.sensor_readings, updates),
    )

    warehouse.tables["locations"].append(new_rows.locations)
    warehouse.tables["sensors"].append(new_rows.sensors)
    warehouse.readings.append(
        corrected.unionByName(new_rows.sensor_readings), superseding=decades
    )

    inserted = inserts.selectExpr(
        *SENSOR_DATE_KEY, "'insert' AS action", "new_value", "1L AS n_rows"
    )
    changes = inserted.union(
        updates.groupBy(*SENSOR_DATE_KEY, lit("update"), "new_value").count()
    )
    return catalogue.with_places(changes, row_key=SENSOR_DATE_KEY).select(
        *READING_KEY, "action", "new_value", "n_rows"
    )


def apply_updates_to_decades(
    readings: DataFrame, updates: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Return all readings in the decades affected by `updates`, with each `new_value` applied, and those decades."""
    decades = updates.agg(collect_set(reading_decade())).first()[0]
    typed = typed_readings(col("new_value"))
    patch = struct(*(typed[column].alias(column) for column in READING_COLUMNS))
    patches = updates.select(*READING_ID, patch.alias("patch"))
    patched = lookup_join(
        filter_by_decades(readings, decades),
        patches,
        READING_ID,
        "left",
        row_key=READING_ID,
    )
    current = coalesce("patch", struct(*READING_COLUMNS))
    return (
        patched.withColumns(
            {column: current[column] for column in READING_COLUMNS}
        ).drop("patch"),
        decades,
    )


def _find_inserts_and_updates(
    observations: DataFrame, catalogue: SeriesCatalogue
) -> tuple[DataFrame, DataFrame]:
    """Return the readings to insert and the stored readings to update, both with their id and `new_value`."""
    incoming = catalogue.with_sensor_ids(observations, "value", "issued_at", "row_id")
    latest_value = max_by("value", struct("issued_at", "row_id"))
    latest, stored_readings = run_in_parallel(
        observations.sparkSession,
        lambda: materialize(
            incoming.groupBy(*SENSOR_DATE_KEY).agg(latest_value.alias("new_value"))
        ),
        catalogue.held_readings,
    )
    matched = materialize(
        lookup_join(stored_readings, latest, SENSOR_DATE_KEY, row_key=READING_ID)
    )
    inserts = latest.join(
        matched.select(*SENSOR_DATE_KEY).distinct(), list(SENSOR_DATE_KEY), "left_anti"
    )
    return catalogue.with_reading_ids(inserts), matched.where("NOT value <=> new_value")
