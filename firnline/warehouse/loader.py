"""The idempotent loader shared by initial loads, incremental loads, restarts and streaming.

A load writes only rows whose natural keys are not yet stored, parent tables first. Rerunning a successful load
therefore adds nothing, and rerunning an interrupted one adds exactly the remaining rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, min_by, when

from firnline.concurrency import run_in_parallel
from firnline.operators.skew import aggregate_balanced, lookup_join
from firnline.schemas import READING_ID, READING_KEY, SERIES_KEY
from firnline.sources.folders import materialize, releasing_scratch
from firnline.warehouse.catalogue import (
    SENSOR_DATE_KEY,
    SeriesCatalogue,
    incoming_range_aggregates,
    get_stored_readings,
)
from firnline.warehouse.checks import validate_integrity
from firnline.warehouse.observations import (
    to_quarantine_rows,
    select_rejected,
    filter_valid,
)
from firnline.warehouse.store import Warehouse, WarehouseTables

QUARANTINE_TABLE = "observations"


@dataclass(frozen=True)
class LoadPlan:
    """The rows that a load adds to the warehouse, and the intermediate results they were derived from."""

    rows: WarehouseTables
    catalogue: SeriesCatalogue
    claims: DataFrame
    contested: DataFrame

    def conflicts(self) -> DataFrame:
        """Return the incoming values rejected by conflict resolution, in the quarantine schema."""
        joined = lookup_join(
            self.claims,
            self.contested,
            SENSOR_DATE_KEY,
            row_key=["row_id", *READING_ID],
        )
        rejected = _aggregate_by_value(
            joined.where("is_taken OR NOT value <=> winner"), SENSOR_DATE_KEY
        ).where("NOT is_stored")
        enriched = self.catalogue.with_places(rejected, row_key=["row_id"])
        return to_quarantine_rows(
            enriched.selectExpr(
                "*", "string(reading_date) AS period", "'conflict' AS reason"
            )
        )


def plan_load(
    warehouse: Warehouse, observations: DataFrame, countries: DataFrame | None = None
) -> LoadPlan:
    """Compute the rows to insert, without modifying the warehouse.

    Stored readings take precedence over incoming ones. Otherwise the first to arrive is kept, even with a null value.
    """
    valid = filter_valid(observations)
    catalogue = SeriesCatalogue.of(valid, warehouse, countries)
    candidates = _union_incoming_and_stored(
        catalogue.with_sensor_ids(valid, "value", "row_id"), catalogue.held_readings()
    )
    is_new = ~col("is_taken")
    has_conflict = col("is_contested")
    resolved = catalogue.with_reading_ids(
        _resolve_conflicts(candidates).where(is_new | has_conflict), only=is_new
    )
    new_rows = catalogue.new_rows(
        resolved.where(is_new).withColumnRenamed("winner", "value")
    )
    return LoadPlan(
        new_rows,
        catalogue,
        candidates,
        resolved.where(has_conflict).select(*SENSOR_DATE_KEY, "winner", "is_taken"),
    )


@releasing_scratch()
def load(
    warehouse: Warehouse, observations: DataFrame, countries: DataFrame | None = None
) -> int:
    """Plan, validate and write a load. Returns the reading id after which the new readings are numbered.

    Invalid rows and rows that conflict with the retained value are quarantined.
    """
    plan = plan_load(warehouse, observations, countries)

    def validate_and_append() -> None:
        validate_integrity(plan.rows, plan.catalogue.stored)
        warehouse.append(plan.rows)

    def quarantine_rejected() -> None:
        warehouse.quarantine(
            QUARANTINE_TABLE, select_rejected(observations).union(plan.conflicts())
        )

    run_in_parallel(warehouse.spark, validate_and_append, quarantine_rejected)
    return plan.catalogue.after_reading_id


def preview_load(stored: WarehouseTables, observations: DataFrame) -> DataFrame:
    """Dry-run a load: per `file_id`, count the rows that are invalid, already stored, conflicting, new or repeated."""
    valid = filter_valid(observations).select(
        "file_id", "row_id", *READING_KEY, "value"
    )
    existing = get_stored_readings(
        stored,
        materialize(valid.groupBy(*SERIES_KEY).agg(*incoming_range_aggregates())),
        SERIES_KEY,
    )
    candidates = materialize(
        _aggregate_by_value(_union_incoming_and_stored(valid, existing), READING_KEY)
    )
    keys = candidates.groupBy(*READING_KEY).agg(
        F.min("row_id").alias("first_row_id"), F.max("is_stored").alias("is_taken")
    )
    stored_values = candidates.where("is_stored").select(
        *READING_KEY, "value", "is_stored"
    )

    with_key = lookup_join(
        valid, keys, READING_KEY, row_key=["row_id"], nulls_match=True
    )
    joined = lookup_join(
        with_key,
        stored_values,
        [*READING_KEY, "value"],
        "left",
        row_key=["row_id"],
        nulls_match=True,
    )
    outcome = (
        when(col("is_stored"), "same")
        .when(col("is_taken"), "conflict")
        .when(col("row_id") == col("first_row_id"), "new")
        .otherwise("repeated")
    )
    rejected = observations.where(isnotnull("reason")).select("file_id", lit("invalid"))
    outcome_names = ("invalid", "same", "conflict", "new", "repeated")
    return (
        joined.select("file_id", outcome.alias("outcome"))
        .union(rejected)
        .groupBy("file_id")
        .agg(
            *(
                expr(f"count_if(outcome = '{name}') AS n_{name}")
                for name in outcome_names
            )
        )
    )


def _union_incoming_and_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Union incoming rows, identified by `row_id`, with stored rows, identified by `sensor_reading_id`.

    A union followed by an aggregation replaces a join, and collapses any number of duplicates early.
    """
    return incoming.unionByName(stored, allowMissingColumns=True)


def _resolve_conflicts(candidates: DataFrame) -> DataFrame:
    """Return, per sensor and date, the first incoming value, whether the key is stored, and whether values differ."""
    partly_null = count("value").between(1, count("*") - 1)
    return aggregate_balanced(
        candidates,
        SENSOR_DATE_KEY,
        min_by("value", "row_id").alias("winner"),
        (count("sensor_reading_id") > 0).alias("is_taken"),
        (partly_null | ~F.min("value").eqNullSafe(F.max("value"))).alias(
            "is_contested"
        ),
        row_key=["row_id", *READING_ID],
    )


def _aggregate_by_value(candidates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key and value, with `is_stored`, the first incoming `row_id` and the incoming row count."""
    return candidates.groupBy(*key, "value").agg(
        (count("sensor_reading_id") > 0).alias("is_stored"),
        F.min("row_id").alias("row_id"),
        count("row_id").alias("n_rows"),
    )
