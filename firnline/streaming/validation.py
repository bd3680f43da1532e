"""Validate streaming readings against the warehouse's row-level rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnan,
    isnotnull,
    isnull,
    lit,
    when,
)

from firnline.schemas import TABLE_SCHEMAS
from firnline.sources.tables import Table
from firnline.streaming.runner import StreamJob
from firnline.warehouse.bulk import with_validation_errors

STATUS_OK = "ok"

_VALIDATED_SCHEMA = (
    f"{TABLE_SCHEMAS['pending_readings']}, sensor_type string, status string"
)
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def validate_readings(
    pending: DataFrame, sensors: DataFrame, output_dir: str
) -> StreamJob:
    """Write each distinct row once, to `accepted` or `quarantine`. The result has counts by sensor type and status.

    Duplicates are dropped however far apart they arrive, so the state has one entry per distinct row. It is stored
    off-heap in RocksDB, and each batch checkpoints only its changes.
    """
    accepted = Table(pending.sparkSession, f"{output_dir}/accepted", _VALIDATED_SCHEMA)
    quarantine = Table(
        pending.sparkSession, f"{output_dir}/quarantine", _VALIDATED_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Force evaluation: a replay may have nothing to write, but state advances only if the batch is computed.
            batch_df.count()
            validated = with_validation_errors(batch_df, sensors).withColumn(
                "status", coalesce("fault", lit(STATUS_OK))
            )
            for table, condition in (
                (accepted, isnull("fault")),
                (quarantine, isnotnull("fault")),
            ):
                table.append_delivery(
                    validated.where(condition).drop("fault"), str(batch_id)
                )
        finally:
            batch_df.unpersist()

    def count_by_status() -> DataFrame:
        valid_df, invalid_df = (
            table.read() if table.exists() else table.empty()
            for table in (accepted, quarantine)
        )
        return (
            valid_df.unionByName(invalid_df)
            .groupBy("sensor_type", "status")
            .agg(count("*").alias("n_rows"))
        )

    return StreamJob(
        _deduplicate_stream(pending),
        output_dir,
        write_batch,
        count_by_status,
        settings=_ROCKSDB_STATE_SETTINGS,
    )


def _deduplicate_stream(pending: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    `dropDuplicates` would send all copies of a row to one task, whereas an aggregation combines them before the
    shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    # State keys are compared byte by byte, so normalise NaN and signed zero.
    normalised_reading = when(isnan("float_reading"), float("nan")).otherwise(
        col("float_reading") + 0.0
    )
    return (
        pending.withColumns(
            {"float_reading": normalised_reading, "batch_time": current_timestamp()}
        )
        .groupBy(*pending.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )
