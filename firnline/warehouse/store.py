"""The three warehouse tables, as DataFrames and as a storage directory that jobs write to."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from copy import copy
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, year

from firnline.concurrency import run_in_parallel
from firnline.functions.dates import decade
from firnline.operators.skew import estimate_shuffle_partitions
from firnline.schemas import WAREHOUSE_SCHEMAS
from firnline.sources.folders import materialize, resolve_output_path
from firnline.sources.tables import (
    PartitionedTable,
    Partitioning,
    Table,
    compute_content_hash,
    read_table,
)

ID_COLUMNS = {
    "locations": "location_id",
    "sensors": "sensor_id",
    "sensor_readings": "sensor_reading_id",
}

_DECADE_COLUMN = "decade"
# Sentinel for null dates; it cannot collide with a real decade.
_UNDATED_PARTITION = -1
# Without compaction, a stream would leave one small file per micro-batch in every partition it writes to.
_MERGE_AFTER_LOADS = 16


def reading_decade() -> Column:
    """Return the expression for a reading's decade partition."""
    return coalesce(decade(year("reading_date")), lit(_UNDATED_PARTITION))


def filter_by_decades(readings: DataFrame, decades: Sequence[int]) -> DataFrame:
    """Filter readings to the given decades. Partition pruning applies if they come from `read_for_update`."""
    partition_column = (
        col(_DECADE_COLUMN) if _DECADE_COLUMN in readings.columns else reading_decade()
    )
    return readings.where(partition_column.isin(list(decades))).drop(_DECADE_COLUMN)


class WarehouseTables(NamedTuple):
    """DataFrames for the three tables, parent tables first."""

    locations: DataFrame
    sensors: DataFrame
    sensor_readings: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> WarehouseTables:
        return cls(*(read_table(spark, data_dir, name) for name in cls._fields))

    def by_name(self) -> dict[str, DataFrame]:
        return self._asdict()


class Warehouse:
    """A warehouse directory. It has no transactions, so it writes parent tables first and assumes a single writer."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.tables = {
            name: Table(spark, f"{self.root}/{name}", schema)
            for name, schema in WAREHOUSE_SCHEMAS.items()
        }
        self.tables["sensor_readings"] = PartitionedTable(
            spark,
            f"{self.root}/sensor_readings",
            WAREHOUSE_SCHEMAS["sensor_readings"],
            Partitioning(
                _DECADE_COLUMN, reading_decade(), order=["sensor_id", "reading_date"]
            ),
            id_columns=["sensor_reading_id", "sensor_id"],
            merge_after=_MERGE_AFTER_LOADS,
        )

    @property
    def readings(self) -> PartitionedTable:
        return self.tables["sensor_readings"]

    def create(self) -> Warehouse:
        """Create the tables that do not exist yet, parents first."""
        for table in self.tables.values():
            table.create()
        return self

    def drop(self) -> Warehouse:
        """Drop the tables that exist, children first."""
        for table in reversed(self.tables.values()):
            table.drop()
        return self

    @contextmanager
    def rebuilding(self) -> Iterator[Warehouse]:
        """Yield an empty staging warehouse. On success, drop the old tables and publish the new ones, parents first.

        A failure while loading leaves the old data intact. A failure during the swap leaves some tables missing, so
        reads fail until the next run. Readers never see a partially loaded table or a mix of old and new rows.
        """
        staging = copy(self)
        with ExitStack() as stack:
            new_versions = {
                name: stack.enter_context(self.tables[name].successor())
                for name in reversed(self.tables)
            }
            staging.tables = {name: new_versions[name] for name in self.tables}
            yield staging
            self.drop()

    def read(self) -> WarehouseTables:
        return WarehouseTables(*(table.read() for table in self.tables.values()))

    def read_for_update(self) -> WarehouseTables:
        """Read the tables, including the readings' partition column so that updates can prune unaffected decades."""
        parents = (self.tables[name].read() for name in ("locations", "sensors"))
        return WarehouseTables(*parents, self.readings.read_with_partition())

    def append(self, rows: WarehouseTables) -> None:
        """Append to all tables, parents first, so that an interrupted write never leaves orphaned rows."""
        self.tables["locations"].append(rows.locations)
        self.tables["sensors"].append(rows.sensors)
        self.readings.append(
            rows.sensor_readings,
            n_tasks=estimate_shuffle_partitions(
                self.spark, rows.sensor_readings.count()
            ),
        )

    def quarantine_path(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def quarantine(
        self, name: str, df: DataFrame, delivery_id: str | None = None
    ) -> None:
        """Append rows to the named quarantine table once per `delivery_id`, which defaults to their content hash."""
        if delivery_id is None:
            df = materialize(df)
            delivery_id = compute_content_hash(df)
        Table(self.spark, self.quarantine_path(name), df.schema).append_delivery(
            df, delivery_id
        )


def get_or_create_working_copy(
    spark: SparkSession, data_dir: str, output: str | None
) -> Warehouse:
    """Return the warehouse at `output`, copying any tables that do not exist yet from `data_dir`."""
    warehouse = Warehouse(spark, resolve_output_path(spark, output))
    copy_tasks = [
        partial(table.replace, read_table(spark, data_dir, name))
        for name, table in warehouse.tables.items()
        if not table.exists()
    ]
    run_in_parallel(spark, *copy_tasks)
    return warehouse
