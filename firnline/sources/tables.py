"""Parquet tables: the input tables of a data folder, and tables that jobs write."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from firnline.schemas import TABLE_SCHEMAS
from firnline.sources.folders import Folder, resolve_current_path
from firnline.sources.partitioned import PartitionedFiles

_DROPPED_MARKER = "_DROPPED"
_DELIVERED_MARKER = "_DELIVERED"


class MissingTableError(LookupError):
    """Raised when accessing a table that has not been created or has been dropped."""


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path in `data_dir`, preferring a job's output and falling back to `<name>.parquet`."""
    folder = Folder(spark, data_dir)
    if (
        folder.has(name)
        and (
            table := Table(spark, f"{folder.path}/{name}", TABLE_SCHEMAS[name])
        ).exists()
    ):
        return table.path
    if folder.has(f"{name}.parquet"):
        return f"{folder.path}/{name}.parquet"
    raise MissingTableError(f"There is no table {name} in {folder.path}.")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the schema declared in `schemas.TABLE_SCHEMAS`."""
    return PartitionedFiles(
        Folder(spark, resolve_table_path(spark, data_dir, name))
    ).read(TABLE_SCHEMAS[name])


def write_output(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read the result back."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a job's output table."""
    return PartitionedFiles(Folder(spark, resolve_current_path(spark, path))).read()


def unused_folders(output: Folder) -> list[Folder]:
    """List an output's obsolete folders: earlier versions and superseded batches of the current version."""
    current = output.current_version()
    return (
        [*output.earlier_versions(), *PartitionedFiles(current).unused_folders()]
        if current
        else []
    )


def compute_content_hash(df: DataFrame) -> str:
    """Compute a content hash that is independent of row order."""
    hash_sum, n_rows = df.agg(
        F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38)")), count("*")
    ).first()
    return f"n{n_rows}-{int(hash_sum or 0) % 2**64:016x}"


class Table:
    """A Parquet table with a fixed schema. Appends add files; overwrites create a new version."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)
        self._unpublished: Folder | None = None

    @property
    def path(self) -> str:
        """The path of the current table version."""
        version = self._live_version()
        if version is None:
            raise MissingTableError(f"There is no table at {self._folder.path}.")
        return version.path

    def exists(self) -> bool:
        return self._live_version() is not None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            with self._folder.new_version():
                pass

    def drop(self) -> None:
        """Drop the table if it exists. As with an external table, its files are not deleted."""
        version = self._live_version()
        if version is not None:
            version.mark(_DROPPED_MARKER)

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._read(self.path)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self._conform(self.spark.range(0).drop("id")).limit(0)

    def append(self, df: DataFrame) -> None:
        """Append by column name. Missing columns are filled with null; unknown columns raise a ValueError."""
        self._conform(df).write.parquet(self.path, mode="append")

    def append_delivery(self, df: DataFrame, delivery_id: str) -> None:
        """Idempotently write `df` to the partition for `delivery_id`. No other partition is read."""
        self.create()
        partition = Folder(self.spark, self.path).child(f"delivery={delivery_id}")
        if not partition.has(_DELIVERED_MARKER):
            df = self._conform(df)
            missing_rows = (
                df.exceptAll(self._read(partition.path)) if partition.exists() else df
            )
            missing_rows.write.parquet(partition.path, mode="append")
            partition.mark(_DELIVERED_MARKER)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table. `df` may be derived from the table itself."""
        with self.successor() as table:
            table.append(df)

    @contextmanager
    def replacing(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage `df` and yield the staged rows for validation. Commit the overwrite unless the block raises."""
        with self.successor() as table:
            table.append(df)
            yield table.read()

    @contextmanager
    def successor(self) -> Iterator[Table]:
        """Yield an empty staging table, hidden from readers. Publish it as the next version unless the block raises."""
        with self._folder.new_version() as version:
            version.make()
            table = copy(self)
            table._unpublished = version
            yield table

    def _live_version(self) -> Folder | None:
        version = self._unpublished or self._folder.current_version()
        return None if version is None or version.has(_DROPPED_MARKER) else version

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path).drop("delivery")

    def _conform(self, df: DataFrame) -> DataFrame:
        input_cols = set(df.columns)
        unknown_cols = input_cols - set(self.schema.names)
        if unknown_cols:
            raise ValueError(
                f"The table at {self._folder.path} has no columns {sorted(unknown_cols)}."
            )
        return df.select(
            [
                (col(field.name) if field.name in input_cols else lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in self.schema
            ]
        )


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition `column`, its integer `value` expression and the sort `order` within files."""

    column: str
    value: Column
    order: Sequence[str]


class PartitionedTable(Table):
    """A table that supports overwriting individual partitions. Every write is atomic.

    If `merge_after` is set, a partition's small appends are compacted once that many have accumulated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: Partitioning,
        id_columns: Sequence[str] = (),
        merge_after: int | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.partitioning = partitioning
        self._id_columns = id_columns
        self._merge_after = merge_after

    def highest_ids(self) -> dict[str, int]:
        """Return the high-water mark of each id column, or 0 if it has none, without scanning any rows."""
        return dict.fromkeys(self._id_columns, 0) | self._files().highest

    def appends_per_partition(self) -> dict[int, int]:
        return {
            partition: len(batches)
            for partition, batches in self._files().batches.items()
        }

    def read_with_partition(self) -> DataFrame:
        """Read the table with its partition column to allow partition pruning. An empty table omits the column."""
        return self._files().read(self.schema, with_partition=True)

    def append(
        self,
        df: DataFrame,
        superseding: Collection[int] = (),
        n_tasks: int | None = None,
    ) -> None:
        """Append by column name, overwriting the partitions in `superseding`. Use `n_tasks` write tasks if given."""
        spec = self.partitioning
        partitioned_df = self._conform(df).withColumn(spec.column, spec.value)
        files = self._files()
        replaced = {
            partition: batches
            for partition, batches in files.batches.items()
            if partition in superseding
        }
        files.write(
            partitioned_df, spec.column, spec.order, self._id_columns, replaced, n_tasks
        )
        if self._merge_after:
            files.merge_small_batches(spec.order, self._merge_after)

    def _files(self) -> PartitionedFiles:
        """Return the table's files, first migrating plain Parquet files to the partitioned layout if needed."""
        files = PartitionedFiles(Folder(self.spark, self.path))
        if (
            not files.is_laid_out()
            and (unpartitioned_df := files.read(self.schema)).inputFiles()
        ):
            self.replace(unpartitioned_df)
            return self._files()
        return files

    def _read(self, path: str) -> DataFrame:
        return PartitionedFiles(Folder(self.spark, path)).read(self.schema)
