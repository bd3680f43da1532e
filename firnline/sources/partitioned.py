"""File layout for partitioned tables that minimizes I/O for small updates.

Rows are stored under `<column>=<partition>/batch=<number>/`. Each write creates a new batch that becomes visible only
once it is committed to the table's manifest, so an interrupted write never exposes partial data. The manifest also
stores high-water marks for columns such as ids, which would otherwise require a scan. Superseded batches are not
deleted; `unused_folders` lists them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.types import StructType

from firnline.sources.folders import Folder

# Batch numbers by partition.
BatchesByPartition = Mapping[int, Sequence[int]]

# At or above this size, the cost of opening a file is small compared with reading it.
_FULL_BATCH_BYTES = 32 * 2**20


class PartitionedFiles:
    """One version of a partitioned table, as described by its current manifest."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._manifests = folder.child("_manifest")
        self._manifest = self._manifests.current_note() or {}

    def is_laid_out(self) -> bool:
        """Return whether the manifest folder exists. False for an empty folder or plain Parquet files."""
        return self._manifests.exists()

    @property
    def batches(self) -> dict[int, list[int]]:
        """The active batch numbers of each partition."""
        return {
            int(partition): batches
            for partition, batches in self._manifest.get("batches", {}).items()
        }

    @property
    def highest(self) -> dict[str, int]:
        return self._manifest.get("highest", {})

    def read(
        self, schema: StructType | str | None = None, with_partition: bool = False
    ) -> DataFrame:
        """Read the current rows. `schema` applies to plain Parquet files and is required before the first write."""
        if not self._manifest:
            reader = self._folder.spark.read
            paths = [] if self.is_laid_out() else [self._folder.path]
            return (reader.schema(schema) if schema else reader).parquet(*paths)
        df = self._read_batches(self.batches)
        return df if with_partition else df.drop(self._manifest["column"])

    def write(
        self,
        rows: DataFrame,
        column: str,
        order: Sequence[str],
        tracked: Sequence[str],
        superseding: BatchesByPartition,
        n_tasks: int | None = None,
    ) -> None:
        """Write rows as a new batch, partitioned by the integer `column`, replacing the batches in `superseding`.

        If `n_tasks` is set, the rows are range-partitioned evenly across that many tasks for sorting and writing.
        """
        with self._manifests.new_note() as (batch, manifest):
            if n_tasks:
                repartitioned_df = rows.repartitionByRange(
                    n_tasks, column, *order, *tracked
                )
            else:
                repartitioned_df = rows.hint("rebalance", column)
            sorted_df = repartitioned_df.withColumn(
                "batch", lit(batch)
            ).sortWithinPartitions(column, "batch", *order)
            sorted_df.write.parquet(
                self._folder.path, mode="append", partitionBy=[column, "batch"]
            )
            paths = self._folder.find(f"{column}=*/batch={batch}")
            partitions = [
                partition for partition, _ in map(_parse_partition_and_batch, paths)
            ]

            active = {
                partition: remaining
                for partition, batches in self.batches.items()
                if (
                    remaining := [
                        number
                        for number in batches
                        if number not in superseding.get(partition, ())
                    ]
                )
            }
            manifest.update(column=column, schema=sorted_df.schema.jsonValue())
            manifest["batches"] = active | {
                partition: [*active.get(partition, []), batch]
                for partition in partitions
            }
            manifest["highest"] = self._highest_with(
                paths, rows.select(*tracked).schema
            )
        self._manifest = manifest

    def merge_small_batches(self, order: Sequence[str], min_batches: int) -> None:
        """Compact a partition's small batches once it has at least `min_batches` of them. Full batches are not read."""
        candidates = (
            partition
            for partition, batches in self.batches.items()
            if len(batches) >= min_batches
        )
        small_batches = {
            partition: self._small_batches(partition) for partition in candidates
        }
        to_merge = {
            partition: batches
            for partition, batches in small_batches.items()
            if len(batches) >= min_batches
        }
        if to_merge:
            self.write(
                self._read_batches(to_merge),
                self._manifest["column"],
                order,
                tracked=(),
                superseding=to_merge,
            )

    def unused_folders(self) -> list[Folder]:
        """Return obsolete batch and manifest folders, excluding batches whose write may still be in progress."""
        active = {
            (partition, batch)
            for partition, batches in self.batches.items()
            for batch in batches
        }
        max_batch = max((batch for _, batch in active), default=0)
        paths = (
            {
                _parse_partition_and_batch(path): path
                for path in self._folder.find("*=*/batch=*")
            }
            if active
            else {}
        )
        unused = (
            paths[partition, batch]
            for partition, batch in sorted(paths.keys() - active)
            if batch <= max_batch
        )
        return [
            *(Folder(self._folder.spark, path) for path in unused),
            *self._manifests.earlier_versions(),
        ]

    def _small_batches(self, partition: int) -> list[int]:
        folder = self._folder.child(f"{self._manifest['column']}={partition}")
        sizes = {
            batch: folder.child(f"batch={batch}").n_bytes()
            for batch in self.batches[partition]
        }
        return [
            batch for batch, n_bytes in sizes.items() if n_bytes < _FULL_BATCH_BYTES
        ]

    def _read_batches(self, batches_by_partition: BatchesByPartition) -> DataFrame:
        batch_keys = [
            f"{partition}/{batch}"
            for partition, batches in batches_by_partition.items()
            for batch in batches
        ]
        df = self._folder.spark.read.schema(
            StructType.fromJson(self._manifest["schema"])
        ).parquet(self._folder.path)
        return df.where(
            concat_ws("/", self._manifest["column"], "batch").isin(batch_keys)
        ).drop("batch")

    def _highest_with(self, paths: Sequence[str], schema: StructType) -> dict[str, int]:
        """Return the high-water marks, updated with the maximum of each `schema` column in the new files."""
        if not paths or not schema.names:
            return self.highest
        max_row = (
            self._folder.spark.read.schema(schema)
            .parquet(*paths)
            .agg(*map(F.max, schema.names))
            .first()
        )
        max_values = {
            name: value
            for name, value in zip(schema.names, max_row)
            if value is not None
        }
        return self.highest | {
            name: max(value, self.highest.get(name, value))
            for name, value in max_values.items()
        }


def _parse_partition_and_batch(path: str) -> tuple[int, int]:
    partition, batch = (
        int(segment.partition("=")[2]) for segment in path.split("/")[-2:]
    )
    return partition, batch
