"""Sources, result tables and the run loop shared by all streaming jobs.

No job uses a watermark, because climate files can arrive years late and must still be processed. Progress is
checkpointed next to the job's output, so rerunning a job with the same folder resumes it.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from firnline.schemas import TABLE_SCHEMAS
from firnline.session import session_settings
from firnline.sources.folders import Folder, releasing_scratch
from firnline.sources.landing import batch_limit_options
from firnline.sources.tables import PartitionedTable, Partitioning, resolve_table_path

BUCKETS_SETTING = "spark.firnline.streamBuckets"
DEFAULT_BUCKETS = 16

_COMPACT_AFTER_BATCHES = 20


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files, oldest first, using its declared schema."""
    parent, _, basename = resolve_table_path(spark, data_dir, name).rpartition("/")
    # The streaming file source rejects a path to a single file but accepts a glob, which matches a file or a folder.
    glob_pattern = f"{parent}/{{{basename}}}"
    return spark.readStream.load(
        glob_pattern,
        "parquet",
        TABLE_SCHEMAS[name],
        **batch_limit_options(files_per_batch),
    )


class KeyedTable:
    """A merge-on-read table with one current row per key: the row that ranks highest by `precedence`.

    An upsert appends only the changed rows, so its cost is independent of table size and replays are idempotent.
    Superseded rows are filtered out on read. Rows are hash-bucketed by the first key column, and compaction
    rewrites only the buckets that changed. `spark.firnline.streamBuckets` sets the bucket count when a table is
    created; changing the setting later does not affect existing tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        precedence: Sequence[str],
    ) -> None:
        self._bucket = pmod(
            F.hash(keys[0]), lit(_resolve_bucket_count(Folder(spark, path)))
        )
        self._table = PartitionedTable(
            spark, path, schema, Partitioning("bucket", self._bucket, keys)
        )
        self._table.create()
        self._keys = keys
        self._precedence = precedence

    def read(self) -> DataFrame:
        return self._read_buckets(self._table.appends_per_partition())

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the current rows in the buckets `df` hashes to, a superset of those matching on the first key column."""
        if not self._table.appends_per_partition():
            return self._table.empty()
        return self._read_buckets(df.agg(collect_set(self._bucket)).first()[0])

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df` by key, keeping the highest-precedence row, and select the table's columns."""
        columns = self._table.schema.names
        value_cols = [
            name for name in columns if name not in (*self._keys, *self._precedence)
        ]
        deduplicated = df.groupBy(*self._keys).agg(
            F.max(struct(*self._precedence, *value_cols)).alias("best")
        )
        return deduplicated.select(*self._keys, "best.*").select(*columns)

    def upsert(self, changes: DataFrame) -> None:
        """Upsert `changes`, which must be unique by key. Existing rows with higher precedence remain current."""
        self._table.append(changes)
        self.fold(_COMPACT_AFTER_BATCHES)

    def fold(self, min_appends: int = 2) -> None:
        """Compact the buckets with at least `min_appends` appends, removing superseded rows."""
        to_compact = [
            bucket
            for bucket, n in self._table.appends_per_partition().items()
            if n >= min_appends
        ]
        if to_compact:
            self._table.append(self._read_buckets(to_compact), superseding=to_compact)

    def _read_buckets(self, buckets: Collection[int]) -> DataFrame:
        append_counts = {
            bucket: n
            for bucket, n in self._table.appends_per_partition().items()
            if bucket in buckets
        }
        if not append_counts:
            return self._table.empty()
        df = (
            self._table.read_with_partition()
            .where(col("bucket").isin(list(append_counts)))
            .drop("bucket")
        )
        return self.winners(df) if max(append_counts.values()) > 1 else df


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch writer and result reader.

    `write_batch` must be idempotent, because an interrupted batch is replayed on restart.
    """

    stream: DataFrame
    folder: str
    write_batch: Callable[[DataFrame, int], None]
    read_result: Callable[[], DataFrame]
    keyed_tables: Sequence[KeyedTable] = ()
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with the given trigger, such as `processingTime="10 minutes"`, and leave it running."""
        write_batch = releasing_scratch()(self.write_batch)
        writer = (
            self.stream.writeStream.foreachBatch(write_batch)
            .outputMode("update")
            .trigger(**trigger)
        )
        # A streaming query copies the session configuration when it starts.
        with session_settings(self.stream.sparkSession, self.settings):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the current result."""
        self.start(availableNow=True).awaitTermination()
        for table in self.keyed_tables:
            table.fold()
        return self.read_result()


def build_upsert_job(
    aggregated: DataFrame,
    output_dir: str,
    name: str,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> StreamJob:
    """Build a job that writes a streaming aggregation to the table `name`, upserting each batch's changed groups."""
    table = KeyedTable(
        aggregated.sparkSession,
        f"{output_dir}/{name}",
        aggregated.schema,
        keys,
        precedence,
    )
    return StreamJob(
        aggregated,
        output_dir,
        lambda changes, _: table.upsert(changes),
        table.read,
        [table],
    )


def _resolve_bucket_count(table_folder: Folder) -> int:
    """Return the bucket count, persisted since lookups depend on it. Existing tables without one use the default."""

    def build_layout() -> dict[str, int]:
        configured_buckets = int(
            table_folder.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        if configured_buckets < 1:
            raise ValueError(f"{BUCKETS_SETTING} must be at least 1.")
        return {
            "n_buckets": (
                DEFAULT_BUCKETS
                if table_folder.current_version()
                else configured_buckets
            )
        }

    return table_folder.child("_layout").lasting_note(build_layout)["n_buckets"]
