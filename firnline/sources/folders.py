"""Folder utilities for any Hadoop file system: shared scratch space and versioned outputs."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from itertools import takewhile
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from firnline.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_VERSION_PATTERN = re.compile(r"v[0-9]{6,}")
_COMPLETE_MARKER = "_COMPLETE"
_METADATA_FILE = "note.json"

_scratch_to_release: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_to_release", default=None
)
_materialized: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


class Folder:
    """A folder on a Hadoop file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def make(self) -> None:
        self._files.mkdirs(self._location)

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def has(self, name: str) -> bool:
        return self._files.exists(self._location.suffix(f"/{name}"))

    def find(self, pattern: str) -> list[str]:
        """Return the paths in the folder that match a glob pattern."""
        matches = self._files.globStatus(self._location.suffix(f"/{pattern}"))
        return [status.getPath().toString() for status in matches or []]

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._location.suffix(f"/{name}"), False).close()

    def current_version(self) -> Folder | None:
        """Return the latest committed version, or None if there is none."""
        versions = (
            self._version(number)
            for number in sorted(self._version_numbers(), reverse=True)
        )
        return next(
            (version for version in versions if version.has(_COMPLETE_MARKER)), None
        )

    def earlier_versions(self) -> list[Folder]:
        """Return the versions older than the current one, committed or not. None can become current again."""
        current = self.current_version()
        versions = map(self._version, sorted(self._version_numbers()))
        return (
            list(takewhile(lambda version: version.path != current.path, versions))
            if current
            else []
        )

    @contextmanager
    def new_version(self) -> Iterator[Folder]:
        """Yield an empty subfolder and commit it as the current version if the block succeeds.

        The commit is atomic: readers see either the old or the new version, and an interrupted write loses no data.
        Superseded versions are left to the folder's retention policy. Assumes a single writer at a time.
        """
        version = self._version(max(self._version_numbers(), default=0) + 1)
        yield version
        version.mark(_COMPLETE_MARKER)

    def current_note(self) -> dict | None:
        """Return the metadata last committed by `new_note`, or None if there is none."""
        version = self.current_version()
        if version is None:
            return None
        with closing(
            self._files.open(version._location.suffix(f"/{_METADATA_FILE}"))
        ) as stream:
            return json.loads(stream.readAllBytes())

    @contextmanager
    def new_note(self) -> Iterator[tuple[int, dict]]:
        """Yield a version number (never reused) and a metadata dict to fill, then commit it as the new version."""
        metadata: dict = {}
        with self.new_version() as version:
            version.make()
            yield int(version._location.getName()[1:]), metadata
            with closing(
                self._files.create(
                    version._location.suffix(f"/{_METADATA_FILE}"), False
                )
            ) as stream:
                stream.write(json.dumps(metadata).encode())

    def lasting_note(self, metadata_factory: Callable[[], dict]) -> dict:
        """Return the metadata persisted by an earlier run, or create and persist it if there is none."""
        metadata = self.current_note()
        if metadata is None:
            with self.new_note() as (_, metadata):
                metadata.update(metadata_factory())
        return metadata

    @classmethod
    def scratch(cls, spark: SparkSession) -> Folder:
        """Create a scratch folder accessible to all executors. It is deleted on application exit at the latest."""
        folder = cls(
            spark, f"{_get_checkpoint_root(spark)}/firnline-{uuid.uuid4().hex}"
        )
        folder.make()
        folder._files.deleteOnExit(folder._location)
        if (scratch_folders := _scratch_to_release.get()) is not None:
            scratch_folders.append(folder)
        return folder

    def _version(self, number: int) -> Folder:
        return self.child(f"v{number:06d}")

    def _version_numbers(self) -> list[int]:
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return [int(name[1:]) for name in names if _VERSION_PATTERN.fullmatch(name)]


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the path of the current version, or `path` itself if it has no committed version."""
    folder = Folder(spark, path)
    return (folder.current_version() or folder).path


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return the `output` path, or a new scratch path for a trial run if it is None."""
    return Folder.scratch(spark).path if output is None else str(output).rstrip("/")


def materialize(
    frame: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Compute a DataFrame once by writing it to shared scratch space as Parquet and reading it back.

    The result survives executor loss, supports column pruning, and gives the planner accurate size statistics
    for choosing broadcast joins.
    """
    spark = frame.sparkSession
    folder = Folder.scratch(spark)
    frame.write.parquet(
        folder.path,
        mode="append",
        partitionBy=list(partition_by),
        compression=compression,
    )
    materialized_df = spark.read.schema(frame.schema).parquet(folder.path)
    _materialized[materialized_df] = folder
    return materialized_df


def materialize_in_buckets(
    frame: DataFrame, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Like `materialize`, but bucketed so that windows, aggregations and joins on `keys` need no shuffle.

    Each bucket is read by one task. Spark only reads bucketing metadata from its catalog, so the files are
    registered as an external table until the DataFrame has been resolved.
    """
    spark = frame.sparkSession
    folder = Folder.scratch(spark)
    table = f"firnline_{uuid.uuid4().hex}"
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    frame.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys).saveAsTable(
        table, "parquet", path=folder.uri
    )
    try:
        materialized_df = spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")
    _materialized[materialized_df] = folder
    return materialized_df


def release_materialized(*frames: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by `materialize`. They cannot be read afterwards."""
    for frame in frames:
        _remove_scratch(_materialized.pop(frame))


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete the scratch folders created in a block or function when it exits. Results must not depend on them."""
    scratch_folders: list[Folder] = []
    token = _scratch_to_release.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_to_release.reset(token)
        for folder in scratch_folders:
            _remove_scratch(folder)


def _remove_scratch(folder: Folder) -> None:
    folder._files.delete(folder._location, True)
    folder._files.cancelDeleteOnExit(folder._location)


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="firnline-"))
    return spark.sparkContext.getCheckpointDir()
