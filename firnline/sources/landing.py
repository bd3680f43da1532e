"""Read raw files from a landing folder into DataFrames with the same schemas as the landing tables.

Files are not splittable, so scan parallelism is limited by the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    substring_index,
    xxhash64,
)

from firnline.operators.ordering import number_rows
from firnline.sources.folders import Folder, materialize

HTTP_OK = 200
MANIFEST = "manifest.jsonl"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_landed_reports(spark: SparkSession, folder: str) -> DataFrame:
    return _to_download_rows(_read_files_with_ids(spark, folder, "*.txt"), "report_id")


def read_landed_exports(spark: SparkSession, folder: str) -> DataFrame:
    return _to_download_rows(_read_files_with_ids(spark, folder, "*.csv"), "export_id")


def read_landed_workbooks(
    spark: SparkSession,
    folder: str,
    country: str | None = None,
    alpha_3: str | None = None,
    marker: str | None = None,
) -> DataFrame:
    """Read a folder's workbooks and add their country and header marker, which the files do not specify.

    These come from the folder's `manifest.jsonl`, with one object per workbook: `file` (its relative path), `country`,
    `alpha_3` and `marker`. The arguments provide defaults for values missing from the manifest.
    """
    defaults = {"country": country, "alpha_3": alpha_3, "marker": marker}
    workbooks_df = _read_files_with_ids(
        spark, folder, "*.xlsx", _read_manifest(Folder(spark, folder), list(defaults))
    )
    return workbooks_df.select(
        *_file_columns("workbook_id"),
        *(coalesce(name, lit(value)).alias(name) for name, value in defaults.items()),
        col("content").alias("body"),
    )


def stream_landed_reports(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream reports as they land. A stream cannot assign sequential ids, so `report_id` is a hash of the path."""
    files_df = stream_files(spark, folder, "*.txt", files_per_batch)
    return _to_download_rows(
        files_df.withColumn("source_id", xxhash64("path")), "report_id"
    )


def stream_files(
    spark: SparkSession, folder: str, pattern: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the files that land under a folder, oldest first. File contents are read only if `content` is used."""
    options = {
        "pathGlobFilter": pattern,
        "recursiveFileLookup": True,
        **batch_limit_options(files_per_batch),
    }
    return spark.readStream.load(folder, "binaryFile", _BINARY_FILE_SCHEMA, **options)


def batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    """Return the reader option that limits files per micro-batch, or an empty dict if no limit is set."""
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}


def download_failed() -> Column:
    return ~col("status_code").eqNullSafe(HTTP_OK) | isnull("body")


def select_rejected_sources(
    files_df: DataFrame,
    feed: str,
    id_column: str,
    reason: Column,
    sheet_column: str | None = None,
) -> DataFrame:
    """Return the rows with a non-null rejection `reason`, in the reject schema shared by all feeds."""
    return files_df.select(
        lit(feed).alias("feed"),
        col(id_column).alias("source_id"),
        (col(sheet_column) if sheet_column else lit(None))
        .cast("string")
        .alias("sheet"),
        "file_name",
        reason.alias("reason"),
    ).where(isnotnull("reason"))


def file_count_aggregates(id_column: str) -> list[Column]:
    """Return aggregate expressions for a group's distinct file count and lowest source id."""
    return [
        count_distinct(id_column).alias("n_files"),
        F.min(id_column).alias("first_source_id"),
    ]


def _read_files_with_ids(
    spark: SparkSession, folder: str, pattern: str, tags_df: DataFrame | None = None
) -> DataFrame:
    """Read a folder's files, assign ids in landing order and join `tags_df` on path. Assigning ids reads no content."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    paths_df = files_df.select("path", "modificationTime")
    ids_df = number_rows(
        paths_df, "source_id", ["modificationTime", "path"], row_key=["path"]
    ).drop("modificationTime")
    return files_df.join(
        materialize(
            ids_df if tags_df is None else ids_df.join(tags_df, "path", "left")
        ),
        "path",
    )


def _read_manifest(folder: Folder, tag_columns: list[str]) -> DataFrame:
    """Read the tags of each listed `path`. Fails on malformed lines; among duplicates, keeps the first by sort order."""
    schema = ", ".join(f"{name} string" for name in ["file", *tag_columns])
    paths = [folder.child(MANIFEST).path] if folder.has(MANIFEST) else []
    manifest_df = folder.spark.read.json(paths, schema, mode="FAILFAST")
    by_path = manifest_df.groupBy(concat(lit(f"{folder.uri}/"), "file").alias("path"))
    return by_path.agg(F.min(struct(*tag_columns)).alias("tags")).select(
        "path", "tags.*"
    )


def _file_columns(id_column: str) -> list[Column]:
    return [
        col("source_id").alias(id_column),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
    ]


def _to_download_rows(df: DataFrame, id_column: str) -> DataFrame:
    return df.select(
        *_file_columns(id_column),
        lit(HTTP_OK).alias("status_code"),
        col("content").alias("body"),
    )
