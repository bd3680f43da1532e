"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    xxhash64,
)

from firnline.session import session_settings

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value strictly between 0 and 1 that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stash_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add `columns` and give the existing columns placeholder names to avoid collisions with intermediate columns."""
    placeholder_names = (f"carried_{index}" for index in range(len(df.columns)))
    return df.select("*", *columns.values()).toDF(*placeholder_names, *columns)


def restore_columns(
    stashed_df: DataFrame, original_df: DataFrame, *added_columns: str
) -> DataFrame:
    """Undo `stash_columns` and keep `added_columns`, which replace original columns of the same name."""
    original_columns = (
        col(f"carried_{index}").alias(name)
        for index, name in enumerate(original_df.columns)
        if name.lower() not in added_columns
    )
    return stashed_df.select(*original_columns, *added_columns)


def shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Configure Spark to delete each job's shuffle files when it ends instead of waiting for garbage collection.

    Intended for chains of jobs that each write a table, where later jobs never need earlier shuffle output.
    """
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
