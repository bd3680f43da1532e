"""Detect hot keys and handle data skew so that a join never sends all rows of a hot key to a single task.

`row_key` lists the columns that uniquely identify a row, such as an id. Its hash is used for sampling and salting.
Unlike a random number, the hash is deterministic across task retries, and Spark can push it down below joins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from firnline.sources.folders import materialize

ROWS_PER_TASK_SETTING = "spark.firnline.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

# A key below the row limit is still hot if it exceeds both this fraction of all rows and the minimum split size.
_DOMINANT_SHARE = 0.2
# Minimum split size that justifies a separate task, as a fraction of the row limit.
_MIN_SPLIT_FRACTION = 0.05
# Target size of a task that sorts or groups many keys, as a multiple of the row limit.
_SPLITS_PER_TASK = 5
# Expected sample size for a key at the row limit; 400 rows give a standard error of 5 percent.
_SAMPLE_ROWS_AT_LIMIT = 400
_MAX_HOT_KEYS = 20_000
# Salts can hash to the same partition. Extra salts balance the load, at the cost of one replicated lookup row each.
_SALTS_PER_SPLIT = 4
# Approximate input bytes per core needed for a scan to use all cores.
_SCAN_BYTES_PER_CORE = 4 * 2**20


@dataclass(frozen=True)
class HotKeys:
    """A DataFrame's hot keys and their estimated sizes. Estimates affect the execution plan, never the result."""

    matches: Column
    largest_rows: int
    piece_rows: int


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of a single key that one task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def estimate_shuffle_partitions(spark: SparkSession, n_rows: float) -> int | None:
    """Return the shuffle partition count for `n_rows` rows, or None if one task per core is enough.

    Spark sizes shuffles by configuration and compressed bytes. Readings expand tenfold when sorted or grouped, so
    large shuffles are sized by row count instead, which keeps per-task memory constant as the data grows.
    """
    required = math.ceil(n_rows / (rows_per_task(spark) * _SPLITS_PER_TASK))
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        max(required, configured)
        if required > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def sort_balanced(df: DataFrame, *sort_cols: Column) -> DataFrame:
    """Sort a DataFrame globally using range partitions of bounded size."""
    n_tasks = estimate_shuffle_partitions(df.sparkSession, df.count())
    return (
        df.repartitionByRange(n_tasks, *sort_cols).sortWithinPartitions(*sort_cols)
        if n_tasks
        else df.orderBy(*sort_cols)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. Does not trigger a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores to parallelise expensive parsing. Large inputs are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if estimate_size_bytes(df) < n_cores * _SCAN_BYTES_PER_CORE
        else df
    )


def sample_deterministically(
    df: DataFrame, row_key: Sequence[str], fraction: float
) -> DataFrame:
    """Return a deterministic, hash-based sample of about `fraction` of the rows, for planning only."""
    if fraction >= 1:
        return df
    return df.where(xxhash64(*row_key) < int(fraction * 2**64) - 2**63)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_key: Sequence[str]
) -> HotKeys | None:
    """Return the hot keys to split, or None if there are none. If `keys` is empty, all rows form one group.

    At most two keys per shuffle partition are reported. Any other key is smaller than half an average partition, so
    splitting it would not help. The planned split size never exceeds `rows_per_task`, regardless of split count.
    """
    return estimate_key_stats(df, keys, row_key)[1]


def estimate_key_stats(
    df: DataFrame, keys: Sequence[str], row_key: Sequence[str]
) -> tuple[float, HotKeys | None]:
    """Estimate the row count and detect hot keys in a single query. See `find_hot_keys` for details."""
    spark = df.sparkSession
    row_limit = rows_per_task(spark)
    min_split_rows = math.ceil(row_limit * _MIN_SPLIT_FRACTION)
    max_keys = min(
        2 * int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_HOT_KEYS
    )

    def get_split_size(n_hot_rows: float) -> int:
        return min(row_limit, max(min_split_rows, math.ceil(n_hot_rows / max_keys)))

    if not keys:
        # Unlike sampling, a count does not read any Parquet columns.
        n_rows = df.count()
        return n_rows, (
            HotKeys(lit(True), n_rows, get_split_size(n_rows))
            if n_rows > min_split_rows
            else None
        )

    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / row_limit)
    key_hash = xxhash64(lit(0), *keys)
    leading_key = col(keys[0])
    key_counts = (
        sample_deterministically(df, row_key, fraction)
        .select(key_hash.alias("fingerprint"), leading_key.alias("leading_key"))
        .rollup("fingerprint")
        .agg(
            (count("*") / fraction).alias("n_rows"),
            first("leading_key").alias("leading_key"),
        )
        .orderBy(desc("n_rows"), "fingerprint")
        .take(max_keys + 1)
    )
    if not key_counts:
        return 0, None
    grand_total, *top_keys = key_counts
    threshold = min(
        row_limit, max(min_split_rows, grand_total.n_rows * _DOMINANT_SHARE)
    )
    hot_key_counts = [row for row in top_keys if row.n_rows > threshold]
    if not hot_key_counts:
        return grand_total.n_rows, None

    # The leading-key predicate is redundant with the hash check, but only it enables Parquet row group pruning.
    leading_values = list({row.leading_key for row in hot_key_counts} - {None})
    return grand_total.n_rows, HotKeys(
        matches=(leading_key.isin(leading_values) | leading_key.isNull())
        & key_hash.isin([row.fingerprint for row in hot_key_counts]),
        largest_rows=math.ceil(hot_key_counts[0].n_rows),
        piece_rows=get_split_size(sum(row.n_rows for row in hot_key_counts)),
    )


def aggregate_balanced(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column, row_key: Sequence[str]
) -> DataFrame:
    """Aggregate by mostly unique keys, using partitions of bounded size.

    Map-side aggregation does not reduce such data and holds a whole input split in memory, so large inputs are
    repartitioned first. Only hot keys are aggregated map-side, which avoids shuffling all their rows to one task.
    """
    n_rows, hot_keys = estimate_key_stats(df, keys, row_key)
    n_tasks = estimate_shuffle_partitions(df.sparkSession, n_rows)
    if not n_tasks:
        return df.groupBy(*keys).agg(*agg_exprs)
    non_skewed_df = df.where(~hot_keys.matches) if hot_keys else df
    agg_df = non_skewed_df.repartition(n_tasks, *keys).groupBy(*keys).agg(*agg_exprs)
    return (
        agg_df.union(df.where(hot_keys.matches).groupBy(*keys).agg(*agg_exprs))
        if hot_keys
        else agg_df
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    row_key: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Join a fact table to a lookup table with few rows per key, handling any input size and fact-side skew.

    A lookup within the broadcast threshold is broadcast. The optimizer overestimates joins and aggregations, so a
    derived lookup that appears too large is materialized and checked again. If it is still too large, both sides are
    shuffled into partitions of bounded size, hot keys are salted, and only their lookup rows are replicated.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join cannot be of type {how!r}.")
    join_fn = join_null_safe if nulls_match else _join_by_name
    if not fits_broadcast(lookup_df) and not _is_plain_scan(lookup_df):
        lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return join_fn(fact_df, broadcast(lookup_df), on, how)
    # Hot keys are identified by a type-dependent hash, so cast the join keys on both sides to their common type.
    cast_keys = _cast_join_keys(fact_df, lookup_df, on)
    n_rows, hot_keys = estimate_key_stats(
        fact_df.withColumns(cast_keys), list(cast_keys), row_key
    )
    n_tasks = estimate_shuffle_partitions(fact_df.sparkSession, n_rows)
    if n_tasks and (hot_keys or not _is_partitioned_by(fact_df, on)):
        join_fn = partial(
            _repartition_and_join, n_tasks=n_tasks, nulls_match=nulls_match
        )
    if hot_keys is None:
        return join_fn(fact_df, lookup_df, on, how)

    n_salts = when(
        hot_keys.matches,
        math.ceil(hot_keys.largest_rows / hot_keys.piece_rows * _SALTS_PER_SPLIT),
    ).otherwise(1)
    salted_df = fact_df.withColumns(cast_keys).withColumn(
        "_salt", pmod(F.hash(*row_key), n_salts)
    )
    replicated_df = lookup_df.withColumns(cast_keys).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return join_fn(
        salted_df.drop(*cast_keys), replicated_df.drop(*cast_keys), [*on, "_salt"], how
    ).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the named columns using null-safe equality, keeping the join keys from the left side."""
    key_aliases = {key: f"_right_{key}" for key in on}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _cast_join_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> dict[str, Column]:
    key_schema = left.select(*on).union(right.select(*on)).schema
    return {
        f"_compared_{field.name}": col(field.name).cast(field.dataType)
        for field in key_schema
    }


def _repartition_and_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    n_tasks: int,
    nulls_match: bool,
) -> DataFrame:
    """Co-partition both sides on the cast join keys, then join them without an additional shuffle."""
    cast_keys = _cast_join_keys(left, right, on)
    if not nulls_match:
        return _join_by_name(
            *(df.repartition(n_tasks, *cast_keys.values()) for df in (left, right)),
            on,
            how,
        )
    # Null struct fields compare as equal, which makes the join null-safe.
    join_key = struct(*(column.alias(name) for name, column in cast_keys.items()))
    keyed_dfs = left.withColumn("_key", join_key), right.withColumn(
        "_key", join_key
    ).drop(*on)
    return _join_by_name(
        *(df.repartition(n_tasks, "_key") for df in keyed_dfs), ["_key"], how
    ).drop("_key")


def _is_partitioned_by(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether `df` is already partitioned by `keys`, e.g. through bucketing. Does not trigger a Spark job."""
    return (
        "Exchange"
        not in df.groupBy(*keys).count()._jdf.queryExecution().executedPlan().toString()
    )


def _is_plain_scan(df: DataFrame) -> bool:
    return df._jdf.queryExecution().optimizedPlan().children().isEmpty()


def _join_by_name(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    return left.join(right, list(on), how)
