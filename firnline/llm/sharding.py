"""Split a corpus into size-bounded shards by extendible hashing, using only DataFrame operations.

Based on Fagin et al., "Extendible hashing" (1979). A bucket holds the rows that share a `depth`-bit hash prefix, and
is split on the next bit only if it exceeds the byte limit. When rows are added, a shard therefore either keeps its
name and existing rows or is replaced by its child shards; other shards are unaffected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftrightunsigned,
    split_part,
    xxhash64,
)

from firnline.llm.frames import stash_columns, restore_columns
from firnline.operators.ordering import number_rows
from firnline.operators.skew import lookup_join
from firnline.sources.folders import Folder, materialize

DEFAULT_SHARD_BYTES = 64 * 2**20

_HASH_BITS = 62
# Number of split levels resolved per pass over the rows of oversized buckets.
_LEVELS_PER_PASS = 8
_BUCKET_KEYS = ["depth", "prefix"]


def assign_shards(
    df: DataFrame,
    limit_bytes: int = DEFAULT_SHARD_BYTES,
    key: Sequence[str] = ("doc_id",),
    n_bytes: Column | None = None,
) -> DataFrame:
    """Assign each row to a shard of at most `limit_bytes`. Row size defaults to the UTF-8 byte length of `text`.

    Adds or replaces `n_bytes`, `key_hash` (a hash of the key and size), `local_depth` and `shard`, which is `s`
    followed by the first `local_depth` of the hash's 62 bits. Rows with the same key and size have the same hash; if
    they exceed the limit, they are distributed across overflow shards `s<bits>-0`, `s<bits>-1` and so on. A single row
    over the limit is kept whole in its own shard. Null keys are valid, null or negative sizes count as 0, and empty
    input returns an empty result.
    """
    if limit_bytes < 1:
        raise ValueError("The byte limit must be positive.")
    row_bytes = greatest(
        (octet_length("text") if n_bytes is None else n_bytes).cast("long"), lit(0)
    )
    hashed_df = stash_columns(
        df,
        n_bytes=row_bytes,
        key_hash=shiftrightunsigned(xxhash64(*key, row_bytes), 64 - _HASH_BITS),
    )
    buckets_df = _split_buckets(
        materialize(hashed_df.select("key_hash", "n_bytes")), limit_bytes
    )

    prefix_bits = lpad(F.bin("prefix"), col("depth"), "0")
    sharded_df = _assign_buckets(hashed_df, buckets_df).withColumns(
        {"shard": concat(lit("s"), prefix_bits), "local_depth": col("depth")}
    )
    is_oversized = col("bucket_bytes") > limit_bytes
    if not buckets_df.where(is_oversized).isEmpty():
        sharded_df = sharded_df.where(~is_oversized).unionByName(
            _split_oversized_buckets(sharded_df.where(is_oversized), limit_bytes)
        )
    return restore_columns(
        sharded_df, df, "n_bytes", "key_hash", "local_depth", "shard"
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write one Parquet file per shard and a manifest as a new version of `path`, and return the written rows.

    The version contains `data/shard=<name>/` and `manifest/` (`shard`, `local_depth`, `n_rows`, `n_bytes`).
    """
    spark = sharded_df.sparkSession
    with Folder(spark, path).new_version() as version:
        data_path = version.child("data").path
        manifest_path = version.child("manifest").path
        agg_exprs = count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
        sharded_df.groupBy("shard", "local_depth").agg(*agg_exprs).write.parquet(
            manifest_path
        )
        partitioned_df = _repartition_by_shard(
            sharded_df, spark.read.parquet(manifest_path).count()
        )
        partitioned_df.sortWithinPartitions("shard", "key_hash").write.parquet(
            data_path, partitionBy="shard", compression="zstd"
        )
    return spark.read.schema(sharded_df.schema).parquet(data_path)


def _repartition_by_shard(sharded_df: DataFrame, n_shards: int) -> DataFrame:
    """Repartition by each shard's first directory slot. Hash partitioning on the shard name would cause skew."""
    slot_bits = n_shards.bit_length()
    free_bits = greatest(slot_bits - col("local_depth"), lit(0))
    first_slot = call_function(
        "shiftleft", _leading_bits("key_hash", slot_bits - free_bits), free_bits
    )
    overflow_index = coalesce(
        split_part("shard", lit("-"), lit(2)).try_cast("int"), lit(0)
    )
    return sharded_df.repartitionById(
        2**slot_bits, (first_slot + overflow_index).cast("int")
    )


def _split_buckets(df: DataFrame, limit_bytes: int) -> DataFrame:
    """Split buckets until they fit or hold one hash. Return non-empty leaves (`depth`, `prefix`, `bucket_bytes`)."""
    must_split = (col("bucket_bytes") > limit_bytes) & (col("lowest") != col("highest"))
    leaf_dfs, pending_df = [], df
    for min_depth in range(0, _HASH_BITS + 1, _LEVELS_PER_PASS):
        max_depth = min(min_depth + _LEVELS_PER_PASS - 1, _HASH_BITS)
        stats_df = materialize(
            _aggregate_prefix_stats(pending_df, min_depth, max_depth)
        )
        parents_df = stats_df.where(must_split).select(_BUCKET_KEYS)
        children_df = parents_df.selectExpr(
            "depth + 1 AS depth", "explode(array(2 * prefix, 2 * prefix + 1)) AS prefix"
        )
        reachable_df = stats_df.where(col("depth") == min_depth).unionByName(
            stats_df.join(children_df, _BUCKET_KEYS, "left_semi")
        )
        leaf_dfs.append(
            reachable_df.where(~must_split).select(*_BUCKET_KEYS, "bucket_bytes")
        )

        oversized_df = parents_df.where(col("depth") == max_depth).select("prefix")
        if oversized_df.isEmpty():
            break
        prefixed_df = df.withColumn("prefix", _leading_bits("key_hash", lit(max_depth)))
        pending_df = lookup_join(
            prefixed_df, oversized_df, ["prefix"], "left_semi", row_key=["key_hash"]
        ).drop("prefix")
    return materialize(reduce(DataFrame.unionByName, leaf_dfs))


def _aggregate_prefix_stats(df: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    """Compute the total bytes and the min and max hash for every prefix of `min_depth` to `max_depth` bits."""
    agg_funcs = {"bucket_bytes": F.sum, "lowest": F.min, "highest": F.max}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    row_stats_df = df.selectExpr(
        "n_bytes AS bucket_bytes", "key_hash AS lowest", "key_hash AS highest"
    )
    deepest_stats_df = row_stats_df.groupBy(
        _leading_bits("lowest", lit(max_depth))
    ).agg(*agg_exprs)
    ancestors_df = deepest_stats_df.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    return ancestors_df.groupBy(
        "depth", _leading_bits("lowest", col("depth")).alias("prefix")
    ).agg(*agg_exprs)


def _assign_buckets(df: DataFrame, buckets_df: DataFrame) -> DataFrame:
    """Join each row to its bucket through a directory indexed by the leading bits of the hash.

    A shallow bucket spans several slots. The directory has about as many slots as there are buckets, so one very deep
    split cannot inflate it; deeper buckets share a slot and are distinguished by their full prefix.
    """
    n_buckets, max_depth = buckets_df.agg(count("*"), F.max("depth")).first()
    global_depth = lit(min(max_depth or 0, n_buckets.bit_length()))
    range_size = call_function(
        "shiftleft", lit(1).cast("long"), _HASH_BITS - col("depth")
    )
    min_hash = col("prefix") * range_size
    max_hash = (col("prefix") + 1) * range_size - 1
    slots = sequence(
        _leading_bits(min_hash, global_depth), _leading_bits(max_hash, global_depth)
    )
    directory_df = buckets_df.withColumn("slot", explode(slots))
    with_slot_df = df.withColumn("slot", _leading_bits("key_hash", global_depth))
    return lookup_join(
        with_slot_df, directory_df, ["slot"], row_key=["key_hash"]
    ).where(col("key_hash").between(min_hash, max_hash))


def _split_oversized_buckets(df: DataFrame, limit_bytes: int) -> DataFrame:
    """Distribute the equal-sized rows of each single-hash bucket across as many overflow shards as needed."""
    with_id_df = materialize(df.withColumn("row", monotonically_increasing_id()))
    numbered_df = number_rows(
        with_id_df, "number", ["row"], row_key=["row"], keys=["key_hash"]
    )
    rows_per_shard = greatest(floor(limit_bytes / col("n_bytes")), lit(1))
    overflow_index = floor((col("number") - 1) / rows_per_shard)
    return numbered_df.withColumn(
        "shard", concat_ws("-", "shard", overflow_index)
    ).drop("row", "number")


def _leading_bits(key_hash: Column | str, depth: Column) -> Column:
    return call_function("shiftright", key_hash, _HASH_BITS - depth)
