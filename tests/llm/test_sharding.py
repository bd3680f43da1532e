"""Tests that sharding splits oversized buckets one hash bit at a time and preserves every row."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from firnline.llm.sharding import assign_shards, write_shards
from tests.llm.texts import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, get_executed_plan
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame


def split_recursively(rows, max_bytes, prefix=""):
    if sum(row.n_bytes for row in rows) <= max_bytes:
        return {row.doc_id: f"s{prefix}" for row in rows}
    shards = {}
    for bit in "01":
        bucket_rows = [
            row for row in rows if f"{row.key_hash:062b}"[len(prefix)] == bit
        ]
        shards |= split_recursively(bucket_rows, max_bytes, prefix + bit)
    return shards


def test_splits_only_oversized_buckets_as_rows_are_added(spark, as_on_a_cluster):
    rng = Random(1)
    documents_df = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(n, "é" * rng.choice([1, 5, 20, 140])) for n in range(1200)],
    )
    assigned_df = assign_shards(documents_df, 400)
    rows = assigned_df.collect()
    shards = {row.doc_id: row.shard for row in rows}
    assert len(rows) == 1200 and shards == split_recursively(rows, 400)
    assert (
        max(row.local_depth for row in rows) > 8 > min(row.local_depth for row in rows)
    )
    assert "Python" not in get_executed_plan(assigned_df)

    subset_rows = assign_shards(documents_df.where("doc_id < 1150"), 400).collect()
    assert all(shards[row.doc_id].startswith(row.shard) for row in subset_rows)
    assert sum(shards[row.doc_id] == row.shard for row in subset_rows) > 1000


def test_write_preserves_duplicate_edge_case_and_oversized_rows(
    spark, as_on_a_cluster, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "copy")] * 300,
        *[(None, "none")] * 30,
        *[(60, "x" * 100_000)] * 2,
    ]
    documents_df = frame(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {"shard": lit(1), "depth": lit("mine")}
    )
    written_df = write_shards(assign_shards(documents_df, 100), str(tmp_path))
    assert_rows_equal(
        written_df.select("doc_id", "text", "depth"), [(*row, "mine") for row in rows]
    )

    shard_sizes = Counter()
    for row in written_df.collect():
        shard_sizes[row.shard] += len((row.text or "").encode())
    assert sorted(size for size in shard_sizes.values() if size > 100) == [
        100_000,
        100_000,
    ]
    manifest = pq.read_table(tmp_path / "v000001/manifest").to_pylist()
    assert {shard["shard"]: shard["n_bytes"] for shard in manifest} == shard_sizes
    assert len(list(tmp_path.glob("v000001/data/*/*.parquet"))) == len(shard_sizes)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(
        assign_shards(frame(spark, DOCUMENT_SCHEMA, [])), str(tmp_path)
    ).isEmpty()
