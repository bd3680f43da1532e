"""Test that hot keys are detected and split across partitions without changing results."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lag, lit, spark_partition_id

from firnline.operators.ordering import (
    OrderedSeries,
    number_rows_unordered,
    number_rows,
)
from firnline.operators.sequences import first_readings
from firnline.operators.skew import (
    ROWS_PER_TASK_SETTING,
    find_hot_keys,
    join_null_safe,
    lookup_join,
)
from firnline.session import session_settings
from tests.support.compare import assert_rows_equal, assert_tables_equal
from tests.support.tables import CLUSTER_LIKE_CONF, frame

N_ROWS = 60_000
HIGH_PARALLELISM_CONF = {
    **CLUSTER_LIKE_CONF,
    ROWS_PER_TASK_SETTING: "2000",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows share one key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 997 END AS key"
    with session_settings(spark, HIGH_PARALLELISM_CONF):
        yield spark.range(N_ROWS).selectExpr("id", key_expr)


def get_max_partition_fraction(df):
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / N_ROWS


def test_detects_only_hot_keys(skewed):
    hot_keys = find_hot_keys(skewed, ["key"], ["id"])
    assert_rows_equal(
        skewed.where(hot_keys.matches).select("key").distinct(), [(7,), (None,)]
    )
    assert hot_keys.largest_rows == pytest.approx(N_ROWS / 3, rel=0.1)
    assert find_hot_keys(skewed, ["id"], ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join_and_balances_partitions(
    spark, skewed, how, nulls_match
):
    lookup_df = frame(
        spark,
        "key bigint, label string",
        [(7, "again"), (None, "none"), *((n, "x") for n in range(500))],
    )
    salted_df = lookup_join(
        skewed, lookup_df, ["key"], how, row_key=["id"], nulls_match=nulls_match
    )
    expected_df = (
        join_null_safe(skewed, lookup_df, ["key"], how)
        if nulls_match
        else skewed.join(lookup_df, "key", how)
    )
    assert_tables_equal(salted_df.toArrow(), expected_df.toArrow())
    assert get_max_partition_fraction(salted_df) < 0.12


@pytest.mark.parametrize("key_type", ["int", "double", "string"])
def test_salting_is_consistent_across_join_key_types(spark, skewed, key_type):
    lookup_df = spark.range(997).select(col("id").cast(key_type).alias("key"))
    assert (
        lookup_join(skewed, lookup_df, ["key"], row_key=["id"]).count()
        == N_ROWS * 5 // 6
    )


def test_chunk_size_respects_rows_per_task_with_few_shuffle_partitions(spark, skewed):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert find_hot_keys(skewed, ["key"], ["id"]).piece_rows == 2000


def test_hot_series_is_split_across_partitions(skewed):
    ordered_series = OrderedSeries.of(skewed, ["key"], ["id"], row_key=["id"], reach=1)
    assert (
        get_max_partition_fraction(
            ordered_series.look_back(
                lambda window: {"previous": lag("id").over(window)}
            ).rows
        )
        < 0.12
    )
    assert (
        get_max_partition_fraction(ordered_series.running_totals({"place": lit(1)}))
        < 0.12
    )


def test_large_preview_of_hot_series_is_split_across_partitions(skewed):
    series_df = skewed.selectExpr(
        "key",
        "id AS sensor_reading_id",
        "DATE '2000-01-01' AS reading_date",
        "1D AS value",
    )
    preview_df = first_readings(series_df, ["key"], n_rows=N_ROWS, skip=1)
    hot_ids = sorted(skewed.where("key = 7").select("id").collect())
    assert_rows_equal(
        preview_df.where("row_no = 15000").select("sensor_reading_id"),
        [hot_ids[14_999]],
    )
    assert get_max_partition_fraction(preview_df) < 0.12


def test_number_rows_sorts_globally_with_balanced_partitions(skewed):
    numbered_df = number_rows(skewed, "place", ["key", "id"], row_key=["id"], after=10)
    rows = numbered_df.toArrow().to_pylist()
    assert [row["place"] for row in rows] == list(range(11, N_ROWS + 11))
    assert rows == sorted(
        rows, key=lambda row: (-1 if row["key"] is None else row["key"], row["id"])
    )
    assert get_max_partition_fraction(numbered_df) < 0.06


def test_unordered_row_numbers_are_contiguous_and_stable(spark):
    unbalanced_df = spark.range(0, 1000, numPartitions=9).where("id < 50 OR id > 700")
    numbered_df = number_rows_unordered(unbalanced_df, "place", after=2**40)
    first_read = sorted(numbered_df.collect())
    assert sorted(row.place - 2**40 for row in first_read) == list(range(1, 350))
    assert sorted(numbered_df.repartition(3).collect()) == first_read


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    lengths=st.lists(st.integers(1, 400), min_size=1, max_size=4),
    reach=st.integers(1, 80),
    random=st.randoms(use_true_random=True),
)
def test_chunked_series_match_unchunked_results(spark, lengths, reach, random):
    keys = [
        key
        for key, length in zip([None, "", "é", "😀"], lengths)
        for _ in range(length)
    ]
    rows = [
        (key, random.randint(0, 5), row_id, random.randint(-3, 9))
        for row_id, key in enumerate(keys)
    ]
    random.shuffle(rows)
    series_by_key = defaultdict(list)
    for key, _, row_id, amount in sorted(rows, key=lambda row: row[1:]):
        series_by_key[key].append((row_id, amount))
    expected = []
    for series in series_by_key.values():
        ids, amounts = zip(*series)
        expected += zip(
            ids,
            [None] * reach + list(ids),
            accumulate(amounts),
            [sum(amounts)] * len(ids),
        )

    with session_settings(spark, CLUSTER_LIKE_CONF):
        df = frame(spark, "key string, day int, id bigint, amount int", rows)
        ordered_series = OrderedSeries.of(
            df, ["key"], ["day", "id"], row_key=["id"], reach=reach
        )
        lagged_series = ordered_series.look_back(
            lambda window: {"earlier": lag("id", reach).over(window)}
        )
        totals_df = lagged_series.running_totals(
            {"so_far": col("amount")}, series_totals=True
        )
        assert_rows_equal(
            totals_df.select("id", "earlier", "so_far", "so_far_total"), expected
        )


def test_skipped_rows_leave_no_gaps_in_row_numbers(spark):
    predicate = (col("id") % 3 == 1) & col("id").between(100, 299)
    rows = number_rows_unordered(
        spark.range(400, numPartitions=4), "place", after=10, only=predicate
    ).collect()
    row_numbers = {row.id: row.place for row in rows if row.place is not None}
    assert len(rows) == 400 and sorted(row_numbers) == list(range(100, 300, 3))
    assert sorted(row_numbers.values()) == list(range(11, 11 + len(row_numbers)))
