"""Tests that mixing meets per-source targets with full epochs followed by a weighted sample in key order."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from firnline.llm.frames import uniform
from firnline.llm.mixing import Mix, letter_share
from tests.llm.texts import EDGE_CASE_TEXTS, get_executed_plan
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, size bigint, weight double"
TEXT_DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"


def test_plan_matches_sorting_each_source_by_sampling_key(spark, as_on_a_cluster):
    rng = Random(1)
    sizes = {"Z": [10] * 20, "a": [5, 15] * 300, "é": [2, 18] * 100, None: [10] * 180}
    rows = [
        (rng.getrandbits(40), source, size, rng.uniform(0.1, 5))
        for source in sizes
        for size in sizes[source]
    ]
    documents_df = frame(spark, SIZED_DOCUMENT_SCHEMA, rows)
    # Sources Z, é and null hit the epoch cap in turn, so source a gets the rest of the 15,000 budget.
    targets = {"Z": 400, "a": 7000, "é": 4000, None: 3600}

    draws = dict(documents_df.select("doc_id", uniform(lit(0), "doc_id")).collect())
    cumulative_sizes = Counter()
    expected = []
    for doc_id, source, size, _ in sorted(
        rows, key=lambda row: -math.log(draws[row[0]]) / row[3]
    ):
        epochs, remainder = divmod(targets[source], sum(sizes[source]))
        copies = epochs + (cumulative_sizes[source] + size / 2 < remainder)
        cumulative_sizes[source] += size
        expected.append(
            (doc_id, sum(sizes[source]), targets[source], copies, copies * size)
        )
    plan_df = Mix([3, 1, 2], 1.5, most_epochs=2).plan(
        documents_df.repartition(3), col("size"), col("weight")
    )
    assert_rows_equal(
        plan_df.select("doc_id", "source_size", "target", "copies", "taken"), expected
    )
    assert "Python" not in get_executed_plan(plan_df)


def test_samples_documents_by_weight_and_excludes_unlisted_sources(spark):
    weights = [4.0, 1.0] * 4000 + [None, 0.0, -1.0, math.nan]
    rows = [(n, "web", 1, weight) for n, weight in enumerate(weights)]
    rows += [(-1, "other", 1996, 1.0), (-2, "web", None, 1.0)]
    mixed_df = Mix({"web": 1}, 0.05).apply(
        frame(spark, SIZED_DOCUMENT_SCHEMA, rows), col("size"), col("weight")
    )
    counts_by_weight = Counter(
        row.weight for row in mixed_df.where("size > 0").collect()
    )
    assert counts_by_weight.total() == 500 and set(counts_by_weight) == {4.0, 1.0}
    assert counts_by_weight[4.0] == pytest.approx(395, abs=30)


def test_samples_edge_case_long_and_duplicate_rows_individually(spark, as_on_a_cluster):
    rows = [(None, "odd", text) for text in EDGE_CASE_TEXTS[:3]]
    rows += [(1, "long", "a " * 100_000), *[(2, "copies", "a b")] * 500]
    documents_df = frame(spark, TEXT_DOCUMENT_SCHEMA, rows).withColumns(
        {"key": lit("mine"), "copies": lit("mine")}
    )
    mixed_df = Mix({"copies": 700, "long": 100_300, "odd": 5}).apply(
        documents_df, quality=letter_share("text")
    )
    assert mixed_df.columns == documents_df.columns
    expected = [("copies", "mine", "mine", 350), ("long", "mine", "mine", 1)]
    assert_rows_equal(mixed_df.groupBy("source", "key", "copies").count(), expected)


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert Mix([1]).plan(frame(spark, TEXT_DOCUMENT_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError, match="weights"):
        Mix([1, -1])
