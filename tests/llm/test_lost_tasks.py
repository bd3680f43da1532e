"""Tests that multi-stage operators return the same result when every task reading their input fails once."""

from random import Random

import pytest
from pyspark.sql.functions import col

from firnline.llm.katz import KatzModel
from firnline.llm.mixing import Mix
from firnline.llm.near_duplicates import group_near_duplicates
from firnline.llm.sharding import assign_shards
from tests.llm.texts import DOCUMENT_SCHEMA, replace_random_words, generate_text
from tests.support.compare import assert_tables_equal
from tests.support.tables import frame
from tests.test_lost_tasks import fail_first_task_attempt

OPERATORS = {
    "likelihood": lambda df: KatzModel.fit_and_score(df, col("doc_id") % 3 > 0)[1],
    "near_duplicates": group_near_duplicates,
    "mix": Mix([1, 2], 0.7).apply,
    "shards": lambda df: assign_shards(df, 5000),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    rng = Random(1)
    texts = [generate_text(rng, 100) for _ in range(30)]
    rows = list(
        enumerate(texts + [replace_random_words(rng, text, 1) for text in texts])
    )
    documents_df = frame(spark, DOCUMENT_SCHEMA, rows + rows[:1] * 20).withColumn(
        "source", col("doc_id") % 2
    )
    assert_tables_equal(
        OPERATORS[name](fail_first_task_attempt(documents_df)).toArrow(),
        OPERATORS[name](documents_df).toArrow(),
    )
