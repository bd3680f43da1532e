"""Tests that signatures match the published SuperMinHash algorithm and groups match an all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from firnline.llm.arrays import GOLDEN_GAMMA, mix64
from firnline.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from firnline.llm.superminhash import SimilarityConfig, signatures
from firnline.session import session_settings
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    tokenize_lowercase,
    generate_text,
)
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame


def compute_reference_signature(elements, n_slots):
    """Compute a SuperMinHash signature by evaluating every slot for every element, without early stopping."""
    signature = [2**64 - 1] * n_slots
    for seed in mix64(elements):
        slots = list(range(n_slots))
        for rank, draw in enumerate(
            mix64(
                seed + GOLDEN_GAMMA * np.arange(1, n_slots + 1, dtype=np.uint64)
            ).tolist()
        ):
            swap_index = rank + ((draw >> 32) * (n_slots - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 32 | draw % 2**32
            )
    return signature


def group_duplicates_brute_force(rows, shingle_size, threshold):
    tokenized = [tokenize_lowercase(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold * len(shingle_sets[i] | shingle_sets[j]):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        min_doc_id = min(
            (
                row[0]
                for row, row_label in zip(rows, labels)
                if row_label == label and row[0] is not None
            ),
            default=None,
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def test_early_stopping_does_not_change_signatures():
    rng = np.random.default_rng(1)
    sets = [
        rng.integers(2**64, size=size, dtype=np.uint64) for size in (0, 1, 2, 30, 400)
    ]
    assert signatures(sets, 24).tolist() == [
        compute_reference_signature(elements, 24) for elements in sets
    ]


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(2**64, size=(2000, 40), dtype=np.uint64)
    estimates = (
        signatures(list(unions[:, :30]), 64) == signatures(list(unions[:, 10:]), 64)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / 64


@pytest.mark.parametrize("slots_per_band", [1, 5])
def test_groups_match_brute_force(spark, as_on_a_cluster, slots_per_band):
    rng = Random(3)
    base_text = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    prefixed_texts = [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 40))}" for _ in range(60)
    ]
    variants = [
        replace_random_words(rng, base_text, rng.randint(1, 6)) for _ in range(60)
    ]
    # The last two texts share 17 of 20 shingles, which is exactly the Jaccard threshold.
    short_texts = [
        "a b",
        "A\tB",
        "b a",
        "É",
        "é",
        " ".join("abcdefghijklmnopqrstuv"),
        " ".join("abcdefghijklmnopqrs"),
    ]
    texts = [
        *edit_chain,
        *prefixed_texts,
        *variants,
        *(
            replace_random_words(rng, text, 1)
            for text in prefixed_texts[:15] + variants[:15]
        ),
    ]
    texts += [*short_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[variants[0]] * 100]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -3),
        (5, texts[8]),
        (None, edit_chain[0]),
        (None, "alone here"),
        (6, "same id but other text"),
    ]
    documents_df = frame(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {"row": lit(1), "kept": lit("x")}
    )
    with session_settings(spark, {"spark.firnline.rowsPerTask": "4000"}):
        groups_df = group_near_duplicates(
            documents_df, SimilarityConfig(3, 0.85, slots_per_band)
        )
    assert_rows_equal(
        groups_df, group_duplicates_brute_force(rows, 3, Fraction(85, 100))
    )


def test_keeps_one_row_per_group_and_compares_long_texts_in_full(spark):
    rng = Random(4)
    prefix = generate_text(rng, 40_000)
    long_text = f"{prefix} {generate_text(rng, 20_000)}"
    distinct_text = f"{prefix} {generate_text(rng, 20_000)}"
    rows = [
        (3, replace_random_words(rng, long_text, 50)),
        (2, long_text),
        (2, long_text),
        (None, long_text),
        (4, distinct_text),
        (5, None),
        (6, ""),
    ]
    documents_df = frame(spark, DOCUMENT_SCHEMA, rows).withColumn(
        "row", col("doc_id") * 2
    )
    assert_rows_equal(
        drop_near_duplicates(documents_df),
        [(2, long_text, 4), (4, distinct_text, 8), (5, None, 10), (6, "", 12)],
    )


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(frame(spark, DOCUMENT_SCHEMA, [])).isEmpty()
