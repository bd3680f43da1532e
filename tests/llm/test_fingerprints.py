"""Tests for Order MinHash: its definition and its sensitivity to edits, reordering and repetition."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from firnline.llm.fingerprints import OrderMinHash, as_hex, signature_similarity
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    get_executed_plan,
    generate_text,
)
from tests.support.tables import frame


def compute_similarities(spark, pairs, hasher=OrderMinHash(n_orders=256)):
    pairs_df = frame(spark, "one string, other string", pairs)
    return [
        row[0]
        for row in pairs_df.select(
            signature_similarity(hasher.signature("one"), hasher.signature("other"))
        ).collect()
    ]


def test_signature_hashes_lowest_ranked_kmers_in_text_order(spark):
    words = Random(1).choices("abcd", k=60)
    kmer_counts, indexed_kmers = Counter(), []
    for kmer in zip(words, words[1:]):
        indexed_kmers.append((*kmer, kmer_counts[kmer]))
        kmer_counts[kmer] += 1
    hashed_df = frame(spark, "a string, b string, n int", indexed_kmers).selectExpr(
        "hash(a, b)", "hash(bigint(hash(a, b)), n)"
    )
    kmer_hashes, ranks = zip(*hashed_df.collect())

    entries = []
    for offset in (order * 2**61 - 2**63 for order in range(8)):
        positions = sorted(
            range(len(kmer_hashes)),
            key=lambda i: ((ranks[i] << 32) + i - offset) % 2**64,
        )[:3]
        entries.append(
            F.hash(
                lit(offset).cast("long"),
                lit([kmer_hashes[i] for i in sorted(positions)]),
            )
        )
    signature = OrderMinHash(tuple_length=3, n_orders=8).signature(lit(" ".join(words)))
    actual, expected = spark.range(1).select(signature, array(*entries)).first()
    assert actual == expected


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    rng = Random(2)
    first = generate_text(rng, 1500)
    second = generate_text(rng, 1500)
    text = f"{first} {second}"
    unrelated_text = generate_text(rng, 3000, "east")
    variants = [
        text,
        replace_random_words(rng, text, 30),
        replace_random_words(rng, text, 300),
        f"{second} {first}",
        f"{text} {text}",
    ]
    identical, few_edits, many_edits, reordered, repeated, unrelated = (
        compute_similarities(
            spark, [(text, other) for other in [*variants, unrelated_text]]
        )
    )
    assert identical == 1 > few_edits > 0.8 > many_edits > unrelated == 0
    assert reordered == pytest.approx(0.5, abs=0.1)
    assert repeated == pytest.approx(0.25, abs=0.1)


def test_long_texts_are_not_truncated(spark):
    rng = Random(3)
    prefix = generate_text(rng, 60_000)
    (similarity,) = compute_similarities(
        spark,
        [(f"{prefix} {generate_text(rng, 60_000)}", f"{prefix} {'again ' * 60_000}")],
    )
    assert similarity == pytest.approx(1 / 9, abs=0.07)


def test_character_kmers_support_scripts_without_spaces(spark):
    text = "".join(Random(4).choices("漢字仮名文書山川", k=2000))
    (similarity,) = compute_similarities(
        spark,
        [(text, f"{text[:900]}雪{text[900:]}")],
        OrderMinHash(6, by_character=True),
    )
    assert 0.9 < similarity <= 1


def test_fingerprints_edge_case_and_duplicate_texts_without_python_udfs(spark):
    df = frame(
        spark,
        f"{DOCUMENT_SCHEMA}, signature int",
        [(None, text, 1) for text in 2 * EDGE_CASE_TEXTS],
    )
    fingerprints_df = df.select(as_hex(OrderMinHash().signature("text")))
    fingerprints = [row[0] for row in fingerprints_df.collect()]
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert fingerprints[0] == fingerprints[1] == fingerprints[2]
    assert len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    assert {len(fingerprint) for fingerprint in fingerprints} == {64 * 8}
    assert "Python" not in get_executed_plan(fingerprints_df)
    assert (
        frame(spark, DOCUMENT_SCHEMA, [])
        .select(OrderMinHash().signature("text"))
        .isEmpty()
    )
