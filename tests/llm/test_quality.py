"""Tests that the quality classifier learns passage-level attention from document-level labels."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from firnline.llm.attention import GatedAttention
from firnline.llm.quality import QualityClassifier
from tests.llm.texts import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support.tables import frame

LABEL_SCHEMA = "doc_id bigint, quality int"
WORDS_PER_PASSAGE = 16


def generate_document(rng, spam_index, n_passages=8):
    """Generate a synthetic document with a spam passage at `spam_index`, or no spam if it is None."""
    passages = [generate_text(rng, WORDS_PER_PASSAGE) for _ in range(n_passages)]
    if spam_index is not None:
        passages[spam_index] = passages[spam_index].upper().replace(" ", "!! ")
    return " ".join(passages)


@pytest.fixture(scope="module")
def classifier(spark):
    rng = Random(1)
    rows = [
        (n, generate_document(rng, None if n % 2 else rng.randrange(8)))
        for n in range(600)
    ]
    labels = [(n, n % 2) for n in range(600)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (5000, 0),
        (600, 0),
    ]
    documents_df = frame(
        spark, DOCUMENT_SCHEMA, [*rows, rows[1], (None, "x"), (600, None)]
    ).withColumn("draw", lit("x"))
    labels_df = frame(spark, LABEL_SCHEMA, labels)
    return QualityClassifier.fit(
        documents_df, labels_df, passage_words=WORDS_PER_PASSAGE, most_passages=4000
    )


def test_detects_single_spam_passage_in_unseen_documents(spark, classifier):
    rng = Random(2)
    spam_indices = [rng.choice([None, rng.randrange(8)]) for _ in range(200)]
    documents_df = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(index, generate_document(rng, index)) for index in spam_indices],
    )
    for spam_index, (score, attention) in documents_df.select(
        "doc_id", classifier.assess("text")
    ).collect():
        assert (score >= 0.5) == (spam_index is None)
        assert sum(attention) == pytest.approx(1)
        assert spam_index in (None, np.argmax(attention))


def test_scores_edge_case_duplicate_and_long_texts_without_truncation(
    spark, classifier
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_document(Random(3), -1, n_passages=5000),
    ]
    documents_df = frame(spark, DOCUMENT_SCHEMA, [(None, text) for text in texts])
    *edge_case_results, long_text_result = [
        row[0] for row in documents_df.select(classifier.assess("text")).collect()
    ]
    assert all(0 <= result.score <= 1 for result in edge_case_results)
    scores = [result.score for result in edge_case_results]
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :]
    )
    assert np.argmax(long_text_result.attention) == 4999
    assert frame(spark, DOCUMENT_SCHEMA, []).select(classifier.score("text")).isEmpty()


def test_score_is_one_half_without_training_data(spark):
    untrained = QualityClassifier.fit(
        frame(spark, DOCUMENT_SCHEMA, []), frame(spark, LABEL_SCHEMA, [(1, 1)])
    )
    assert (
        frame(spark, DOCUMENT_SCHEMA, [(1, "a b")])
        .select(untrained.score("text"))
        .first()[0]
        == 0.5
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(4)
    shapes = [weights.shape for weights in GatedAttention.untrained(5, rng)]
    network = GatedAttention(*(rng.normal(size=shape) / 3 for shape in shapes))
    instances = rng.normal(size=(9, 5))
    bag_sizes = np.array([4, 1, 4])
    labels = np.array([1, 0, 0.5])

    def compute_loss(weights):
        probability = GatedAttention(*weights).forward(instances, bag_sizes).probability
        return -np.mean(
            labels * np.log(probability) + (1 - labels) * np.log(1 - probability)
        )

    for name, gradient in (
        network.gradient(instances, bag_sizes, labels)._asdict().items()
    ):
        step = rng.normal(size=gradient.shape) * 1e-6
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )
