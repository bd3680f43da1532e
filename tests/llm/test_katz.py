"""Tests that the distributed Katz model matches a recursive reference whose probabilities sum to 1."""

import math
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from firnline.llm.katz import KatzModel
from firnline.llm.ngrams import good_turing_discounts
from firnline.llm.packing import pack, unpack
from tests.llm.texts import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, tokenize_lowercase
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame

END = None


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][word] += 1
        self.words = self.followers[()]
        self.discounts = []
        for length in range(order):
            count_tables = (
                word_counts
                for context, word_counts in self.followers.items()
                if len(context) == length
            )
            counts_of_counts = Counter(
                count for word_counts in count_tables for count in word_counts.values()
            )
            self.discounts.append(
                good_turing_discounts([counts_of_counts[count] for count in range(7)])
            )
        self.probability = cache(self._probability)

    def events(self, text):
        tokens = (END, *tokenize_lowercase(text), END)
        return [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def row(self, doc_id, in_training_set, text):
        events = self.events(text)
        smoothed_total = self.words.total() + len(self.words) + 1
        unigram_score = math.fsum(
            math.log10((self.words[word] + 1) / smoothed_total) for _, word in events
        )
        score = math.fsum(math.log10(self.probability(*event)) for event in events)
        return (
            doc_id,
            in_training_set,
            len(events),
            sum(word in self.words for _, word in events),
            unigram_score,
            score,
        )

    def _probability(self, context, word):
        if context not in self.followers:
            return self.probability(context[1:], word)
        word_counts = self.followers[context]
        discounted_counts = {
            token: count - self.discounts[len(context)][min(count, 6)]
            for token, count in word_counts.items()
        }
        total = word_counts.total() + (discounted_counts == word_counts)
        if word in discounted_counts:
            return discounted_counts[word] / total
        backoff_mass = 1 - math.fsum(discounted_counts.values()) / total
        if not context:
            return backoff_mass / (len(word_counts) + 1)
        lower_order_mass = 1 - math.fsum(
            self.probability(context[1:], token) for token in word_counts
        )
        return backoff_mass / lower_order_mass * self.probability(context[1:], word)


def generate_zipf_text(rng, n_words):
    """Generate Zipf-like text in which a single word accounts for about a third of all tokens."""
    return " ".join(
        "The" if rng.random() < 1 / 3 else f"w{int(rng.paretovariate(0.4))}"
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def corpus():
    rng = Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_zipf_text(rng, 3000),
        *(generate_zipf_text(rng, rng.randint(1, 60)) for _ in range(120)),
    ]
    return [
        *enumerate(texts),
        (None, texts[20]),
        (20, texts[20]),
        *[(999, "always ever")] * 9,
    ]


@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_recursive_reference(spark, as_on_a_cluster, corpus, order):
    documents_df = frame(spark, DOCUMENT_SCHEMA, corpus).withColumns(
        {"learned": lit("x"), "chunk": lit(1), "score": lit(2)}
    )
    in_training_set = {
        doc_id: doc_id is not None and doc_id % 4 > 0 for doc_id, _ in corpus
    }
    reference = ReferenceKatz(
        [text for doc_id, text in corpus if in_training_set[doc_id]], order
    )
    model, scores_df = KatzModel.fit_and_score(
        documents_df, col("doc_id") % 4 > 0, order, chunk_bytes=8000, shard_tokens=300
    )
    assert_rows_equal(
        scores_df,
        [
            reference.row(doc_id, in_training_set[doc_id], text)
            for doc_id, text in corpus
        ],
    )
    assert model.statistics.n_tokens == reference.words.total()
    assert all(any(discounts) for discounts in model.statistics.discounts)


def test_saved_model_scores_new_texts(spark, corpus, tmp_path, monkeypatch):
    KatzModel.fit(frame(spark, DOCUMENT_SCHEMA, corpus), order=3).save(str(tmp_path))
    reference = ReferenceKatz([text for _, text in corpus], 3)
    rng = Random(6)
    new_rows = list(
        enumerate(
            [
                "always the",
                "qq rr ss tt",
                "w1 the w1 the",
                *(generate_zipf_text(rng, 1500) for _ in range(12)),
            ]
        )
    )
    # With shards this small, the new texts exceed the model's size, so lookups are split into several groups.
    monkeypatch.setattr("firnline.llm.katz.DEFAULT_SHARD_TOKENS", 1)
    scores_df = KatzModel.load(spark, str(tmp_path)).score(
        frame(spark, DOCUMENT_SCHEMA, new_rows), chunk_bytes=4000
    )
    expected = [reference.row(doc_id, False, text) for doc_id, text in new_rows]
    assert_rows_equal(scores_df, expected)
    assert expected[1][-1] < expected[2][-1]


def test_probabilities_sum_to_one_for_each_context(corpus):
    reference = ReferenceKatz([text for _, text in corpus], 3)
    for context in [
        (),
        ("the",),
        ("always",),
        (END,),
        ("the", "w1"),
        ("always", "ever"),
        ("unseen", "the"),
    ]:
        in_vocab_mass = math.fsum(
            reference.probability(context, word) for word in reference.words
        )
        assert in_vocab_mass + (len(reference.words) + 1) * reference.probability(
            context, "unseen"
        ) == pytest.approx(1, abs=1e-12)


def test_total_discount_equals_singleton_count():
    counts_of_counts = [0, 1000, 300, 150, 90, 60, 40]
    assert np.dot(
        good_turing_discounts(counts_of_counts), counts_of_counts
    ) == pytest.approx(1000)
    assert good_turing_discounts(counts_of_counts)[1] == pytest.approx(
        1 - (0.6 - 0.24) / (1 - 0.24)
    )
    assert not any(good_turing_discounts([0, 0, 0, 0, 0, 0, 3]))


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_scores_are_zero_without_training_data(spark, rows):
    _, scores_df = KatzModel.fit_and_score(
        frame(spark, DOCUMENT_SCHEMA, rows), lit(False)
    )
    assert_rows_equal(
        scores_df,
        [
            (doc_id, False, len(tokenize_lowercase(text)) + 1, 0, 0.0, 0.0)
            for doc_id, text in rows
        ],
    )


@given(st.lists(st.integers(0, 2**63 - 1)), st.lists(st.floats(allow_nan=False)))
def test_packing_is_lossless(integers, doubles):
    arrays = (
        np.array(integers, np.int64),
        np.array(doubles, float),
        np.array(integers, np.int64) % 2 == 0,
    )
    assert [values.tolist() for values in unpack(pack(*arrays))] == [
        values.tolist() for values in arrays
    ]
