"""Tests for the string kernel and for language identification on unseen texts."""

import math
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from firnline.llm.language import LanguageIdentifier
from firnline.llm.spectra import Landmarks, Spectra, index_grams
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, generate_text
from tests.support.tables import frame

LABELLED_TEXT_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def identifier(spark):
    rng = Random(1)
    languages = ["north"] * 900 + ["south"] * 60 + ["east"] * 5
    rows = [
        (language, generate_text(rng, rng.randint(3, 80), language))
        for language in languages
    ]
    edge_case_rows = [
        (None, generate_text(rng, 9)),
        ("digits", "123"),
        ("empty", None),
        *[rows[0]] * 500,
    ]
    documents_df = frame(spark, LABELLED_TEXT_SCHEMA, rows + edge_case_rows).withColumn(
        "rank", lit("x")
    )
    return LanguageIdentifier.fit(documents_df, most_examples=300, n_landmarks=60)


def test_kernel_counts_shared_ngrams_of_every_length():
    def extract_ngrams(text):
        normalized = " " + re.sub(r"[\W\d_]", " ", text.lower()) + "   "
        return {
            normalized[start : start + length]
            for start in range(len(text) + 2)
            for length in (1, 2, 3)
        }

    texts = ["Abba, abc!", "abc abba", "", "жи да abc", "q"]
    spectra = Spectra.of(pa.array(texts), 3)
    landmarks = Landmarks.of(spectra)
    ngram_sets = [extract_ngrams(text) for text in texts]
    expected_kernel = np.array(
        [
            [
                len(left & right) / math.sqrt(len(left) * len(right))
                for right in ngram_sets
            ]
            for left in ngram_sets
        ]
    )
    np.testing.assert_allclose(landmarks.kernel(spectra), expected_kernel)

    coefficients = np.random.default_rng(2).normal(size=(5, 2))
    ngram_weights = landmarks.fold(coefficients)
    outputs = spectra.times(
        index_grams(landmarks.grams), lambda indices: ngram_weights[indices]
    )
    np.testing.assert_allclose(outputs, expected_kernel @ coefficients)


def test_identifies_common_and_rare_languages_in_unseen_texts(spark, identifier):
    rng = Random(3)
    rows = [
        (language, generate_text(rng, rng.randint(8, 300), language))
        for language in list(SYLLABLES) * 50
    ]
    rows.append(
        (
            "south",
            f"{generate_text(rng, 5, 'north')} {generate_text(rng, 100_000, 'south')}",
        )
    )
    assert identifier.languages == ("east", "north", "south")
    for language, prediction in (
        frame(spark, LABELLED_TEXT_SCHEMA, rows)
        .select("lang", identifier.identify("text"))
        .collect()
    ):
        assert prediction.lang == language and 0.5 < prediction.score <= 1


def test_texts_without_letters_are_undetermined(spark, identifier):
    df = frame(
        spark, LABELLED_TEXT_SCHEMA, [(None, text) for text in 2 * EDGE_CASE_TEXTS]
    )
    for text, prediction in df.select("text", identifier.identify("text")).collect():
        if any(map(str.isalpha, text or "")):
            assert (
                prediction.lang in identifier.languages and 0 <= prediction.score <= 1
            )
        else:
            assert prediction == ("und", 0)
    assert (
        frame(spark, LABELLED_TEXT_SCHEMA, [])
        .select(identifier.identify("text"))
        .isEmpty()
    )


def test_fit_handles_empty_input_and_rejects_too_many_languages(spark):
    df = frame(spark, LABELLED_TEXT_SCHEMA, [("a", "x"), ("b", "y"), ("c", "z")])
    assert df.select(LanguageIdentifier.fit(df.limit(0)).identify("text")).first()[
        0
    ] == ("und", 0)
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageIdentifier.fit(df, n_landmarks=2)
