"""Tests that encoding and decoding match the sentencepiece library exactly."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from firnline.llm.pieces import PieceTokenizer, _Codec
from tests.llm.texts import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support.tables import frame

TEXT_FRAGMENT_STRATEGY = st.sampled_from(
    [*" ▁\naé1", "  ", " " * 17, "aa", "the", "ing", "<s>", "<0x41>", "<unk>"]
)
TOKEN_ID_STRATEGY = st.one_of(
    st.integers(0, 300), st.integers(0, 31_999), st.sampled_from([1, 2, 28_705])
)


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer.load(check_every=0)


@pytest.fixture(scope="module")
def codec(tokenizer):
    return _Codec(tokenizer.model)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.one_of(TEXT_FRAGMENT_STRATEGY, st.text(max_size=3))).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_sentencepiece(codec, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        codec.library.encode(text) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(TOKEN_ID_STRATEGY, min_size=1, max_size=8), min_size=1, max_size=4
    )
)
def test_decode_matches_sentencepiece(codec, rows):
    assert codec.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == [
        codec.library.decode(ids) for ids in rows
    ]


def test_round_trips_edge_case_long_and_duplicate_texts(spark, tokenizer, codec):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(Random(1), 400_000),
        "a" * 30_000,
    ]
    df = frame(
        spark, f"{DOCUMENT_SCHEMA}, ids int", [(None, text, 0) for text in texts]
    )
    encoded_df = df.withColumn("ids", tokenizer.encode("text"))
    validating_tokenizer = PieceTokenizer.load()
    for row in encoded_df.select(
        "text", "ids", tokenizer.decode("ids"), validating_tokenizer.round_trip("text")
    ).collect():
        text, ids, decoded, round_trip = row
        assert ids == codec.library.encode(text or "")
        assert decoded == (text or "").replace("▁", " ")
        assert round_trip == (ids, decoded)


def test_handles_null_invalid_and_empty_input(spark, tokenizer, codec):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 10**6],)], "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(tokenizer.decode("ids")).collect()] == [
        "",
        "",
        codec.library.decode([0] * 3),
    ]
    assert frame(spark, DOCUMENT_SCHEMA, []).select(tokenizer.encode("text")).isEmpty()
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        tokenizer.round_trip(unhex(lit("61FF")).cast("string"))["decoded"]
    )
    assert invalid_utf8_df.first()[0] == "a\ufffd"


def test_validation_detects_mismatch_with_sentencepiece(tokenizer):
    validating_codec = _Codec(tokenizer.model, check_every=1)
    del validating_codec.costs[" the"]
    with pytest.raises(ValueError, match="encodes this text differently"):
        validating_codec.encode(pa.array(["a", "the"]))
