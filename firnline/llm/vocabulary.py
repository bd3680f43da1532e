"""Tokenize a corpus into chunks, build its vocabulary, and look up each token's word id and count.

A chunk is one row holding a few megabytes of whole documents, dictionary-encoded against its own distinct words.
Only those distinct words are counted and looked up, so even the most frequent word produces just one row per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from firnline.llm.batches import split_words, text_batch_slices, sanitize_text
from firnline.llm.frames import shuffle_partitions
from firnline.llm.packing import pack
from firnline.operators.skew import repartition_small_input
from firnline.sources.folders import materialize

# Marks both the start and the end of a document. It cannot collide with a real word.
BOUNDARY_TOKEN = " "

_RAW_CHUNK_SCHEMA = "doc_ids array<long>, words array<string>, learned_counts array<long>, packed binary"


def chunk_documents(
    documents_df: DataFrame, train_condition: Column, chunk_bytes: int
) -> DataFrame:
    """Tokenize documents into rows of `chunk`, `doc_ids`, distinct `words`, `learned_counts` and `packed`.

    `learned_counts` holds the word counts over the training documents, which are those matching `train_condition`.
    `packed` holds each document's token count and training flag, and each token's index in `words`.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in text_batch_slices(batch["text"], chunk_bytes):
                yield _tokenize(batch[batch_slice])

    is_train = coalesce(train_condition, lit(False)).alias("learned")
    input_df = documents_df.select(
        col("doc_id").cast("long"), is_train, sanitize_text("text").alias("text")
    )
    chunks_df = repartition_small_input(input_df).mapInArrow(
        tokenize, _RAW_CHUNK_SCHEMA
    )
    return materialize(
        chunks_df.withColumn("chunk", monotonically_increasing_id()), compression="zstd"
    )


def count_words(chunks_df: DataFrame) -> DataFrame:
    """Return each training `word` with its `count` and a positive `word_id`.

    Frequent words get small ids, which pack more compactly.
    """
    exploded_df = chunks_df.select(inline(arrays_zip("words", "learned_counts"))).toDF(
        "word", "count"
    )
    counts_df = (
        exploded_df.where("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    n_buckets = shuffle_partitions(chunks_df.sparkSession)
    bucket = pmod(xxhash64("word"), lit(n_buckets)).cast("int")
    rank = (
        row_number()
        .over(Window.partitionBy("bucket").orderBy(desc("count")))
        .cast("long")
    )
    bucketed_df = counts_df.withColumn("bucket", bucket).repartitionById(
        n_buckets, "bucket"
    )
    word_id = (rank * n_buckets - col("bucket")).alias("word_id")
    return materialize(bucketed_df.select("word", "count", word_id), compression="zstd")


def look_up_words(chunks_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Return `entry` (the index in `words`), `word_id` and `count` for the in-vocabulary words of each `chunk`."""
    exploded_df = chunks_df.select("chunk", posexplode("words").alias("entry", "word"))
    return materialize(
        exploded_df.join(vocabulary_df, "word").drop("word"), compression="zstd"
    )


def _tokenize(documents: pa.RecordBatch) -> pa.RecordBatch:
    words, n_words = split_words(pc.ascii_lower(documents["text"]))
    dictionary = pa.concat_arrays(
        [words.dictionary.cast(pa.string()), pa.array([BOUNDARY_TOKEN])]
    )
    codes = np.insert(words.indices.to_numpy(), np.cumsum(n_words), len(dictionary) - 1)
    is_train = documents["learned"].to_numpy(zero_copy_only=False)
    counts = np.bincount(
        codes[np.repeat(is_train, n_words + 1)], minlength=len(dictionary)
    )
    list_columns = {
        "doc_ids": documents["doc_id"],
        "words": dictionary,
        "learned_counts": pa.array(counts),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_columns.items()
    }
    return pa.record_batch(
        {**row, "packed": pa.array([pack(n_words + 1, is_train, codes)])}
    )
