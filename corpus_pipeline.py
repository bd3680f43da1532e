"""Turn a raw corpus into token ids for training: filter, deduplicate, mix and tokenize.

Each stage takes the session, the previous stage's output and the data directory. Its result is materialized
as Parquet, so losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from firnline.llm.frames import stash_columns, read_corpus_table, restore_columns
from firnline.llm.jobs import STANDARD_MIX
from firnline.llm.language import UNDETERMINED, LanguageIdentifier
from firnline.llm.mixing import letter_share
from firnline.llm.near_duplicates import drop_near_duplicates
from firnline.llm.pieces import PieceTokenizer
from firnline.llm.quality import QualityClassifier
from firnline.operators.skew import repartition_small_input
from firnline.sources.folders import materialize

MIN_QUALITY_SCORE = 0.5
# Low enough to keep a document that is half in one known language and half in another.
MIN_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table. Keep all if there are no labels."""
    classifier = QualityClassifier.fit(docs, read_corpus_table(spark, sf_dir, "labels"))
    return repartition_small_input(docs).where(
        classifier.score("text") >= MIN_QUALITY_SCORE
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or no dominant language among those in the `lang` column.

    If no document has a language label, there is no training data, so every document containing a letter is kept.
    """
    identifier = LanguageIdentifier.fit(docs)
    if identifier.languages == (UNDETERMINED,):
        return docs.where(col("text").rlike(r"\p{L}"))
    scored_df = stash_columns(
        repartition_small_input(docs), found=identifier.identify("text")
    )
    is_known = (col("found.lang") != UNDETERMINED) & (
        col("found.score") >= MIN_LANGUAGE_SCORE
    )
    return restore_columns(scored_df.where(is_known), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with a five-word shingle similarity of at least 0.8, keeping the smallest id."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix. Each document appears zero, one or two times."""
    return STANDARD_MIX.apply(docs, quality=letter_share("text"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its SentencePiece `ids` and token count, `n_tokens`."""
    encoded_df = repartition_small_input(docs).withColumn(
        "ids", PieceTokenizer.load().encode("text")
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long")).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", mix_to_weights),
    ("tokenize", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), compression="zstd")
    return docs
