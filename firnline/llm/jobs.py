"""Jobs that run the corpus operators on a data directory of `documents`, `labels`, `embeddings` and `conversations`.

Each job applies one operator to a whole table and returns row-level results. Jobs that train a model hold out one
fold of documents, assigned by the CRC-32 of their id, so that the results show how the model performs on unseen text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from firnline.llm.chat import TEMPLATES, format_turns, render
from firnline.llm.fingerprints import OrderMinHash
from firnline.llm.frames import read_corpus_table, word_count
from firnline.llm.graph_search import search_to_recall
from firnline.llm.katz import KatzModel
from firnline.llm.language import LanguageIdentifier
from firnline.llm.mixing import Mix, letter_share
from firnline.llm.near_duplicates import group_near_duplicates
from firnline.llm.nn_descent import NeighbourGraph
from firnline.llm.pieces import PieceTokenizer
from firnline.llm.quality import QualityClassifier
from firnline.llm.sharding import DEFAULT_SHARD_BYTES, assign_shards, write_shards
from firnline.llm.superminhash import SimilarityConfig
from firnline.operators.skew import repartition_small_input
from firnline.sources.folders import resolve_output_path

# Source weights cycle through 3, 1, 2. The total budget is 1.5 times the corpus size, with at most two epochs.
STANDARD_MIX = Mix(weights=(3, 1, 2), budget_share=1.5, most_epochs=2)


def fingerprint_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    kmer_length: int = OrderMinHash.kmer_length,
    tuple_length: int = OrderMinHash.tuple_length,
    n_orders: int = OrderMinHash.n_orders,
    by_character: bool = False,
) -> DataFrame:
    """Compute each document's Order MinHash `signature`. Texts with a smaller edit distance share more entries."""
    signature = OrderMinHash(
        kmer_length, tuple_length, n_orders, by_character
    ).signature("text")
    return _read_texts(spark, data_dir).select("doc_id", signature.alias("signature"))


def format_conversations(
    spark: SparkSession, data_dir: str, *, template: str = "headings"
) -> DataFrame:
    """Render each conversation as training text with loss spans, using the `headings` or `chatml` template."""
    if template not in TEMPLATES:
        raise ValueError(
            f"There is no template {template!r}; choose from {', '.join(TEMPLATES)}."
        )
    return render(
        format_turns(
            read_corpus_table(spark, data_dir, "conversations"), TEMPLATES[template]
        )
    )


def score_likelihood(
    spark: SparkSession, data_dir: str, *, order: int = 2
) -> DataFrame:
    """Score each document with a Katz backoff model trained on six of seven folds, and a smoothed unigram baseline."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model, scores = KatzModel.fit_and_score(documents, ~_in_fold(2, n_folds=7), order)
    train_tokens = lit(model.statistics.n_tokens).cast("long").alias("train_tokens")
    held_out = (~col("learned")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labels from two of three folds."""
    held_out = _in_fold(1, n_folds=3)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    classifier = QualityClassifier.fit(
        read_corpus_table(spark, data_dir, "documents"), labels
    )
    score = classifier.score("text").alias("score")
    scored = _read_texts(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), score
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on two of three folds."""
    held_out = _in_fold(1, n_folds=3)
    identifier = LanguageIdentifier.fit(
        read_corpus_table(spark, data_dir, "documents").where(~held_out)
    )
    predictions = _read_texts(spark, data_dir).withColumn(
        "found", identifier.identify("text")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
    )


def find_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 3,
    threshold: float = 0.85,
) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate group."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words, threshold),
    )


def find_nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Index all embeddings, find the neighbours of those whose id is a multiple of `query_every`, and report recall."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % query_every == 0)
    result = search_to_recall(NeighbourGraph.build(embeddings), queries, k)
    return result.neighbours.withColumn("measured_recall", lit(result.recall))


def tokenize_documents(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and SHA-256 digests of the token ids and decoded text."""
    round_trip = PieceTokenizer.load(model_file).round_trip("text")
    return (
        _read_texts(spark, data_dir)
        .withColumn("pieces", round_trip)
        .select(
            "doc_id",
            size("pieces.ids").cast("long").alias("n_tokens"),
            sha2(array_join(col("pieces.ids").cast("array<string>"), ","), 256).alias(
                "ids_sha256"
            ),
            sha2("pieces.decoded", 256).alias("decoded_sha256"),
        )
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    limit_bytes: int = DEFAULT_SHARD_BYTES,
    output: str | None = None,
) -> DataFrame:
    """Write the documents to shards of at most `limit_bytes` of text and return each document's shard assignment."""
    assigned = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), limit_bytes
    )
    written = write_shards(assigned, resolve_output_path(spark, output))
    return written.select("doc_id", "n_bytes", "key_hash", "local_depth", "shard")


def mix_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = STANDARD_MIX.weights,
    budget_share: float = STANDARD_MIX.budget_share,
    most_epochs: int = STANDARD_MIX.most_epochs,
) -> DataFrame:
    """Return the number of words sampled per document for a weighted source mix, favouring a high letter ratio."""
    document_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        letter_share("text").alias("quality"),
    )
    mix_plan = Mix(weights, budget_share, most_epochs).plan(
        document_stats, col("size"), col("quality")
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document belongs to `fold`. Documents with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_corpus_table(spark, data_dir, "documents")
    ).select("doc_id", "text")
