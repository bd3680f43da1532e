"""A multiple-instance quality classifier that learns passage importance from document-level labels.

A document is a bag of passages. Each passage is encoded, gated attention weights the passages, and their weighted sum
is scored. The network is fitted on a bounded sample of labelled documents; scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, size, xxhash64

from firnline.llm.arrays import flatten_list_array, concat_ranges, to_list_array
from firnline.llm.attention import GatedAttention
from firnline.llm.batches import map_texts
from firnline.llm.passages import N_FEATURES, extract_passage_features
from firnline.sources.folders import materialize, releasing_scratch


@dataclass(frozen=True)
class QualityClassifier:
    network: GatedAttention
    passage_words: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        label: str = "quality",
        most_examples: int = 8_000,
        most_passages: int = 100_000,
        passage_words: int = 64,
        n_steps: int = 800,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on the `documents` (`doc_id`, `text`) labelled 0 or 1 in `labels` (`doc_id`, `label`).

        Examples are sampled by a hash of their id: at most `most_examples` whole documents with at most `most_passages`
        passages in total. Only their features, 608 bytes per passage, are collected to the driver.

        Null ids, other label values and labels with no matching document are ignored. For duplicate ids, labels are
        averaged and the first text in code-point order is used. With no training examples, every score is 0.5.
        """
        with releasing_scratch():
            examples = _sample_examples(documents, labels, label, most_examples, seed)
            instances, bag_sizes, targets = _collect_bags(
                examples, passage_words, most_passages
            )
        return cls(
            GatedAttention.fit(instances, bag_sizes, targets, n_steps, seed),
            passage_words,
        )

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the text's `score` (the probability of label 1) and per-passage `attention` weights.

        Texts are never truncated. Null and empty texts are treated as one empty passage. Only the text is read, so
        other columns have no effect and duplicate texts get the same score.
        """
        network = self.network
        passage_words = self.passage_words

        def predict_batch(texts: pa.Array) -> pa.Array:
            instances, bag_sizes = extract_passage_features(texts, passage_words)
            activations = network.forward(instances, bag_sizes)
            fields = [
                pa.array(activations.probability),
                to_list_array(activations.attention, bag_sizes),
            ]
            return pa.StructArray.from_arrays(fields, ["score", "attention"])

        return map_texts(
            text,
            lambda: predict_batch,
            "struct<score: double, attention: array<double>>",
        )

    def score(self, text: Column | str) -> Column:
        """Return only the `score` field of `assess`."""
        return self.assess(text)["score"]


def _sample_examples(
    documents: DataFrame, labels: DataFrame, label: str, most_examples: int, seed: int
) -> DataFrame:
    """Return `draw` (a seeded id hash), `target` and `text` for the labelled documents with the lowest hashes."""
    valid_labels = labels.select(
        "doc_id", col(label).cast("double").alias("target")
    ).where("target IN (0, 1)")
    targets = valid_labels.groupBy("doc_id").agg(avg("target").alias("target"))
    matched = targets.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled = (
        matched.withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(most_examples)
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return texts.groupBy("draw", "target").agg(F.min("text").alias("text"))


def _collect_bags(
    examples: DataFrame, passage_words: int, most_passages: int
) -> tuple[np.ndarray, ...]:
    """Collect passage features, passage counts and targets in `draw` order, up to `most_passages` passages in total."""

    def featurize(texts: pa.Array) -> pa.Array:
        instances, sizes = extract_passage_features(texts, passage_words)
        return to_list_array(instances.ravel(), sizes * N_FEATURES)

    features = map_texts("text", lambda: featurize, "array<float>").alias("features")
    featurized = examples.select("draw", "target", features)
    bags = materialize(featurized.withColumn("size", size("features") / N_FEATURES))
    bags = bags.where(col("size") <= most_passages)
    size_table = bags.select("draw", "size").toArrow().sort_by("draw")
    selected_hashes = size_table["draw"].to_numpy()[
        np.cumsum(size_table["size"].to_numpy()) <= most_passages
    ]
    collected = bags.where(
        col("draw") <= int(selected_hashes.max(initial=-(2**63)))
    ).toArrow()

    flat_features, lengths = flatten_list_array(collected["features"])
    sizes = lengths // N_FEATURES
    order = np.argsort(collected["draw"].to_numpy())
    instances = flat_features.reshape(-1, N_FEATURES)[
        concat_ranges((np.cumsum(sizes) - sizes)[order], sizes[order])
    ]
    return instances, sizes[order], collected["target"].to_numpy()[order]
