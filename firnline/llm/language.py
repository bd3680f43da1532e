"""Language identification by kernel ridge regression on a string kernel.

Fits a one-vs-rest regression per language, using the Nystroem approximation over a small set of landmark texts. With
K the kernel matrix between examples and landmarks and M the kernel matrix among landmarks, the coefficients solve
(K'K + ridge M) A = K'Y. A batch of texts is scored as K A. The kernel is a product of n-gram indicator matrices, so
the landmark factor is multiplied by A once, and each batch needs one matrix multiplication and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    row_number,
)

from firnline.llm.arrays import (
    flatten_list_array,
    list_array_to_matrix,
    matrix_to_list_array,
    to_list_array,
)
from firnline.llm.batches import Kernel, map_texts, to_python_strings
from firnline.llm.frames import uniform
from firnline.llm.spectra import Landmarks, Spectra, index_grams
from firnline.sources.folders import materialize, releasing_scratch

UNDETERMINED = "und"

_BATCH_BYTES = 2**17


@dataclass(frozen=True)
class LanguageIdentifier:
    """N-gram language classifier. `weights` has one row per entry in `grams` and one column per language."""

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray
    longest_gram: int

    @classmethod
    @releasing_scratch()
    def fit(
        cls,
        documents: DataFrame,
        *,
        most_examples: int = 8_000,
        n_landmarks: int = 512,
        longest_gram: int = 4,
        ridge: float = 0.1,
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Fit on the `text` and `lang` columns, ignoring rows with a null language or no letters.

        Samples up to `most_examples` untruncated texts by hash, with an equal quota per language, and uses
        `n_landmarks` of them as landmarks. Duplicate rows count once. Only the landmark spectra and the examples'
        kernel rows are collected to the driver. With no training examples, every text is classified as undetermined.
        """
        examples, languages = _sample_examples(
            documents, most_examples, min(n_landmarks, most_examples), seed
        )
        if not languages:
            return cls(
                (UNDETERMINED,), np.empty(0, np.int32), np.empty((0, 1)), longest_gram
            )
        landmarks_per_lang = n_landmarks // len(languages)

        def extract_ngrams(texts: pa.Array) -> pa.Array:
            spectra = Spectra.of(texts, longest_gram)
            return to_list_array(spectra.grams, spectra.sizes)

        ngrams = _collect_features(
            examples.where(col("rank") <= landmarks_per_lang),
            extract_ngrams,
            "array<int>",
        )
        landmarks = Landmarks.of(Spectra(*flatten_list_array(ngrams["value"])))

        def compute_kernel_rows(texts: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                landmarks.kernel(Spectra.of(texts, longest_gram))
            )

        kernel_rows = _collect_features(examples, compute_kernel_rows, "array<double>")
        kernel = list_array_to_matrix(kernel_rows["value"])
        landmark_kernel = kernel[kernel_rows["rank"].to_numpy() <= landmarks_per_lang]
        targets = kernel_rows["lang"].to_numpy()[:, None] == np.array(languages, object)
        coefficients = _solve_ridge(kernel, landmark_kernel, targets, ridge)
        return cls(
            tuple(languages),
            landmarks.grams,
            landmarks.fold(coefficients),
            longest_gram,
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted `lang` and its `score`, its share (0 to 1) of all positive outputs.

        Null texts and texts without letters return `und` with score 0. Ties go to the first language in code-point
        order. Long texts are not truncated, and other columns and duplicate rows do not affect the result.
        """
        languages = self.languages
        grams = self.grams
        weights = self.weights
        longest_gram = self.longest_gram

        def make_kernel() -> Kernel:
            gram_index = index_grams(grams)
            labels = pa.array([*languages, UNDETERMINED])

            def predict_batch(texts: pa.Array) -> pa.Array:
                outputs = Spectra.of(texts, longest_gram).times(
                    gram_index, lambda rows: weights[rows]
                )
                has_letter = np.array(
                    [any(map(str.isalpha, text)) for text in to_python_strings(texts)]
                )
                positive = np.maximum(outputs, 0)
                scores = (
                    has_letter
                    * positive.max(axis=1)
                    / np.maximum(positive.sum(axis=1), np.finfo(float).tiny)
                )
                label_indices = np.where(
                    has_letter, outputs.argmax(axis=1), len(languages)
                )
                return pa.StructArray.from_arrays(
                    [labels.take(label_indices), pa.array(scores)], ["lang", "score"]
                )

            return predict_batch

        return map_texts(
            text, make_kernel, "struct<lang: string, score: double>", _BATCH_BYTES
        )


def _sample_examples(
    documents: DataFrame, most_examples: int, max_languages: int, seed: int
) -> tuple[DataFrame, list]:
    """Return a deduplicated, stratified sample with a per-language `rank`, and the sorted list of languages."""
    eligible = documents.select("lang", "text").where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    keyed = eligible.withColumn("draw", uniform(lit(seed), "text"))
    counts = dict(
        keyed.groupBy("lang").agg(approx_count_distinct("draw")).take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; each needs an example and a landmark."
        )
    if not counts:
        return keyed, []

    # Pre-filter on `draw` to reduce the shuffle. Oversample to allow for sampling variance and approximate counts.
    quota = most_examples // len(counts)
    n_candidates = 1.5 * quota + 50
    fractions = create_map(
        *(
            lit(item)
            for lang, count in counts.items()
            for item in (lang, n_candidates / count)
        )
    )
    candidates = keyed.where(col("draw") < fractions[col("lang")]).distinct()
    ranked = candidates.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    )
    n_partitions = documents.sparkSession.sparkContext.defaultParallelism
    return materialize(
        ranked.where(col("rank") <= quota).repartition(n_partitions, "draw")
    ), sorted(counts)


def _collect_features(
    examples: DataFrame, kernel: Kernel, result_type: str
) -> pa.Table:
    value = map_texts("text", lambda: kernel, result_type, _BATCH_BYTES).alias("value")
    return (
        examples.select("lang", "rank", value)
        .toArrow()
        .sort_by([("lang", "ascending"), ("rank", "ascending")])
    )


def _solve_ridge(
    kernel: np.ndarray, landmark_kernel: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve the ridge regression in an orthonormal landmark basis, for stability with near-collinear landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    above_tolerance = eigenvalues > 1e-8 * eigenvalues[-1]
    basis = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = kernel @ basis
    return basis @ np.linalg.solve(
        features.T @ features + ridge * np.eye(basis.shape[1]), features.T @ targets
    )
