"""Split texts into passages and extract word-shape, character, vocabulary and repetition features."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firnline.llm.arrays import factorize, lengths_to_offsets, parent_indices
from firnline.llm.batches import (
    hash_strings,
    map_characters,
    to_python_strings,
    split_words,
)

_LOWER, _UPPER, _DIGIT, _PAUSE, _EXCLAMATION, _PUNCTUATION, _SYMBOL, _OTHER = range(8)
_N_CLASSES = 8
_N_LENGTHS = 12
_N_WORD_BUCKETS = 64
# First/last character classes, word lengths, character classes, word hashes, three repetition rates, passage length.
N_FEATURES = _N_CLASSES**2 + _N_LENGTHS + _N_CLASSES + _N_WORD_BUCKETS + 4


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of `N_FEATURES` values in [0, 1] per passage, and the number of passages in each text.

    Each text is split evenly into passages of at most `passage_words` words. A text with no words is one empty passage.
    """
    words, n_words = split_words(texts)
    codes = words.indices.to_numpy()
    text_idx = parent_indices(n_words)
    n_passages = np.maximum(-(-n_words // passage_words), 1)
    positions = np.arange(len(codes)) - lengths_to_offsets(n_words)[text_idx]
    passage_idx = (
        lengths_to_offsets(n_passages)[text_idx]
        + positions * n_passages[text_idx] // n_words[text_idx]
    )
    n_rows = int(n_passages.sum())

    def sum_by_passage(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(passage_idx, values, n_rows)[:, None]

    def histogram(bins: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(
            passage_idx * n_bins + bins[codes], minlength=n_rows * n_bins
        ).reshape(n_rows, n_bins)

    boundary_classes, length_bins, class_counts = _extract_word_features(
        words.dictionary
    )
    word_features = [
        histogram(boundary_classes, _N_CLASSES**2),
        histogram(length_bins, _N_LENGTHS),
        histogram(
            (hash_strings(words.dictionary) % _N_WORD_BUCKETS).astype(np.int64),
            _N_WORD_BUCKETS,
        ),
        *map(
            sum_by_passage, _repetition_flags(codes, positions, passage_idx, text_idx)
        ),
    ]
    character_features = np.hstack(
        [sum_by_passage(counts[codes]) for counts in class_counts]
    )
    passage_lengths = sum_by_passage(None)
    fractions = [
        np.hstack(word_features) / np.maximum(passage_lengths, 1),
        character_features
        / np.maximum(character_features.sum(axis=1, keepdims=True), 1),
        passage_lengths / passage_words,
    ]
    # The square root stabilises variance, so rare and common features have similar sampling noise.
    return np.sqrt(np.hstack(fractions), dtype=np.float32), n_passages


def _extract_word_features(
    vocab: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's first/last character classes, log-scaled length, and character counts by class."""
    lengths = pc.utf8_length(vocab).to_numpy()
    classes = map_characters(
        "".join(to_python_strings(vocab)), _character_class
    ).astype(np.int64)
    offsets = lengths_to_offsets(lengths)
    boundary_classes = classes[offsets[:-1]] * _N_CLASSES + classes[offsets[1:] - 1]
    class_counts = np.bincount(
        classes * len(vocab) + parent_indices(lengths),
        minlength=_N_CLASSES * len(vocab),
    )
    log_lengths = np.minimum(2 * np.log2(lengths), _N_LENGTHS - 1).astype(np.int64)
    return boundary_classes, log_lengths, class_counts.reshape(_N_CLASSES, len(vocab))


def _repetition_flags(
    codes: np.ndarray,
    positions: np.ndarray,
    passage_idx: np.ndarray,
    text_idx: np.ndarray,
) -> list[np.ndarray]:
    """Flag words that repeat the previous word, an earlier word in the passage, or an earlier trigram in the text."""

    def is_duplicate(*columns: np.ndarray) -> np.ndarray:
        seen = np.ones(len(codes), bool)
        seen[factorize(*columns)[0]] = False
        return seen

    current, lag1, lag2 = (
        np.where(positions >= lag, np.roll(codes, lag) + 1, 0) for lag in range(3)
    )
    return [
        current == lag1,
        is_duplicate(passage_idx, current),
        is_duplicate(text_idx, current, lag1, lag2),
    ]


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lu":
        return _UPPER
    if character in ".,;:":
        return _PAUSE
    if character in "!?":
        return _EXCLAMATION
    return {"L": _LOWER, "M": _LOWER, "N": _DIGIT, "P": _PUNCTUATION, "S": _SYMBOL}.get(
        category[0], _OTHER
    )
