"""Blended-spectrum presence kernel: text similarity from shared character n-grams, up to a maximum length.

A text's spectrum is the set of its n-grams, hashed to 20 bits after lowercasing and replacing non-letters with
spaces. The kernel is the intersection size of two spectra divided by the geometric mean of their sizes.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from firnline.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sorted_distinct,
)
from firnline.llm.batches import map_characters, to_python_strings

_GRAM_BITS = 20
# Fibonacci hashing: an odd multiplier close to 2**32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)
_GRAMS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class Spectra:
    """Spectra for a batch of texts, concatenated in `grams`, with their lengths in `sizes`. No spectrum is empty."""

    grams: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_ngram: int) -> Spectra:
        padded = [f" {text}{' ' * max_ngram}" for text in to_python_strings(texts)]
        lengths = np.array([len(text) for text in padded])
        code_points = map_characters("".join(padded), _normalise_character)
        n_starts = len(code_points) - max_ngram + 1

        # N-grams starting in the padding would overlap the next text; assign them to a sentinel row that is dropped.
        row_keys = (
            np.arange(
                len(texts) + 1, dtype=np.min_scalar_type((len(texts) + 1) << _GRAM_BITS)
            )
            << _GRAM_BITS
        )
        rows = np.repeat(row_keys[:-1], lengths)
        rows[
            concat_ranges(
                lengths_to_offsets(lengths)[1:] - max_ngram + 1,
                np.full(len(texts), max_ngram - 1),
            )
        ] = row_keys[-1]
        hashes = np.ones(n_starts, np.uint32)
        keys = np.empty((max_ngram, n_starts), rows.dtype)
        for offset in range(max_ngram):
            hashes = (hashes + code_points[offset : offset + n_starts]) * _MULTIPLIER
            keys[offset] = rows[:n_starts] | (hashes >> (32 - _GRAM_BITS))
        distinct_keys = sorted_distinct(keys.ravel())
        row_offsets = np.searchsorted(distinct_keys, row_keys)
        return cls(
            (distinct_keys[: row_offsets[-1]] & (2**_GRAM_BITS - 1)).astype(np.int32),
            np.diff(row_offsets),
        )

    def times(
        self,
        gram_to_row: np.ndarray,
        get_matrix_rows: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Multiply the texts' L2-normalised presence vectors by a matrix with rows for a subset of the n-grams."""
        rows = gram_to_row[self.grams]
        is_used = np.bincount(rows + 1) > 0
        is_used[0] = True
        used_rows = np.flatnonzero(is_used[1:])
        # Column 0 collects the n-grams that have no row in the matrix.
        presence = np.zeros((len(self.sizes), len(used_rows) + 1), bool)
        presence[parent_indices(self.sizes), (np.cumsum(is_used) - 1)[rows + 1]] = True
        blocks = (
            slice(start, start + _GRAMS_PER_PRODUCT)
            for start in range(0, len(used_rows) + 1, _GRAMS_PER_PRODUCT)
        )
        product = sum(
            presence[:, 1:][:, block] @ get_matrix_rows(used_rows[block])
            for block in blocks
        )
        return product / np.sqrt(self.sizes)[:, None]


@dataclass(frozen=True)
class Landmarks:
    """Spectra of the landmark texts, stored as a bitmap with one row per observed n-gram and one bit per landmark."""

    grams: np.ndarray
    bits: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, spectra: Spectra) -> Landmarks:
        grams = sorted_distinct(spectra.grams)
        landmark_ids = parent_indices(spectra.sizes)
        bits = np.zeros((len(grams), -(-len(spectra.sizes) // 8)), np.uint8)
        byte_indices = np.searchsorted(grams, spectra.grams), landmark_ids // 8
        np.bitwise_or.at(
            bits, byte_indices, (0x80 >> (landmark_ids % 8)).astype(np.uint8)
        )
        return cls(grams, bits, spectra.sizes)

    def kernel(self, spectra: Spectra) -> np.ndarray:
        """Compute the kernel between each text and each landmark."""
        return spectra.times(index_grams(self.grams), self._presence) / np.sqrt(
            self.sizes
        )

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Return per-n-gram weights such that multiplying spectra by them equals `kernel(spectra) @ coefficients`."""
        scaled = coefficients / np.sqrt(self.sizes)[:, None]
        blocks = np.array_split(
            np.arange(len(self.grams)), len(self.grams) // _GRAMS_PER_PRODUCT + 1
        )
        return np.vstack([self._presence(rows) @ scaled for rows in blocks])

    def _presence(self, rows: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.bits[rows], axis=1, count=len(self.sizes)).astype(
            np.float32
        )


def index_grams(grams: np.ndarray) -> np.ndarray:
    """Build a lookup table from every possible n-gram hash to its position in `grams`, or -1 if absent."""
    index = np.full(2**_GRAM_BITS, -1, np.int32)
    index[grams] = np.arange(len(grams))
    return index


def _normalise_character(character: str) -> int:
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )
