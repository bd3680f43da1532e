"""Word shingles and their SuperMinHash signatures.

Based on Ertl, "SuperMinHash: a new minwise hashing algorithm for Jaccard similarity estimation" (2017). Each element
assigns candidate values r0, 1 + r1, 2 + r2, ... to the signature slots in the order of its own random permutation,
and each slot keeps the minimum. An element's values are therefore negatively correlated, which lowers the variance
of the estimate. Processing of a set stops once every slot is filled, since later ranks cannot yield a smaller value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from firnline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    matrix_to_list_array,
    mix64,
    sorted_distinct,
    to_list_array,
)
from firnline.llm.batches import hash_strings, map_texts, split_words

Counts = TypeVar("Counts", Column, np.ndarray)

_EMPTY_SLOT = np.uint64(2**64 - 1)
_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their word shingle sets have Jaccard similarity of at least `threshold`.

    Only ASCII letters are lowercased. A text shorter than `shingle_words` yields one shingle of all its words, and a
    text that is null or has no words yields none. Shingles are compared by 64-bit hashes. The number of LSH bands is
    chosen so that a pair exactly at the threshold shares no band with probability at most `miss_probability`; more
    similar pairs are even less likely to be missed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    slots_per_band: int = 5
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1."
            )
        if min(self.shingle_words, self.slots_per_band) < 1:
            raise ValueError("A shingle needs a word, and a band needs a slot.")

    @property
    def n_bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.slots_per_band
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def is_reached(self, intersection_size: Counts, union_size: Counts) -> Counts:
        """Check whether the Jaccard similarity meets the threshold, using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator

    def shingles(self, text: Column | str) -> Column:
        """Return the text's distinct shingle hashes as an array column."""

        def list_shingles(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, self.shingle_words)
            return to_list_array(
                np.concatenate(sets).view(np.int64), [len(hashes) for hashes in sets]
            )

        return map_texts(text, lambda: list_shingles, "array<long>", _BATCH_BYTES)

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of `n_shingles`, `set_key` (a 128-bit hash of the set) and `bands` (LSH bucket keys)."""

        def sketch_texts(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, self.shingle_words)
            slots = signatures(sets, self.n_bands * self.slots_per_band).reshape(
                len(sets), -1, self.n_bands
            )
            bucket_keys = mix64(np.arange(self.n_bands, dtype=np.uint64))
            for slot in range(self.slots_per_band):
                bucket_keys = mix64(bucket_keys + slots[:, slot])
            fields = {
                "n_shingles": pa.array([len(hashes) for hashes in sets], pa.int64()),
                "set_key": pa.array(
                    [xxhash.xxh3_128_hexdigest(hashes) for hashes in sets]
                ),
                "bands": matrix_to_list_array(bucket_keys.view(np.int64)),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        result_type = "struct<n_shingles: long, set_key: string, bands: array<long>>"
        return map_texts(text, lambda: sketch_texts, result_type, _BATCH_BYTES)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words, n_words = split_words(pc.ascii_lower(texts))
    # Zero-pad between texts so that a short text still yields one full-length shingle.
    starts = lengths_to_offsets(n_words + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = hash_strings(words.dictionary)[
        words.indices.to_numpy()
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_words):
        hashes = hashes * GOLDEN_GAMMA + padded[offset : offset + len(hashes)]
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    return [
        sorted_distinct(hashes[start : start + count])
        for start, count in zip(starts, counts)
    ]


def signatures(sets: Sequence[np.ndarray], n_slots: int) -> np.ndarray:
    """Compute one signature row per set. Each slot packs its minimum as rank (high 32 bits) and fraction (low 32)."""
    min_values = np.full((len(sets), n_slots), _EMPTY_SLOT)
    rng_states = mix64(np.concatenate(sets))
    set_ids = parent_indices([len(hashes) for hashes in sets])
    permutations = row_offsets = None
    for rank in range(n_slots):
        rng_states += GOLDEN_GAMMA
        random_bits = mix64(rng_states)
        # Run one Fisher-Yates shuffle step for every element.
        slots = swap_indices = rank + (
            (random_bits >> np.uint64(32)).astype(np.int64) * (n_slots - rank) >> 32
        )
        if rank:
            slots = permutations[row_offsets + swap_indices]
            permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        candidates = np.uint64(rank << 32) | (random_bits & np.uint64(2**32 - 1))
        np.minimum.at(min_values.ravel(), set_ids * n_slots + slots, candidates)

        active_indices = np.flatnonzero(
            (min_values == _EMPTY_SLOT).any(axis=1)[set_ids]
        )
        if not len(active_indices):
            break
        rng_states = rng_states[active_indices]
        set_ids = set_ids[active_indices]
        if rank:
            row_offsets = row_offsets[active_indices]
        else:
            # Large sets fill every slot at the first rank, so permutations are only allocated for small sets.
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)),
                len(active_indices),
            )
            row_offsets = np.arange(len(active_indices)) * n_slots
            permutations[row_offsets + swap_indices[active_indices]] = 0
    return min_values
