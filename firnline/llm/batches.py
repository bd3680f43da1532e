"""Helpers for Arrow text batches: size-bounded processing, word splitting and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from firnline.llm.arrays import batch_slices
from firnline.llm.frames import null_to_empty

Kernel = Callable[[pa.Array], pa.Array]

# Intermediate arrays are many times larger than the input text, so small batches save memory and fit in CPU cache.
_BATCH_BYTES = 2**18
# Per-row overhead: even an empty string needs intermediate arrays and a result.
_BYTES_PER_ROW = 256


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return make_valid_utf8(null_to_empty(text))


def map_texts(
    text: Column | str,
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    batch_bytes: int = _BATCH_BYTES,
) -> Column:
    """Map each text to one value with an Arrow UDF. The kernel is built once per task; texts are never split."""

    @arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            for batch_slice in text_batch_slices(texts, batch_bytes):
                yield kernel(texts[batch_slice])

    # Mark the UDF nondeterministic, or a filter on its result is pushed below the projection and it runs twice.
    return apply_kernel.asNondeterministic()(sanitize_text(text))


def text_batch_slices(texts: pa.Array, limit_bytes: int) -> Iterator[slice]:
    return batch_slices(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, limit_bytes
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace. Return all words in order, dictionary-encoded, and the word count per text."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    return tokens.filter(is_word).dictionary_encode(), np.bincount(
        text_indices, minlength=len(texts)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    hashes = map(
        xxhash.xxh3_64_intdigest,
        strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
    )
    return np.fromiter(hashes, np.uint64, len(strings))


def to_python_strings(strings: pa.Array) -> list[str]:
    return strings.to_numpy(zero_copy_only=False).tolist()


def map_characters(text: str, encode_char: Callable[[str], int]) -> np.ndarray:
    """Map each character to an integer code. `encode_char` is called once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup_table = np.bincount(code_points).astype(np.uint32)
    distinct_code_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_code_points] = [
        encode_char(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup_table.take(code_points)
