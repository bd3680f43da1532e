"""SentencePiece encoding and decoding for BPE vocabularies, in Arrow batches.

A text starts as single characters. A priority queue holds every adjacent pair that forms a piece, ordered by the
piece's score and then by position. The best pair is merged and the new adjacent pairs are pushed, until the queue is
empty. No piece crosses a word boundary, so each task encodes a word once and caches its ids.

The sentencepiece library only reads the model file and validates the results; it does not produce them.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from firnline.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from firnline.llm.batches import Kernel, map_texts, to_python_strings

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_WORD_CACHE_SIZE = 2**18
_BATCH_BYTES = 2**21
# Every sentencepiece normalisation rule and whitespace option changes this text.
_NORMALISATION_PROBE = " Ａﬁ  B\t "
# Python's `surrogateescape` maps each invalid UTF-8 byte to a surrogate; sentencepiece decodes each as U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


@dataclass(frozen=True)
class PieceTokenizer:
    """Encodes and decodes columns with a BPE model that has byte fallback and does not normalise its input.

    No BOS or EOS ids are added and no sampling is used. Null and empty texts have no ids, and null or empty id arrays
    decode to an empty string. Texts are never truncated. Score ties are broken by merging the leftmost pair first.
    Rows are processed independently, so other columns and duplicate rows do not affect the result.

    In each batch, every `check_every`-th text is also encoded and decoded by the sentencepiece library, and a
    mismatch fails the job. 1 checks all texts, which roughly doubles the cost, and 0 disables the check.
    """

    model: bytes = field(repr=False)
    check_every: int = 16

    @classmethod
    def load(cls, model_file: str | None = None, **options: int) -> PieceTokenizer:
        """Load a model on the driver, by default from $TOKENIZER_DIR. The model is serialised with the tasks."""
        path = (
            Path(model_file)
            if model_file
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        )
        tokenizer = cls(path.read_bytes(), **options)
        _Codec(tokenizer.model).require_supported()
        return tokenizer

    def encode(self, text: Column | str) -> Column:
        """Encode the text as an array of integer piece ids."""
        return map_texts(
            text,
            lambda: _Codec(self.model, self.check_every).encode,
            "array<int>",
            _BATCH_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text. Control ids produce no output; null and out-of-range ids map to the unknown piece."""

        @arrow_udf("string")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_Codec(self.model, self.check_every).decode, batches)

        return decode_pieces(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the text's `ids` and the text `decoded` from them, computed in a single Python pass."""

        def make_kernel() -> Kernel:
            codec = _Codec(self.model, self.check_every)

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = codec.encode(texts)
                return pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["ids", "decoded"]
                )

            return encode_and_decode

        return map_texts(
            text, make_kernel, "struct<ids: array<int>, decoded: string>", _BATCH_BYTES
        )


class _Codec:
    """Per-task lookup tables for a model. The space marker is represented as a plain space throughout."""

    def __init__(self, model: bytes, check_every: int = 0) -> None:
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self.check_every = check_every
        self.ids: dict[str, int] = {}
        self.costs: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        self.spellings: list[bytes] = []
        self.starts_word = np.zeros(processor.vocab_size(), bool)
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                byte = int(piece.strip("<>"), 16)
                self.byte_ids[byte] = piece_id
                self.spellings.append(bytes([byte]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                self.spellings.append(processor.decode([piece_id]).encode())
            else:
                self.ids[piece], self.costs[piece] = piece_id, -processor.get_score(
                    piece_id
                )
                self.starts_word[piece_id] = piece.startswith(" ")
                self.spellings.append(piece.encode())
        self.spelling_table = pa.array(self.spellings, pa.binary())
        self.is_control = np.array([not piece_bytes for piece_bytes in self.spellings])
        self.word_ids = lru_cache(_WORD_CACHE_SIZE)(self._merge)

    def require_supported(self) -> None:
        unnormalised = f" {_NORMALISATION_PROBE}".replace(" ", _SPACE_MARK)
        if (
            len(self.byte_ids) != 256
            or self.library.normalize(_NORMALISATION_PROBE) != unnormalised
        ):
            raise ValueError(
                "The model must have byte fallback and a dummy prefix, and must not normalise text."
            )
        if any(re.search("[^ ] ", piece) for piece in self.ids) or not all(
            map(float.is_integer, self.costs.values())
        ):
            raise ValueError(
                "The model must be of the BPE type, with no piece that spans words."
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        words, first_word_idx = _split_before_spaces(texts)
        encoded = [self.word_ids(word) for word in to_python_strings(words.dictionary)]
        dictionary_ids = np.frombuffer(b"".join(encoded), np.int32)
        dictionary_lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // dictionary_ids.itemsize
        )
        codes = words.indices.to_numpy()
        lengths = dictionary_lengths[codes]
        flat_ids = dictionary_ids[
            concat_ranges(lengths_to_offsets(dictionary_lengths)[codes], lengths)
        ]
        offsets = lengths_to_offsets(lengths)[first_word_idx]
        for row in self._rows_to_check(len(texts)):
            if flat_ids[
                offsets[row] : offsets[row + 1]
            ].tolist() != self.library.encode(texts[row].as_py()):
                raise ValueError(
                    f"sentencepiece encodes this text differently: {texts[row].as_py()[:80]!r}"
                )
        return to_list_array(flat_ids, np.diff(offsets))

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids, lengths = flatten_list_array(ids)
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.spellings)),
            flat_ids,
            self.library.unk_id(),
        ).astype(np.int32)
        offsets = lengths_to_offsets(lengths)
        piece_bytes = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), self.spelling_table.take(flat_ids)
        )
        joined = pc.binary_join(piece_bytes, b"").to_pylist()
        rows_with_controls = set(
            parent_indices(lengths)[self.is_control[flat_ids]].tolist()
        )
        texts = []
        for row, text_bytes in enumerate(joined):
            row_ids = flat_ids[offsets[row] : offsets[row + 1]]
            if row in rows_with_controls:
                # Bytes separated by a control id do not combine into one character.
                runs = groupby((self.spellings[piece_id] for piece_id in row_ids), bool)
                text, row_ids = (
                    "".join(_decode_utf8(b"".join(run)) for _, run in runs),
                    row_ids[~self.is_control[row_ids]],
                )
            else:
                text = _decode_utf8(text_bytes)
            texts.append(
                text[1:] if len(row_ids) and self.starts_word[row_ids[0]] else text
            )
        for row in self._rows_to_check(len(texts)):
            if (
                texts[row]
                != self.library.decode(
                    [flat_ids[offsets[row] : offsets[row + 1]].tolist()], num_threads=1
                )[0]
            ):
                raise ValueError(
                    f"sentencepiece decodes this text differently: {texts[row][:80]!r}"
                )
        return pa.array(texts, pa.string())

    def _rows_to_check(self, n_rows: int) -> range:
        return range(0, n_rows, self.check_every) if self.check_every else range(0)

    def _merge(self, word: str) -> bytes:
        """BPE-encode a word as packed 32-bit ids.

        Symbols are indexed by start offset. A symbol's entry in `ends` is 0 once it is merged into its left neighbour.
        """
        get_cost, length = self.costs.get, len(word)
        ends = list(range(1, length + 1))
        prev_starts = list(range(-1, length - 1))
        heap = [
            (cost, start, start + 1, start + 2)
            for start in range(length - 1)
            if (cost := get_cost(word[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle] = end, 0
            if start and (cost := get_cost(word[prev_starts[start] : end])) is not None:
                heappush(heap, (cost, prev_starts[start], start, end))
            if end < length:
                prev_starts[end] = start
                if (cost := get_cost(word[start : ends[end]])) is not None:
                    heappush(heap, (cost, start, end, ends[end]))

        ids, start = array("i"), 0
        while start < length:
            symbol = word[start : ends[start]]
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids.extend(self.byte_ids[byte] for byte in symbol.encode())
            start = ends[start]
        return ids.tobytes()


def _split_before_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prefix each text with a space and split before every run of spaces. Also return each text's first word index."""
    prefixed = [
        f" {text}".replace(_SPACE_MARK, " ").encode() if text else b""
        for text in to_python_strings(texts)
    ]
    joined = b"".join(prefixed)
    text_offsets = lengths_to_offsets(np.array([len(text) for text in prefixed]))
    is_space = np.frombuffer(joined, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(joined)
    )
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
