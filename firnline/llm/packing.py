"""Pack arrays of counts, ids and probabilities into one binary value.

Shuffling one row per n-gram costs about 30 bytes each. Packed together, the same n-grams cost 2 to 5 bytes each.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard

# Per-array header: length and bytes per integer (0 for doubles).
_HEADER = "<qB"
_HEADER_BYTES = struct.calcsize(_HEADER)


def pack(*arrays: np.ndarray) -> bytes:
    """Compress arrays of non-negative integers or of doubles. Integers are split into byte planes first."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = []
    for values in arrays:
        if values.dtype.kind == "f":
            width = 0
            planes = [values.astype("<f8", copy=False)]
        else:
            width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
            planes = (
                np.ascontiguousarray(values, "<i8")
                .view(np.uint8)
                .reshape(-1, 8)
                .T[:width]
            )
        parts.append(compressor.compress(struct.pack(_HEADER, len(values), width)))
        for plane in planes:
            parts += compressor.compress(np.ascontiguousarray(plane)), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, compressor.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of `pack` into arrays of 64-bit integers and doubles."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    arrays, offset = [], 0
    while offset < len(data):
        length, width = struct.unpack_from(_HEADER, data, offset)
        payload = np.frombuffer(
            data, np.uint8, length * (width or 8), offset + _HEADER_BYTES
        )
        offset += _HEADER_BYTES + len(payload)
        if width:
            values = np.zeros(length, "<i8")
            for byte_idx, plane in enumerate(payload.reshape(width, length)):
                values.view(np.uint8)[byte_idx::8] = plane
        else:
            values = payload.copy().view("<f8")
        arrays.append(values)
    return arrays
