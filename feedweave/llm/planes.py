"""Compact bytes for arrays that tasks exchange."""

from __future__ import annotations

import numpy as np
import zstandard


def squeeze(values: np.ndarray) -> bytes:
    """Store an array byte by byte: first the lowest byte of all values, then
    the next one.  High bytes are mostly equal, so they compress to nothing."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def restore(data: bytes, kind: np.dtype | type) -> np.ndarray:
    """The array that ``squeeze`` stored."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)
