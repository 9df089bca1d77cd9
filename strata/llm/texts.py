"""Texts of an Arrow batch as one byte array, for vectorised work inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets between them; NULL is empty."""
    plain = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = plain.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(plain) + 1, plain.offset * 8)
    size = int(bounds[-1] - bounds[0])
    found = np.frombuffer(data, np.uint8, size, int(bounds[0])) if size else np.zeros(0, np.uint8)
    return found, bounds - bounds[0]


def pieces(bounds: np.ndarray, size: int):
    """Cut texts into runs of at most ``size`` bytes: (first byte, last byte, text numbers, their starts in the run)."""
    total = int(bounds[-1])
    for low in range(0, total, size):
        high = min(low + size, total)
        first = int(np.searchsorted(bounds, low, "right")) - 1
        last = int(np.searchsorted(bounds, high, "left"))
        numbers = np.arange(first, last)
        numbers = numbers[bounds[first + 1 : last + 1] > bounds[first:last]]
        yield low, high, numbers, np.maximum(bounds[numbers], low) - low
