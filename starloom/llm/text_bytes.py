"""Whole batches of texts as one array of bytes with the borders of the texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts behind each other, and their borders, one more than texts. NULL is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    borders = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    codes = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return codes[borders[0] : borders[-1]], borders - borders[0]


def texts_of(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    """The inverse of ``text_bytes``."""
    return pa.Array.from_buffers(pa.large_string(), len(borders) - 1, [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())
