"""64-bit hashes of all words in a batch of texts, without a Python string per word."""

from __future__ import annotations

import numpy as np

_BASE = 0x5851F42D4C957F2D
# Bytes hashed at once; only a single longer word takes more.
WINDOW = 1 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
SPACES = _SPACES
# Everything in ASCII but letters and digits.
PUNCTUATION = np.array([code < 0x80 and not chr(code).isalnum() for code in range(256)])

_values = np.random.default_rng(21).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_values[ord("A") : ord("Z") + 1] = _values[ord("a") : ord("z") + 1]
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2^64, and of its inverse; those of a full window are kept."""
    if size > WINDOW + 1 or WINDOW not in _powers:
        tables = tuple(
            np.cumprod(np.full(max(size, WINDOW + 1), base % (1 << 64), np.uint64), dtype=np.uint64)
            for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        if size > WINDOW + 1:
            return tables
        _powers[WINDOW] = tables
    return _powers[WINDOW]


def word_hashes(data: np.ndarray, borders: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and the number of words before each border.

    ``data`` and ``borders`` are those of ``text_bytes``. Words are the longest
    runs of bytes that are no ``separators``; they end with their text. A-Z
    counts as a-z.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separators[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[borders] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (cut | ~before))
    ends = np.flatnonzero(before & (cut | ~inside))
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + WINDOW, side="right")))
        part = data[origin : ends[last - 1]]
        powers, inverses = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_values[part] * powers[: len(part)], out=sums[1:])
        a, b = starts[first:last] - origin, ends[first:last] - origin
        hashes[first:last] = mix((sums[b] - sums[a]) * inverses[a])
        first = last
    return hashes, np.searchsorted(starts, borders)
