"""Sets of hashed word shingles, computed on whole batches with numpy."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
# Bytes that are hashed together; one longer text is hashed in one piece.
_CHUNK = 1 << 18

_rng = np.random.default_rng(20)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = np.zeros(0, np.uint64)
_inverses = np.zeros(0, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2^64, and of its inverse."""
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, _CHUNK + 1)
        _powers, _inverses = (
            np.cumprod(np.full(size, base % (1 << 64), np.uint64), dtype=np.uint64)
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        )
    return _powers, _inverses


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the start of every word; words end at ASCII white space."""
    codes = np.frombuffer(data, np.uint8)
    space = np.concatenate([[True], _IS_SPACE[codes], [True]])
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:])
    powers, inverses = _power_tables(len(codes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[codes] * powers[: len(codes)], dtype=np.uint64)])
    return _mix((sums[ends] - sums[starts]) * inverses[starts]), starts


def _sets(data: bytes, borders: np.ndarray) -> list[np.ndarray]:
    words, starts = _word_hashes(data)
    firsts = np.searchsorted(starts, borders)
    rolled = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = rolled * _GOLDEN + words[k : k + len(rolled)]
    rolled = _mix(rolled)
    out = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(rolled[a : b - SHINGLE_WORDS + 1]))
        elif b > a:
            value = np.full(1, b - a, np.uint64)
            for word in words[a:b]:
                value = _mix(value * _GOLDEN + word)
            out.append(value)
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes.

    A-Z is lower-cased and words are separated by ASCII white space. A text
    with fewer than five words has its whole sequence as the only shingle, and
    one without words an empty set.
    """
    out: list[np.ndarray] = []
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode().lower() + b" "
        if chunk and size + len(data) > _CHUNK:
            out += _sets(b"".join(chunk), np.cumsum([0, *map(len, chunk)]))
            chunk, size = [], 0
        chunk.append(data)
        size += len(data)
    if chunk:
        out += _sets(b"".join(chunk), np.cumsum([0, *map(len, chunk)]))
    return out
