"""Hashed byte n-grams of a text, computed for all positions at once."""

from __future__ import annotations

import numpy as np

_MIX = np.uint32(0x9E3779B1)
_STEP = np.uint32(0x01000193)


def _hashed(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Bucket (0 .. 2**bits - 1) of the ``size`` bytes starting at each position."""
    n = len(data) - size + 1
    h = np.full(n, size, dtype=np.uint32)
    for k in range(size):
        h *= _STEP
        h ^= data[k:k + n]
    h ^= h >> np.uint32(15)
    h *= _MIX
    return h >> np.uint32(32 - bits)


def byte_grams(text: str | None, size: int, bits: int) -> np.ndarray:
    """Buckets of every ``size``-byte gram of the UTF-8 text, one per position, repeats included."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    return _hashed(data, size, bits) if len(data) >= size else np.empty(0, dtype=np.uint32)


def subword_grams(text: str | None, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Buckets of the grams lying inside words, A-Z lower-cased.

    White space may stand only at a gram's first or last byte, where it marks the word's edge, so
    ``the`` at a word's start and in its middle are different grams.
    """
    raw = b" " + (text or "").encode("utf-8", "replace").lower() + b" "
    data = np.frombuffer(raw, dtype=np.uint8)
    space = data <= 32
    data = np.where(space, 32, data).astype(np.uint32)
    before = np.concatenate(([0], np.cumsum(space, dtype=np.int32)))
    found = []
    for size in sizes:
        if len(data) < size:
            continue
        n = len(data) - size + 1
        inner = before[size - 1:size - 1 + n] - before[1:1 + n]
        found.append(_hashed(data, size, bits)[inner == 0])
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint32)
