"""Hashed word shingles of a text."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd multipliers, one for each word of a shingle; longer shingles reuse them in turn.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xA0761D6478BD642F], dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``width``-word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of fewer words
    has one shingle of all of them; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    w = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(width, len(w))
    n = len(w) - width + 1
    h = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        h = (h ^ w[k:k + n]) * _PLACES[k % len(_PLACES)]
        h ^= h >> np.uint64(29)
    h = np.sort(mixed(h))
    return h[np.concatenate(([True], h[1:] != h[:-1]))]
