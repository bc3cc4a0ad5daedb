"""Words, shingles and 64-bit shingle hashes of UTF-8 texts."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                         0x27D4EB2F165667C5, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                         0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], dtype=np.uint64)


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case; other letters stay as they are."""
    return text.lower().split() if text else []


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order, by sorting, which is quicker than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_hashes(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles.

    A text with fewer words gives its whole word sequence as one shingle; a
    text without words gives none.
    """
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxh64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    last = len(words) - size + 1
    total = np.zeros(last, np.uint64)
    for k in range(size):
        total += mix(hashes[k:k + last] + _MULTIPLIERS[k]) * _MULTIPLIERS[k]
    return distinct(mix(total))
