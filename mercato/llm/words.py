"""Words and word shingles, as every text operator here counts them.

A word is a run of characters other than the space and the control characters
from tab to carriage return; only A-Z are lower-cased. On UTF-8 bytes that is
what ``bytes.lower`` and ``bytes.split`` do, so text is handled as bytes.
"""

from __future__ import annotations

import numpy as np
import xxhash

WORD = r"[^\x20\x09-\x0D]+"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; none for a null text."""
    return text.lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A stable 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the murmur3 finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``width``-word shingles.

    A shorter text is one shingle, its whole word sequence; a text without
    words has none.
    """
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    h = word_hashes(words)
    span = min(width, len(h))
    n = len(h) - span + 1
    acc = np.full(n, span, np.uint64)
    for i in range(span):
        acc = mix(acc * _ODD + h[i:i + n])
    return np.unique(acc)
