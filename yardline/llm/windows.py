"""Hashes of the word windows of a text, as numpy arrays."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20240229)
BYTE_VALUE = _random.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
_powers = np.cumprod(np.full(1 << 12, STEP))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word (none of them empty)."""
    global _powers
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(starts, lengths)
    if (longest := int(lengths.max())) > len(_powers):
        _powers = np.cumprod(np.full(2 * longest, STEP))
    return mixed(np.add.reduceat(BYTE_VALUE[np.frombuffer(b"".join(words), np.uint8)] * _powers[place], starts))


def window_hashes(words: list[bytes], width: int) -> np.ndarray:
    """A hash of every `width` consecutive words; none if there are fewer."""
    n = len(words) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    of_word, total = word_hashes(words), np.zeros(n, np.uint64)
    for k in range(width):
        total = total * STEP + of_word[k : k + n]
    return mixed(total)
