"""Hashes of the words of a text and of its word n-grams, in NumPy.

A word is a maximal run of characters other than space, tab, newline,
vertical tab, form feed and carriage return.  Hashes have 64 bits, so two
different words or n-grams practically never share one.
"""

from __future__ import annotations

import numpy as np

_SEED = np.random.default_rng(20240116)
_CODES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers = np.ones((2, 1), np.uint64)


def _powers_up_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, 1 << (n - 1).bit_length()), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _BASE_INVERSE
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits look random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in UTF-8 bytes."""
    edge = np.ones(len(raw) + 2, bool)
    edge[1:-1] = _IS_SPACE[raw]
    turns = np.flatnonzero(edge[1:] != edge[:-1])
    return turns[::2], turns[1::2]


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash for each word; ``lower`` takes A-Z as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers = _powers_up_to(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[raw] * powers[0, :len(raw)], out=total[1:])
    return mix((total[ends] - total[starts]) * powers[1, starts] + (ends - starts).astype(np.uint64))


def window_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` bytes; none if there are fewer."""
    count = max(0, len(raw) - length + 1)
    powers = _powers_up_to(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODES[raw] * powers[0, :len(raw)], out=total[1:])
    return mix((total[length:] - total[:count]) * powers[1, :count]) if count else total[:0]


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words; none if there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = words[:count].copy()
    for k in range(1, n):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[k:k + count]
    return mix(out)


def shingle_set(text: bytes, n: int) -> np.ndarray:
    """The sorted distinct hashes of a text's lower-cased ``n``-word shingles.

    A text with fewer words has its whole word sequence as its only shingle;
    one without words has none.
    """
    raw = np.frombuffer(text, np.uint8)
    words = word_hashes(raw, *word_spans(raw), lower=True)
    if not len(words):
        return words
    return np.unique(ngram_hashes(words, min(n, len(words))))
