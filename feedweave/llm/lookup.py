"""A read-only hash table from 64-bit integers to integers, in NumPy."""

from __future__ import annotations

import numpy as np


class IntTable:
    """Looks up whole arrays of keys; at most an eighth of its slots is used,
    so nearly every key is found or missed at the first slot."""

    def __init__(self, items: dict[int, int], missing: int) -> None:
        self.bits = max(8, (8 * len(items)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, missing, np.int32)
        keys = np.fromiter(items.keys(), np.int64, len(items))
        values = np.fromiter(items.values(), np.int64, len(items))
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            first = np.zeros(len(keys), bool)
            first[np.unique(slots, return_index=True)[1]] = True
            put = free & first
            self.keys[slots[put]], self.values[slots[put]] = keys[put], values[put]
            keys, values, slots = keys[~put], values[~put], (slots[~put] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or the missing value."""
        slots = self._slots(keys)
        held = self.keys[slots]
        other = np.flatnonzero((held != keys) & (held != -1))
        while len(other):
            slots[other] = (slots[other] + 1) & (len(self.keys) - 1)
            held = self.keys[slots[other]]
            other = other[(held != keys[other]) & (held != -1)]
        return self.values[slots]
