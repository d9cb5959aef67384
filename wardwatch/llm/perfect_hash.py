"""Minimal perfect hashing: a slot from 0 to n - 1 for each of n distinct 64-bit keys.

Keys are thrown at a row of bits; those that fall on a bit alone keep it, the
others are thrown again at the next, smaller row.  The slot of a key is the
number of bits set before its own.  Keys outside the set can meet a set bit too,
so every slot stores its key, and a look-up compares it.
"""

from __future__ import annotations

import numpy as np

from wardwatch.llm.word_hashes import mix

BITS_PER_KEY = 1.5


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(keys + seed) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Slots of distinct unsigned 64-bit keys; ``keys`` holds them in slot order."""

    def __init__(self, keys: np.ndarray):
        rows, left = [], keys
        while len(left):
            size = int(len(left) * BITS_PER_KEY) + 1
            place = _places(left, len(rows), size)
            alone = np.bincount(place, minlength=size) == 1
            rows.append(alone)
            left = left[~alone[place]]
        self._sizes = [len(row) for row in rows]
        bits = np.concatenate([np.zeros(0, bool), *rows])
        self._slot_of_bit = np.where(bits, np.cumsum(bits) - 1, -1).astype(np.int32)
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._unverified(keys)] = keys

    def __len__(self) -> int:
        return len(self.keys)

    def _unverified(self, keys: np.ndarray) -> np.ndarray:
        """The slot that each key would have if it's in the set."""
        slots, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self._sizes):
            slots[left] = self._slot_of_bit[start + _places(keys[left], level, size)]
            left = left[slots[left] < 0]
            start += size
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys outside the set."""
        slots = self._unverified(keys)
        if len(self.keys):
            slots[self.keys[slots] != keys] = -1
        return slots
