"""Vectorized lookup of 64-bit keys within a task."""

from __future__ import annotations

import numpy as np

_HASH_MULTIPLIER = 0xBF58476D1CE4E5B9
_KEYS_PER_BATCH = 1 << 17


class KeyIndex:
    """A hash index that maps distinct keys to their array indices.

    Most keys have no collision and are found with two array reads, whose memory latencies overlap.
    Only keys displaced by a collision fall through to a sparser overflow index.
    """

    def __init__(self, keys: np.ndarray, level: int = 1) -> None:
        bits = ((3 if level == 1 else 16) * len(keys) + 1).bit_length()
        self._factor = np.uint64(pow(_HASH_MULTIPLIER, level, 1 << 64))
        self._keys = keys
        self._shift = np.uint64(64 - bits)
        # Each slot stores its key's index shifted left by one. The low bit flags a collision.
        self._table = np.zeros(1 << bits, np.int32)
        slots = self._slots(keys)
        entries = np.arange(0, 2 * len(keys), 2, np.int32)
        self._table[slots] = entries
        overflow = np.flatnonzero(self._table.take(slots) != entries)
        self._table[slots[overflow]] |= 1
        self._others = KeyIndex(keys[overflow], level + 1) if len(overflow) else None
        self._other_places = np.append(overflow, -1)

    def find(self, lookup_keys: np.ndarray) -> np.ndarray:
        """Return the index of each lookup key, or -1 if it is not found."""
        if not len(self._keys):
            return np.full(len(lookup_keys), -1)
        if len(lookup_keys) > _KEYS_PER_BATCH:
            indices = np.empty(len(lookup_keys), np.intp)
            for start in range(0, len(lookup_keys), _KEYS_PER_BATCH):
                batch = slice(start, start + _KEYS_PER_BATCH)
                indices[batch] = self.find(lookup_keys[batch])
            return indices
        entries = self._table.take(self._slots(lookup_keys), mode="wrap")
        indices = (entries >> 1).astype(np.intp)
        is_miss = self._keys.take(indices, mode="wrap") != lookup_keys
        indices |= -is_miss.view(np.int8)
        if (overflow := np.flatnonzero(is_miss & (entries & 1 == 1))).size:
            indices[overflow] = self._other_places[
                self._others.find(lookup_keys[overflow])
            ]
        return indices

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = keys * self._factor
        slots >>= self._shift
        return slots.view(np.int64)
