"""Vectorized bulk lookup of integer keys in a fixed key set."""

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class VectorizedHashTable:
    """Linear-probing hash table that probes all keys at once so their cache misses overlap."""

    def __init__(self, keys: np.ndarray):
        self._absent = len(keys)
        self._keys = np.append(keys, 0)
        self._bits = (4 * len(keys) + 1).bit_length()
        self._places = np.full(1 << self._bits, self._absent, np.int32)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while len(pending):
            is_empty = self._places[slots] == self._absent
            self._places[slots[is_empty]] = pending[is_empty]
            collided = self._places[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._places)

    def places_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the original key array, or that array's length if missing."""
        slots = self._first_slots(keys)
        indices = self._places[slots]
        pending = np.flatnonzero(self._holds_another(indices, keys))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._places)
            indices[pending] = self._places[slots[pending]]
            pending = pending[self._holds_another(indices[pending], keys[pending])]
        return indices

    def _holds_another(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return (self._keys[indices] != keys) & (indices != self._absent)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _MULTIPLIER >> np.uint64(64 - self._bits)).view(
            np.int64
        )
