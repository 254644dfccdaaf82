"""A hash table from 64-bit keys to integers or floats whose lookups take whole numpy arrays."""

from __future__ import annotations

import numpy as np

_FREE = np.uint64(0xFFFFFFFFFFFFFFFF)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class LongMap:
    """Open addressing at a load of a half at most.  Keys are unsigned and below ``2**64 - 1``."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._load(np.asarray(keys, dtype=np.uint64), np.asarray(values))

    def _load(self, keys: np.ndarray, values: np.ndarray) -> None:
        bits = max(4, int(2 * max(len(keys), 1) - 1).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self._keys = np.full(1 << bits, _FREE, dtype=np.uint64)
        self._values = np.zeros(1 << bits, dtype=values.dtype)
        self._count = 0
        self._put(keys, values)

    def _put(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._count += len(keys)
        slots = ((keys * _SPREAD) >> self._shift).astype(np.int64)
        while len(keys):
            free = self._keys[slots] == _FREE
            self._keys[slots[free]] = keys[free]  # of several keys for one slot, the last one stays
            done = self._keys[slots] == keys
            self._values[slots[done]] = values[done]
            keys, values, slots = keys[~done], values[~done], (slots[~done] + 1) & self._mask

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add keys that the table does not hold yet."""
        if 2 * (self._count + len(keys)) > len(self._keys):
            held = self._keys != _FREE
            self._load(np.concatenate([self._keys[held], keys]), np.concatenate([self._values[held], values]))
        else:
            self._put(np.asarray(keys, dtype=np.uint64), np.asarray(values, dtype=self._values.dtype))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """The value of each key, or ``default``."""
        slots = ((keys * _SPREAD) >> self._shift).astype(np.int64)
        found = self._keys[slots]
        values = np.where(found == keys, self._values[slots], self._values.dtype.type(default))
        left = np.flatnonzero((found != keys) & (found != _FREE))
        while len(left):
            slots_left = (slots[left] + 1) & self._mask
            slots[left] = slots_left
            found = self._keys[slots_left]
            hit = found == keys[left]
            values[left[hit]] = self._values[slots_left[hit]]
            left = left[~hit & (found != _FREE)]
        return values
