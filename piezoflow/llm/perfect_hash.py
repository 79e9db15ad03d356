"""Minimal perfect hashing: n distinct keys get the slots 0 to n-1."""

from __future__ import annotations

import numpy as np

from piezoflow.llm.words import mix

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class PerfectHash:
    """Slots for distinct keys of one or more 64-bit parts (one row per key).

    At every level the keys that fall on a place of their own take it, the others go
    on to the next level. Keys are stored by slot, so keys outside the table are
    told apart instead of being given someone else's slot.
    """

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys, np.uint64)
        keys = keys if keys.ndim == 2 else keys[:, None]
        self._levels: list[np.ndarray] = []  # slot of each place, -1 where several keys or none fell
        rest, taken = keys, 0
        while len(rest):
            places = self._places(rest, len(self._levels), len(rest) + len(rest) // 2 + 8)
            alone = np.bincount(places, minlength=len(rest) + len(rest) // 2 + 8) == 1
            self._levels.append(np.where(alone, np.cumsum(alone) - 1 + taken, -1))
            taken += int(alone.sum())
            rest = rest[~alone[places]]
        self.keys = np.empty_like(keys)
        self.keys[self._search(keys)] = keys

    def __len__(self) -> int:
        return len(self.keys)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        found = np.full(len(keys), level + 1, np.uint64)
        for part in keys.T:
            found = mix(found * _SPREAD + part)
        return (found % np.uint64(size)).astype(np.int64)

    def _search(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        open_ = np.arange(len(keys))
        for level, slot_of in enumerate(self._levels):
            slots[open_] = slot_of[self._places(keys[open_], level, len(slot_of))]
            open_ = open_[slots[open_] < 0]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for a key that is not in the table."""
        keys = np.asarray(keys, np.uint64).reshape(len(keys), self.keys.shape[1])
        slots = self._search(keys)
        known = slots >= 0
        known[known] = (self.keys[slots[known]] == keys[known]).all(axis=1)
        return np.where(known, slots, -1)
