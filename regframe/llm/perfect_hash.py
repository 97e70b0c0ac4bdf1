"""Minimal perfect hashing of 64-bit keys: n distinct keys get the numbers 0 to n - 1.

Keys are thrown into a row of slots. Those alone in their slot stay there, and the others are
thrown again, with another hash, into a further row, until every key has a slot. A key's number
is how many taken slots lie before its own.
"""

from __future__ import annotations

import numpy as np

#: Slots for each key that is thrown.
ROOM = 2


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread unsigned 64-bit hash of each key."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers for the keys it was made of; ``sizes`` and ``taken`` are all that it needs."""

    def __init__(self, sizes: np.ndarray, taken: np.ndarray) -> None:
        self.sizes = np.asarray(sizes, dtype=np.int64)
        self.taken = taken
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.before = np.cumsum(taken, dtype=np.int32) - taken

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """A hash of distinct keys."""
        if len(np.unique(keys)) != len(keys):
            raise ValueError("keys repeat")
        sizes, rows = [], []
        while len(keys):
            sizes.append(ROOM * len(keys))
            slot = (mixed(keys, len(sizes)) % np.uint64(sizes[-1])).astype(np.int64)
            alone = np.bincount(slot, minlength=sizes[-1]) == 1
            rows.append(alone)
            keys = keys[~alone[slot]]
        return cls(np.array(sizes, dtype=np.int64), np.concatenate(rows) if rows else np.zeros(0, bool))

    def __len__(self) -> int:
        return int(self.taken.sum())

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number. A key that the hash wasn't made of gets any number, or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for row, (size, start) in enumerate(zip(self.sizes.tolist(), self.starts.tolist(), strict=True)):
            if not len(left):
                break
            slot = start + (mixed(keys[left], row + 1) % np.uint64(size)).astype(np.int64)
            here = self.taken[slot]
            out[left[here]] = self.before[slot[here]]
            left = left[~here]
        return out
