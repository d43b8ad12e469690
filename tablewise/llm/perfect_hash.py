"""Minimal perfect hashing in NumPy of keys made of one or more 64-bit numbers.

Level by level, keys are hashed into a bit array with two bits a key; a key
alone in its place keeps it, and the others go to the next level. The number
of set bits before a key's place is its index, so an array of n entries holds
the values of n keys, at about four bits a key for the hash itself.
"""

from __future__ import annotations

import numpy as np

_LEVELS = 48


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    x = np.full(len(keys), (0x9E3779B97F4A7C15 * (level + 1)) % 2 ** 64, np.uint64)
    for column in keys.reshape(len(keys), -1).T:
        x = x + column
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x = x ^ (x >> np.uint64(31))
    return (x % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Sizes of the levels and their packed bits for different ``keys``."""
    sizes, bits = [], []
    for level in range(_LEVELS):
        if not len(keys):
            break
        size = 2 * len(keys)
        at = _place(keys, level, size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        keys = keys[~alone[at]]
    if len(keys):
        raise ValueError("keys must be different")
    packed = np.packbits(np.concatenate(bits)) if bits else np.zeros(0, np.uint8)
    return np.array(sizes, np.int64), packed.tobytes()


class PerfectHash:
    """Maps each key it was built from to its own index below their number;
    other keys get -1 or the index of some key."""

    def __init__(self, sizes: np.ndarray, packed: bytes):
        self.sizes = [int(n) for n in sizes]
        self.bits = np.unpackbits(np.frombuffer(packed, np.uint8))[:sum(self.sizes)].astype(bool)
        self.before = np.cumsum(self.bits) - self.bits

    def index(self, keys: np.ndarray) -> np.ndarray:
        found, open_, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + _place(keys[open_], level, size)
            hit = self.bits[at]
            found[open_[hit]] = self.before[at[hit]]
            open_ = open_[~hit]
            start += size
        return found
