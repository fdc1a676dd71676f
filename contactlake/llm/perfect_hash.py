"""A minimal perfect hash function for 128-bit keys, using about three bits per key.

See Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017). Keys are hashed into a
bit array. Keys without a collision set their bit, and colliding keys are rehashed at the next level. A key's slot is
the rank of its bit, i.e. the number of set bits before it.
"""

from collections.abc import Sequence

import numpy as np

from contactlake.llm.arrays import lengths_to_offsets, splitmix64

_WORD_BITS = 64
_KEYS_PER_WORD = 32


class PerfectHash:
    """Maps each of `n` keys, given as rows of two unsigned 64-bit integers, to a unique slot below `n`."""

    def __init__(self, levels: Sequence[bytes]):
        self.levels = list(levels)
        self._words = np.frombuffer(b"".join(levels), "<u8")
        self._level_starts = lengths_to_offsets(
            [8 * len(level) for level in levels]
        ).tolist()
        self._bits_before = lengths_to_offsets(np.bitwise_count(self._words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash function for the given keys, which must be distinct."""
        levels = []
        while len(keys):
            n_bits = _WORD_BITS * -(-len(keys) // _KEYS_PER_WORD)
            positions = _places(keys, len(levels), n_bits)
            collision_free = np.bincount(positions, minlength=n_bits) == 1
            if not collision_free.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("keys must be distinct")
            levels.append(np.packbits(collision_free, bitorder="little").tobytes())
            keys = keys[~collision_free[positions]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, start in enumerate(self._level_starts[:-1]):
            positions = start + _places(
                keys[pending], level, self._level_starts[level + 1] - start
            )
            word_idx = positions // _WORD_BITS
            mask = np.uint64(1) << (positions % _WORD_BITS).astype(np.uint64)
            found = (self._words[word_idx] & mask) != 0
            word_idx, mask = word_idx[found], mask[found]
            slots[pending[found]] = self._bits_before[word_idx] + np.bitwise_count(
                self._words[word_idx] & (mask - 1)
            )
            pending = pending[~found]
        return slots


def _places(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (splitmix64(keys[:, 0] ^ splitmix64(keys[:, 1] + level)) % n_bits).astype(
        np.int64
    )
