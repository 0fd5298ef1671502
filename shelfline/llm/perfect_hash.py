"""A minimal perfect hash function for 128-bit keys, using about three bits per key.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017). Each level is a
bit array. A key that hashes to a position without a collision sets that bit, and colliding keys move on to the next
level. A key's slot is the rank of its bit: the number of set bits before it.
"""

from collections.abc import Sequence

import numpy as np

from shelfline.llm.arrays import lengths_to_offsets, mix64

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps the n keys it was built from onto slots 0 to n - 1. Each key is a row of two uint64 values."""

    def __init__(self, bits: bytes, level_sizes: Sequence[int]):
        self.bits = bits
        self.level_sizes = list(level_sizes)
        self._words = np.frombuffer(bits, "<u8")
        self._set_before = lengths_to_offsets(np.bitwise_count(self._words))

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for `keys`, which must be distinct."""
        levels = []
        while len(keys):
            size = 64 * (len(keys) * _BITS_PER_KEY // 64 + 1)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            b"".join(np.packbits(level, bitorder="little") for level in levels),
            [*map(len, levels)],
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the original set maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (size, level_offset) in enumerate(
            zip(self.level_sizes, lengths_to_offsets(self.level_sizes))
        ):
            if not len(unresolved):
                break
            positions = level_offset + _hash_positions(keys[unresolved], level, size)
            prefix_bits = self._words[positions >> 6] << (~positions & 63).view(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            slots[unresolved[is_set]] = (
                self._set_before[positions >> 6] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            unresolved = unresolved[~is_set]
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(keys[:, 0] + mix64(keys[:, 1] + level)) % size).view(np.int64)
