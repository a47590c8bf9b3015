"""Minimal perfect hashing: map n distinct keys to slots 0 to n - 1 using a few bits per key.

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into the next, smaller array. A key's slot is its rank: the number of set bits before its
own (Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets").
"""

from dataclasses import dataclass

import numpy as np

from kioskledger.llm.arrays import combine_hashes, group_offsets

BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash over integer keys.

    ``words`` holds the concatenated bit arrays, ``bounds`` their bit offsets, and ``keys`` the keys
    in slot order.
    """

    words: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a hash from integer keys. Order and duplicates do not affect the result."""
        remaining = np.unique(keys).astype(np.int64)
        levels = [np.zeros(0, bool)]
        keys_by_level = [remaining[:0]]
        while len(remaining):
            num_bits = -(-BITS_PER_KEY * len(remaining) // 64) * 64
            positions = _hash_to_slots(remaining, len(levels), num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            collision_free = levels[-1][positions]
            keys_by_level.append(
                remaining[collision_free][np.argsort(positions[collision_free])]
            )
            remaining = remaining[~collision_free]
        words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(
            words,
            group_offsets([len(level) for level in levels[1:]]),
            np.concatenate(keys_by_level),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or -1 for unknown keys.

        An unknown key can also hash to a set bit, so hits are verified against the stored keys.
        """
        word_ranks = group_offsets(np.bitwise_count(self.words))
        slots = np.full(len(keys), -1)
        pending_idx = np.arange(len(keys))
        for level, (offset, num_bits) in enumerate(
            zip(self.bounds, np.diff(self.bounds)), 1
        ):
            word_idx, bit_idx = np.divmod(
                offset + _hash_to_slots(keys[pending_idx], level, num_bits), 64
            )
            prefix_bits = self.words[word_idx] << (63 - bit_idx).view(np.uint64)
            is_hit = prefix_bits >= 2**63
            slots[pending_idx[is_hit]] = (
                word_ranks[word_idx] + np.bitwise_count(prefix_bits) - 1
            )[is_hit]
            pending_idx = pending_idx[~is_hit]
        hit_idx = np.flatnonzero(slots >= 0)
        slots[hit_idx[self.keys[slots[hit_idx]] != keys[hit_idx]]] = -1
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (
        combine_hashes(combine_hashes(np.uint64(0), level), keys) % np.uint64(num_bits)
    ).view(np.int64)
