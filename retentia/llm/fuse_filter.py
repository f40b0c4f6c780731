"""Binary fuse filters (Graf and Lemire, 2022): static membership filters for 64-bit keys at about nine bits per key.

Each key hashes to three slots in consecutive segments of a byte array, filled so that they XOR to the key's
fingerprint. There are no false negatives, and the false positive rate is 1/256.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from retentia.llm.batches import mix64

_ARITY = 3
_MAX_SEGMENT_BITS = 16


class FuseFilter(NamedTuple):
    """A filter's slot array, in segments of ``2 ** segment_bits``, and the hash seed it was built with."""

    seed: int
    segment_bits: int
    slots: bytes

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely not in the set."""
        slot_indices, fingerprints = _hash_keys(
            keys, self.seed, self.segment_bits, len(self.slots)
        )
        return (
            np.bitwise_xor.reduce(
                np.frombuffer(self.slots, np.uint8)[slot_indices], axis=1
            )
            == fingerprints
        )


def build_filter(keys: np.ndarray) -> FuseFilter:
    """Build a filter from a non-empty array of 64-bit keys. Order and duplicates do not affect the result."""
    keys = np.unique(keys)
    # Segment length and load factor follow the paper's formulas for arity 3.
    log_size = math.log(max(len(keys), 2))
    segment_bits = min(int(log_size / math.log(3.33) + 2.25), _MAX_SEGMENT_BITS)
    capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
    n_segments = max(math.ceil(capacity / 2**segment_bits), _ARITY)
    for seed in count():
        slots = np.zeros((n_segments + seed // 4) << segment_bits, np.uint8)
        slot_indices, fingerprints = _hash_keys(keys, seed, segment_bits, len(slots))
        peel_rounds = _peel(slot_indices, len(slots))
        if sum(len(key_indices) for key_indices, _ in peel_rounds) == len(keys):
            for key_indices, assigned_slots in reversed(peel_rounds):
                slots[assigned_slots] = fingerprints[
                    key_indices
                ] ^ np.bitwise_xor.reduce(slots[slot_indices[key_indices]], axis=1)
            return FuseFilter(seed, segment_bits, slots.tobytes())


def _hash_keys(
    keys: np.ndarray, seed: int, segment_bits: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the three slot indices and the fingerprint of each key."""
    first_hash = mix64(mix64(keys.astype(np.uint64)) + np.uint64(seed))
    second_hash = mix64(first_hash)
    start_segment = first_hash % np.uint64((n_slots >> segment_bits) - _ARITY + 1)
    segment_offsets = np.arange(_ARITY, dtype=np.uint64)
    slot_offsets = (
        second_hash[:, None] >> (segment_offsets * _MAX_SEGMENT_BITS)
    ) & np.uint64(2**segment_bits - 1)
    return (
        ((start_segment[:, None] + segment_offsets) << segment_bits) | slot_offsets
    ).astype(np.int64), (second_hash >> 56).astype(np.uint8)


def _peel(
    slot_indices: np.ndarray, n_slots: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively remove keys that occupy a singleton slot. Return the key indices and those slots for each round."""
    slot_counts = np.bincount(slot_indices.ravel(), minlength=n_slots)
    key_index_sums = np.zeros(n_slots, np.int64)
    np.add.at(
        key_index_sums,
        slot_indices.ravel(),
        np.arange(len(slot_indices)).repeat(_ARITY),
    )
    peel_rounds = []
    singleton_slots = np.flatnonzero(slot_counts == 1)
    while len(singleton_slots):
        key_indices, first_occurrences = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        peel_rounds.append((key_indices, singleton_slots[first_occurrences]))
        freed_slots = slot_indices[key_indices].ravel()
        np.subtract.at(slot_counts, freed_slots, 1)
        np.subtract.at(key_index_sums, freed_slots, key_indices.repeat(_ARITY))
        singleton_slots = freed_slots[slot_counts[freed_slots] == 1]
    return peel_rounds
