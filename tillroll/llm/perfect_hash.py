"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, ESA 2009)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import count_values, mix64, run_offsets
from tillroll.llm.words import hash_strings

_SEED_BATCH_SIZE = 16


class PerfectHash:
    """Maps n distinct byte strings onto n slots without collisions, so a lookup is one probe and one comparison.

    Keys are hashed into buckets. Each bucket stores the seed that maps its keys to free slots, or,
    if it has a single key, the bitwise complement of that key's slot.
    """

    def __init__(self, keys: pa.Array):
        hashes = hash_strings(keys)
        if not len(keys) or len(count_values(hashes)[0]) < len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self.seeds = _find_seeds(hashes)
        self.index_in_slot = np.argsort(self.slots(keys))
        self.key_in_slot = keys.take(self.index_in_slot)

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return the slot of each string. A string that is not a key maps to an arbitrary key's slot."""
        hashes = hash_strings(strings)
        seeds = self.seeds[hashes % np.uint64(len(self.seeds))]
        return np.where(
            seeds < 0, ~seeds, _compute_slots(hashes, seeds, len(self.seeds))
        )

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the index of each string among the keys, or -1 if not found."""
        slots = self.slots(strings)
        is_key = pc.equal(self.key_in_slot.take(slots), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_key, self.index_in_slot[slots], -1)


def _compute_slots(hashes: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    return (mix64(hashes + seeds.astype(np.uint64)) % np.uint64(size)).astype(np.int64)


def _find_seeds(hashes: np.ndarray) -> np.ndarray:
    size = len(hashes)
    hashes = hashes[np.argsort(hashes % np.uint64(size))]
    offsets = run_offsets(hashes % np.uint64(size))
    buckets = hashes[offsets[:-1]] % np.uint64(size)
    bucket_sizes = np.diff(offsets)

    seeds = np.zeros(size, np.int64)
    occupied_slots = set()
    for i in np.argsort(-bucket_sizes)[: np.count_nonzero(bucket_sizes > 1)]:
        seeds[buckets[i]] = _claim_slots(
            hashes[offsets[i] : offsets[i + 1]], size, occupied_slots
        )
    seeds[buckets[bucket_sizes == 1]] = [
        ~slot for slot in range(size) if slot not in occupied_slots
    ]
    return seeds


def _claim_slots(hashes: np.ndarray, size: int, occupied_slots: set[int]) -> int:
    seeds = np.arange(_SEED_BATCH_SIZE)
    while True:
        for seed, slots in zip(
            seeds, _compute_slots(hashes, seeds[:, None], size).tolist(), strict=True
        ):
            if occupied_slots.isdisjoint(slots) and len(set(slots)) == len(slots):
                occupied_slots.update(slots)
                return seed
        seeds += _SEED_BATCH_SIZE
