"""Minimal perfect hashing using hash and displace: maps n keys to slots 0 to n - 1.

A key is a pair of independent 64-bit hashes. The first assigns it to a bucket of about two keys.
Each bucket stores a *pilot*, a value that is combined with the second hash to map its keys to free
slots. Large buckets are placed first. A single-key bucket takes any remaining slot and encodes that
slot directly in its pilot.

See Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress", 2009.
"""

from __future__ import annotations

import numpy as np

from tidemark.functions.hashing import splitmix64_mix

PILOT_DTYPE = np.dtype("<i4")
_MAX_PILOT = 2**20


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for `num_keys` keys."""
    return num_keys // 2 + 1


def compute_buckets(first_hashes: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's bucket, which is its index into the pilot array."""
    return (
        splitmix64_mix(first_hashes.view(np.uint64)) % np.uint64(bucket_count(num_keys))
    ).view(np.int64)


def compute_slots(
    second_hashes: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return each key's slot, given its pilot. An unknown key maps to another key's slot."""
    displaced = splitmix64_mix(
        second_hashes.view(np.uint64) ^ splitmix64_mix(pilots.astype(np.uint64))
    )
    return np.where(
        pilots < 0, ~pilots, (displaced % np.uint64(num_keys)).view(np.int64)
    )


def find_pilots(first_hashes: np.ndarray, second_hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map every key to a unique slot. Keys must be distinct."""
    num_keys = len(first_hashes)
    buckets = compute_buckets(first_hashes, num_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    order = np.argsort(buckets, kind="stable")
    key_hashes = second_hashes[order]
    key_bucket_sizes = sizes[buckets[order]]
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    is_free = np.ones(num_keys, bool)
    slot_owners = np.empty(num_keys, int)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        hashes = key_hashes[key_bucket_sizes == size].reshape(-1, size)
        while len(pending):
            if pilots[pending[0]] == _MAX_PILOT:
                raise ValueError("two keys have the same hashes")
            slots = compute_slots(hashes, pilots[pending, None], num_keys)
            key_ids = np.arange(slots.size).reshape(slots.shape)
            all_free = is_free[slots].all(1)
            slot_owners[slots[all_free]] = key_ids[all_free]
            is_placed = all_free & (slot_owners[slots] == key_ids).all(1)
            is_free[slots[is_placed]] = False
            pending = pending[~is_placed]
            hashes = hashes[~is_placed]
            pilots[pending] += 1
    pilots[sizes == 1] = ~np.flatnonzero(is_free)
    return pilots
