"""Minimal perfect hashing of byte strings using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into small buckets, which are processed largest first. Each bucket tries seeds until one maps all its
keys to free slots; single-key buckets store the index of a remaining free slot directly. As a result, ``n`` keys fill
exactly ``n`` slots, and a lookup costs one hash, one seed read and one comparison with the key in the slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareguard.llm.arrays import sizes_to_offsets, combine_hashes, compute_word_hashes

KEYS_PER_BUCKET = 2

_SEEDS_PER_BATCH = 64


class PerfectHash:
    """Maps a non-empty set of distinct keys to unique slots. The ``keys`` attribute holds them in slot order."""

    def __init__(self, keys: Sequence[bytes]) -> None:
        hashes = compute_word_hashes(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError(
                "A perfect hash needs one or more keys, all with different hashes"
            )
        self.size = len(keys)
        self.seeds = np.zeros(len(keys) // KEYS_PER_BUCKET + 1, np.int64)
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets, minlength=len(self.seeds))
        hashes_by_bucket = hashes[buckets.argsort()]
        offsets = sizes_to_offsets(bucket_sizes)
        is_free = np.ones(self.size, bool)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            self.seeds[bucket] = self._place(
                hashes_by_bucket[offsets[bucket] : offsets[bucket + 1]], is_free
            )
        self.seeds[bucket_sizes == 1] = ~np.flatnonzero(is_free)
        self.keys = pa.array(keys, pa.large_binary()).take(
            self._slots(hashes).argsort()
        )

    def find(self, values: pa.Array) -> np.ndarray:
        """Return the slot of each binary value, or -1 if it is not a key."""
        slots = self._slots(compute_word_hashes(values.to_numpy(zero_copy_only=False)))
        return np.where(
            pc.equal(self.keys.take(slots), values.cast(pa.large_binary())), slots, -1
        )

    def _place(self, hashes: np.ndarray, is_free: np.ndarray) -> int:
        """Return the first seed that maps a bucket's keys to distinct free slots, and mark those slots as occupied."""
        for first_seed in count(0, _SEEDS_PER_BATCH):
            slots = np.sort(
                self._scatter(
                    hashes,
                    np.arange(first_seed, first_seed + _SEEDS_PER_BATCH)[:, None],
                )
            )
            collision_free = is_free[slots].all(axis=1) & np.diff(slots).all(axis=1)
            if collision_free.any():
                is_free[slots[collision_free.argmax()]] = False
                return first_seed + int(collision_free.argmax())

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        seeds = self.seeds[self._buckets(hashes)]
        return np.where(seeds < 0, ~seeds, self._scatter(hashes, seeds))

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self.seeds))).view(np.int64)

    def _scatter(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        mixed = combine_hashes(hashes + seeds.view(np.uint64), np.uint64(0))
        return (mixed >> np.uint64(24)).view(np.int64) % self.size
