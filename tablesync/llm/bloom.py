"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom Filter Language Models", 2007).

Counts are quantised to geometrically spaced levels. A key at level q is inserted q times, as the
events (key, 1) to (key, q), and is looked up by probing successive levels until a probe fails.
Levels are never underestimated, and each level of overestimation requires another false positive.

The filter is split into independently built and sized shards. A key's address stores the shard ID
in the high 32 bits and a fingerprint in the low 32 bits, so sorting groups addresses by shard.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np

from tablesync.llm.arrays import mix64

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_MAX_COUNT = 2**50
_LEVEL_SALTS = mix64(np.arange(256, dtype=np.uint64))


@dataclass(frozen=True)
class BloomFilterConfig:
    """Bloom filter parameters. The defaults give a 1% false positive rate per probe.

    ``growth`` is the ratio between the counts of consecutive levels.
    """

    growth: float = 1.5
    bits_per_event: int = 12
    hash_count: int = 5

    def __post_init__(self) -> None:
        if self.growth < 1.15 or not 1 <= self.hash_count <= 10:
            raise ValueError("growth must be 1.15 or more, and hash_count from 1 to 10")

    @functools.cached_property
    def thresholds(self) -> np.ndarray:
        """The minimum count for each level, starting at level 1."""
        min_counts = [1]
        while min_counts[-1] < _MAX_COUNT:
            min_counts.append(math.ceil(min_counts[-1] * self.growth))
        return np.array(min_counts)

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Estimate each level's count as the geometric mean of its minimum and maximum counts."""
        max_counts = np.ceil(self.thresholds * self.growth) - 1
        return np.append(0, np.sqrt(self.thresholds * max_counts))[levels]

    def build(self, addresses: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a shard from the given counts and return its 64-bit cells."""
        levels = np.searchsorted(self.thresholds, counts, "right")
        cells = np.zeros(levels.sum() * self.bits_per_event // 64 + 1, np.uint64)
        for level in range(1, levels.max() + 1):
            addresses = addresses[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(
                cells, *self._event(addresses, level, np.uint64(len(cells)))
            )
        return cells

    def probe(
        self,
        addresses: np.ndarray,
        cells: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the level of each address, given its shard's offset and size within ``cells``."""
        levels = np.zeros(len(addresses), np.uint8)
        active = np.flatnonzero(sizes)
        for level in range(1, len(self.thresholds) + 1):
            indices, masks = self._event(
                addresses[active], level, sizes[active].astype(np.uint64)
            )
            active = active[cells[offsets[active] + indices] & masks == masks]
            if not len(active):
                break
            levels[active] = level
        return levels

    def _event(
        self, addresses: np.ndarray, level: int, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each event's cell index and bitmask. One cell per event makes a probe one read."""
        hashes = mix64(addresses ^ _LEVEL_SALTS[level])
        bit_hashes = mix64(hashes)
        masks = np.zeros_like(hashes)
        for i in range(self.hash_count):
            masks |= np.uint64(1) << (bit_hashes >> 6 * i & 63)
        return ((hashes >> 32) * sizes >> 32).view(np.int64), masks


def hashes_to_addresses(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Convert key hashes to addresses in a filter with ``num_shards`` shards."""
    return (hashes >> 32) * np.uint64(
        num_shards
    ) & ~_LOW_32_BITS_MASK | hashes & _LOW_32_BITS_MASK


def get_shard_ids(addresses: np.ndarray) -> np.ndarray:
    """Return the shard ID of each address."""
    return (addresses >> 32).view(np.int64)


def split_by_shard(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split sorted addresses into distinct shard IDs, fingerprints and shard boundary offsets."""
    shard_ids = get_shard_ids(addresses)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return (
        shard_ids[starts],
        addresses.astype(np.uint32),
        np.append(starts, len(shard_ids)),
    )


def combine_addresses(shard_id: int, fingerprints: bytes) -> np.ndarray:
    """Rebuild one shard's addresses from its fingerprints, reversing ``split_by_shard``."""
    return np.frombuffer(fingerprints, np.uint32) | np.uint64(shard_id << 32)
