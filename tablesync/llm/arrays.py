"""Vectorized helpers for hashing and for ragged arrays (flat values plus segment ``offsets``)."""

import itertools
from collections.abc import Iterator

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values + _MULTIPLIER
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and index within that segment, given segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return segment_ids, np.arange(len(segment_ids)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def in_ranges(
    starts: np.ndarray, stops: np.ndarray, batch_size: int = 1 << 16
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into (range ids, values) batches of at most ``batch_size`` plus one range."""
    lengths = stops - starts
    offsets = lengths_to_offsets(lengths)
    batch_starts = np.flatnonzero(np.diff(offsets[:-1] // batch_size, prepend=-1))
    for start, stop in itertools.pairwise([*batch_starts, len(lengths)]):
        batch_slice = slice(start, stop)
        shifts = np.repeat(
            starts[batch_slice] - offsets[batch_slice], lengths[batch_slice]
        )
        values = np.arange(offsets[start], offsets[stop]) + shifts
        yield np.repeat(np.arange(start, stop), lengths[batch_slice]), values


def find_segment_ids(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the id of the segment containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def segment_tail_positions(offsets: np.ndarray, count: int) -> np.ndarray:
    """Return the positions of the last ``count`` elements of every segment."""
    segment_ids, distance_from_end = expand_segments(
        np.minimum(np.diff(offsets), count)
    )
    return offsets[segment_ids + 1] - 1 - distance_from_end


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Hash the sliding window starting at each position, truncated at the end of its segment."""
    windows = hashes.copy()
    for step in range(1, min(window_size, len(hashes))):
        tail_positions = segment_tail_positions(offsets, step)
        tail_hashes = windows[tail_positions]
        windows *= _MULTIPLIER
        windows[:-step] += hashes[step:]
        windows[tail_positions] = tail_hashes
    return mix64(windows)


def rolling_forward(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute a forward-looking rolling minimum or maximum over up to ``window_size`` values."""
    values, current_size = values.copy(), 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values[:-step] = ufunc(values[:-step], values[step:])
        current_size += step
    return values


def rolling_backward(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Like ``rolling_forward``, but over the window ending at each position."""
    return rolling_forward(ufunc, values[::-1], window_size)[::-1]


class HashIndex:
    """Index over sorted, distinct ``keys``, optimized for bulk hash lookups with few matches."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._shift = 64 - (len(keys).bit_length() + 4)
        self._occupied = np.zeros(1 << (64 - self._shift), bool)
        self._occupied[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching hashes and the indices of the keys they match."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        key_indices = np.searchsorted(self._keys[:-1], hashes[candidates])
        is_match = self._keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]
