"""NumPy helpers for hashing and for ragged arrays stored as contiguous segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, returning unsigned values."""
    mixed = values.view(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment in the flattened array."""
    return np.cumsum(sizes) - sizes


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flattened array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)``."""
    return np.arange(sizes.sum()) + np.repeat(starts - sizes_to_offsets(sizes), sizes)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``values`` and their positions in ``sorted_keys``."""
    if not len(sorted_keys):
        return np.empty(0, np.intp), np.empty(0, np.intp)
    positions = np.searchsorted(sorted_keys, values)
    match_idx = np.flatnonzero(sorted_keys.take(positions, mode="clip") == values)
    return match_idx, positions[match_idx]


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``, or a single oversized element."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right"))
        yield slice(start, start := max(stop, start + 1))


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list per segment."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )
