"""Bounded-depth sparse suffix arrays and their longest previous factor (LPF) arrays.

See Crochemore and Ilie, "Computing Longest Previous Factor in linear time and applications" (2008).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes.

    Returns the sort order, as indices into ``starts``, and the longest common prefix (LCP) length
    of each suffix with its predecessor in that order.
    """
    prefixes = np.ascontiguousarray(sliding_window_view(data, depth)[starts])
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(prefixes), [None, pa.py_buffer(prefixes)]
    )
    order = pc.sort_indices(keys).to_numpy().astype(np.intp)
    lcp = np.zeros(len(order), np.intp)
    step = max(1, (1 << 20) // depth)
    for start in range(0, len(order) - 1, step):
        batch = prefixes.take(order[start : start + step + 1], axis=0)
        differs = batch[1:] != batch[:-1]
        first_diff = differs.argmax(axis=1)
        lcp[start + 1 : start + step + 1] = np.where(
            differs[np.arange(len(first_diff)), first_diff], first_diff, depth
        )
    return order, lcp


def longest_previous_factors(positions: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Return the length of each sorted suffix's longest prefix that also starts earlier.

    ``common`` is the LCP array. The best earlier match is the nearest suffix with a smaller
    position on either side in sort order.
    """
    left_lcp = _match_with_previous_smaller(positions, common)
    right_lcp = _match_with_previous_smaller(
        positions[::-1], np.append(0, common[:0:-1])
    )
    return np.maximum(left_lcp, right_lcp[::-1])


def _match_with_previous_smaller(
    positions: np.ndarray, common: np.ndarray
) -> np.ndarray:
    """Find the previous smaller position by pointer jumping and return the minimum LCP up to it."""
    previous = np.arange(-1, len(positions) - 1)
    min_lcp = common.copy()
    active = np.flatnonzero(min_lcp)
    while len(active := active[positions[previous[active]] > positions[active]]):
        skipped = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        previous[active] = previous[skipped]
        active = active[min_lcp[active] > 0]
    return min_lcp
