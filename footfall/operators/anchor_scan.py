"""Sorted scan that resolves chains of session anchors, a few Arrow batches at a time.

Each anchor depends on the one before it, which no window frame can express. This is the only
Python code that runs on executors; :mod:`footfall.operators.sessions` partitions and sorts its
input.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRST_TIME_COL = "_first_us"

_ROWS_PER_STEP = 50_000


def merge_into_anchors(
    batches: Iterator[pa.RecordBatch],
    group: Sequence[str],
    reducers: Mapping[str, str],
    slot_us: int,
    partial: bool,
    rows_per_step: int = _ROWS_PER_STEP,
) -> Iterator[pa.RecordBatch]:
    """Merge each non-anchor row into the nearest preceding candidate anchor in its group.

    Input is sorted by ``FIRST_TIME_COL`` only, with groups interleaved, because Spark sorts by one
    numeric column several times faster than by a string and a number. The next anchor is the
    group's first row at least ``slot_us`` after the current one. A ``partial`` scan sees only one
    band of each slot, so it also treats the first row of every slot as a candidate, in case a
    chain enters from another band.

    Only the merged rows of the last two slots are buffered between steps.
    """
    batches, pending = iter(batches), []
    while new_batches := _take_rows(
        batches, max(rows_per_step, sum(map(len, pending)))
    ):
        batch = pa.concat_batches([*pending, *new_batches])
        watermark_us = batch[FIRST_TIME_COL][-1].as_py()
        group_ids = _encode_groups(batch, group)
        sort_indices = np.argsort(group_ids, kind="stable")
        batch = batch.take(sort_indices)
        group_ids = group_ids[sort_indices]
        times = batch[FIRST_TIME_COL].to_numpy()

        is_anchor = sort_indices < sum(map(len, pending))
        is_anchor |= np.diff(group_ids, prepend=-1) != 0
        is_anchor[1:] |= (
            np.diff(times // slot_us) != 0 if partial else np.diff(times) >= slot_us
        )
        is_anchor = _mark_reachable(
            is_anchor, _find_successors(group_ids, times, slot_us)
        )

        merged = _merge_runs(batch, is_anchor, reducers)
        is_final = times[is_anchor] + 2 * slot_us <= watermark_us
        pending = [merged.filter(~is_final)]
        yield merged.filter(is_final)
    yield from pending


def _take_rows(
    batches: Iterator[pa.RecordBatch], rows_needed: int
) -> list[pa.RecordBatch]:
    """Read non-empty batches until they total at least ``rows_needed`` rows or the input ends."""
    collected = []
    for batch in filter(len, batches):
        collected.append(batch)
        rows_needed -= len(batch)
        if rows_needed <= 0:
            break
    return collected


def _encode_groups(batch: pa.RecordBatch, group: Sequence[str]) -> np.ndarray:
    """Dictionary-encode each row's group key as a zero-based integer ID."""
    group_ids = np.zeros(len(batch), np.int64)
    for name in group:
        combined = (
            group_ids * len(batch) + batch[name].dictionary_encode().indices.to_numpy()
        )
        group_ids = (
            pa.array(combined).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    return group_ids


def _find_successors(
    group_ids: np.ndarray, times: np.ndarray, slot_us: int
) -> np.ndarray:
    """For each row, return the index of the first row in its group at least one slot later.

    If there is none, return the index just past the group. Rows must be sorted by group and time.
    Times are replaced by their ranks, so that group and time fit into one integer sort key.
    """
    time_order = np.argsort(times)
    sorted_times = times[time_order]
    row_keys = group_ids * len(times)
    target_keys = group_ids * len(times)
    row_keys[time_order] += np.searchsorted(sorted_times, sorted_times)
    target_keys[time_order] += np.searchsorted(sorted_times, sorted_times + slot_us)
    return np.searchsorted(row_keys, target_keys)


def _mark_reachable(is_start: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return a mask of the rows reachable from ``is_start`` rows by following ``successors``."""
    visited = np.append(is_start, True)
    frontier = np.flatnonzero(is_start)
    while frontier.size:
        frontier = successors[frontier]
        frontier = frontier[~visited[frontier]]
        visited[frontier] = True
    return visited[:-1]


def _merge_runs(
    batch: pa.RecordBatch, is_anchor: np.ndarray, reducers: Mapping[str, str]
) -> pa.RecordBatch:
    """Return one row per anchor, applying ``reducers`` to the rows up to the next anchor."""
    aggregated = (
        pa.table(batch.append_column("_run", pa.array(np.cumsum(is_anchor))))
        .group_by("_run", use_threads=False)
        .aggregate(list(reducers.items()))
        .sort_by("_run")
    )
    anchors = batch.filter(is_anchor)
    columns = [
        (
            aggregated[f"{col}_{reducers[col]}"].combine_chunks()
            if col in reducers
            else anchors[col]
        )
        for col in batch.schema.names
    ]
    return pa.record_batch(columns, schema=batch.schema)
