"""Build a compressed document-by-shingle incidence matrix that preserves pairwise overlaps.

Columns with a single entry contribute to no overlap and are dropped. Columns with the same set of
documents contribute equally to every overlap and are merged into one weighted column, so the matrix
for two near-duplicates has a single column. Shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import tasks
from footfall.llm.arrays import to_list_array, lookup_sorted, mix64, find_runs
from footfall.llm.texts import unique_per_text, hash_shingles
from footfall.runtime import staged

BUCKET_ENTRIES = 1 << 19
# Caps the broadcast at 16 MB. Frequent shingles over the cap stay unsplit, with the same results.
_MAX_FREQUENT_SHINGLES = 1 << 20
_CHUNK_ENTRIES = 1 << 20
_CHUNK_FREQUENCY_THRESHOLD = 4

_ENTRY_DTYPE = np.dtype([("shingle", "<u8"), ("doc_id", "<i8")])
_CELL_DTYPE = np.dtype([("doc_id", "<i8"), ("column", "<i8"), ("weight", "<i4")])


class IncidenceMatrix(NamedTuple):
    """Per-document shingle set statistics and sparse matrix rows.

    ``sets`` has ``doc_id``, ``n_shingles`` and a ``digest`` of the shingle set for every document.
    ``rows`` covers documents that share a shingle, with their ``columns`` (rarest first), the
    corresponding ``weights``, and ``tails``, the inclusive suffix sums of those weights.
    """

    sets: DataFrame
    rows: DataFrame


def build_incidence_matrix(
    docs: DataFrame, width: int, bucket_entries: int = BUCKET_ENTRIES
) -> IncidenceMatrix:
    """Group entries by shingle to find the shared columns, then regroup them by document.

    A first pass sizes the buckets and finds shingles frequent enough to cause skew. These are
    already known to be shared, so their entries are partitioned by document instead.
    """
    schema = "doc_id long, n_shingles long, digest binary, shingle long, holders long"
    stats = staged(
        tasks.map_text_blocks(docs, partial(_compute_set_stats, width=width), schema)
    )
    sets = stats.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", "n_shingles", "digest"
    )
    common = _broadcast_frequent_shingles(stats, bucket_entries // 16)
    num_buckets = (sets.agg(F.sum("n_shingles")).first()[0] or 0) // bucket_entries + 1

    by_shingle = partial(
        _bucket_entries_by_shingle, width=width, common=common, buckets=num_buckets
    )
    by_document = partial(
        _bucket_cells_by_document, common=common, buckets=num_buckets // 2 + 1
    )
    entries = tasks.map_text_blocks(docs, by_shingle, tasks.PACKED_SCHEMA)
    cells = tasks.map_groups(entries, ["bucket"], by_document, tasks.PACKED_SCHEMA)
    schema = "doc_id long, columns array<long>, weights array<int>, tails array<long>"
    return IncidenceMatrix(
        sets, tasks.map_groups(cells, ["bucket"], _build_sparse_rows, schema)
    )


def _broadcast_frequent_shingles(
    counts: DataFrame, doc_freq_threshold: int
) -> Broadcast:
    frequent_shingles = (
        counts.filter(F.col("shingle").isNotNull())
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .filter(F.col("holders") > doc_freq_threshold)
        .orderBy(F.desc("holders"), "shingle")
        .limit(_MAX_FREQUENT_SHINGLES)
        .toArrow()
    )
    hashes = frequent_shingles["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    sc = counts.sparkSession.sparkContext
    return sc.broadcast((hashes[order], frequent_shingles["holders"].to_numpy()[order]))


def _iter_shingle_chunks(
    blocks: tasks.Blocks, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield document ids, shingle hashes and set sizes in chunks of about a million entries."""
    buffer = []
    for rows, texts in blocks:
        sets = unique_per_text(*hash_shingles(texts.ascii_lower().words(), width))
        buffer.append((rows["doc_id"].to_numpy().copy(), *sets))
        if (
            sum(len(doc_ids) + len(hashes) for doc_ids, hashes, _ in buffer)
            >= _CHUNK_ENTRIES
        ):
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _compute_set_stats(blocks: tasks.Blocks, width: int) -> Iterator[tasks.Columns]:
    for doc_ids, hashes, sizes in _iter_shingle_chunks(blocks, width):
        digests = [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
        ]
        yield {"doc_id": doc_ids, "n_shingles": sizes, "digest": digests}
        hashes.sort()
        starts, doc_freqs = find_runs(hashes)
        is_frequent = doc_freqs >= _CHUNK_FREQUENCY_THRESHOLD
        yield {
            "shingle": hashes[starts[is_frequent]].view(np.int64),
            "holders": doc_freqs[is_frequent],
        }


def _bucket_entries_by_shingle(
    blocks: tasks.Blocks, width: int, common: Broadcast, buckets: int
) -> Iterator[tasks.Columns]:
    for doc_ids, hashes, sizes in _iter_shingle_chunks(blocks, width):
        entries = np.empty(len(hashes), _ENTRY_DTYPE)
        entries["shingle"], entries["doc_id"] = hashes, np.repeat(doc_ids, sizes)
        frequent_idx, _ = lookup_sorted(common.value[0], hashes)
        hashes[frequent_idx] = mix64(entries["doc_id"][frequent_idx])
        yield tasks.pack_records(entries, hashes % np.uint64(buckets))


def _bucket_cells_by_document(
    parcels: pa.Table, common: Broadcast, buckets: int
) -> tasks.Columns:
    entries = tasks.unpack_records(parcels, _ENTRY_DTYPE)
    order = np.argsort(entries["shingle"])
    hashes = entries["shingle"][order]
    doc_ids = entries["doc_id"][order]
    starts, counts = find_runs(hashes)

    # Key each column by a hash of its document ids, or by its shingle if it is split over buckets.
    column_keys = np.add.reduceat(mix64(doc_ids), starts)
    doc_freqs = counts.copy()
    frequent_idx, lookup_idx = lookup_sorted(common.value[0], hashes[starts])
    column_keys[frequent_idx], doc_freqs[frequent_idx] = (
        hashes[starts[frequent_idx]],
        common.value[1][lookup_idx],
    )
    is_shared = doc_freqs > 1
    frequency_bins = (3 * np.log2(doc_freqs[is_shared])).astype(np.int64)
    columns = frequency_bins << 56 | (column_keys[is_shared] >> np.uint64(8)).view(
        np.int64
    )

    doc_ids = doc_ids[np.repeat(is_shared, counts)]
    cells = np.ones(len(doc_ids), _CELL_DTYPE)
    cells["doc_id"], cells["column"] = doc_ids, np.repeat(columns, counts[is_shared])
    cells = _sum_duplicate_cells(cells)
    return tasks.pack_records(cells, mix64(cells["doc_id"]) % np.uint64(buckets))


def _build_sparse_rows(parcels: pa.Table) -> tasks.Columns:
    cells = _sum_duplicate_cells(tasks.unpack_records(parcels, _CELL_DTYPE))
    starts, counts = find_runs(cells["doc_id"])
    prefix_sums = np.cumsum(cells["weight"], dtype=np.int64)
    suffix_sums = (
        np.repeat(prefix_sums[starts + counts - 1], counts)
        - prefix_sums
        + cells["weight"]
    )
    return {
        "doc_id": cells["doc_id"][starts],
        "columns": to_list_array(cells["column"].copy(), counts),
        "weights": to_list_array(cells["weight"].copy(), counts),
        "tails": to_list_array(suffix_sums, counts),
    }


def _sum_duplicate_cells(cells: np.ndarray) -> np.ndarray:
    """Sum weights into one cell per ``(doc_id, column)``, sorted by that key."""
    cells = cells[np.lexsort((cells["column"], cells["doc_id"]))]
    starts, _ = find_runs(cells["doc_id"], cells["column"])
    summed = cells[starts]
    summed["weight"] = np.add.reduceat(cells["weight"], starts)
    return summed
