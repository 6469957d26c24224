"""Find benchmark items inside training documents by size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it. Items are
therefore partitioned by size, as in Zhu et al., "LSH Ensemble" (2016), and each partition is
compared with document windows no longer than its items. If a document contains a fraction ``t`` of
an item's ``q`` shingles, at any positions, then for each hash function some window of ``w``
shingles matches the item's MinHash with probability at least ``t q / (q + w - 1)``. This bound sets
the number of hash functions per partition. Every candidate is verified against the document's full
shingle set.

Case and punctuation are ignored. An item or document shorter than the shingle width is treated as
one shingle, so such an item matches only a document with exactly the same words. Text with no words
matches nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import corpus, tasks
from footfall.llm.arrays import (
    lookup_sorted,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
    sizes_to_offsets,
)
from footfall.llm.texts import PUNCTUATION, TextBlock, unique_per_text, hash_shingles
from footfall.runtime import staged

_MAX_WINDOW = 64
_FILTER_MASK = (1 << 22) - 1
# Size of one item's signature in the index.
_ITEM_BYTES = 256


@dataclass(frozen=True)
class SearchOptions:
    """Configuration for the contamination search.

    A document is contaminated if it contains at least ``percent`` % of an item's ``width``-word
    shingles. The false negative probability at that threshold is at most ``miss_chance``. The
    benchmark is broadcast in shards of about ``index_bytes``, with one corpus scan per shard.
    """

    width: int = 5
    percent: int = 75
    miss_chance: float = 1e-7
    index_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if (
            self.width < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError("width, percent or miss_chance is out of range")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Return ``(doc_id, item_id)`` matches with their ``shared`` shingle count and ``containment``.

    ``benchmark`` has an integer ``item_id`` and a ``text`` column. Each distinct row is an item,
    even if its id is null or duplicated. The search scans documents without shuffling them.
    """
    docs = corpus.select_doc_texts(docs)
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("binary")
    )
    items = items.dropna(subset="text").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + _ITEM_BYTES)).first()[0] or 0
    num_shards = total_bytes // options.index_bytes + 1
    results = []
    for shard in range(num_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex(shard_items, options)
        )
        schema = "doc_id long, item_id long, shared long, containment double"
        results.append(
            staged(
                tasks.map_text_blocks(
                    docs, partial(_search_blocks, index=index), schema
                )
            )
        )
        index.unpersist()
    return reduce(DataFrame.union, results)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Return the documents that contain no benchmark item."""
    return corpus.exclude_docs(
        corpus.deduplicate_by_id(docs), find_contamination(docs, benchmark, options)
    )


class ItemIndex:
    """An index of benchmark items' shingle sets and MinHash values, partitioned by item size."""

    def __init__(self, items: pa.Table, options: SearchOptions):
        self.options = options
        self.ids = items["item_id"].combine_chunks()
        self.sets, self.sizes = unique_per_text(
            *self._shingles(TextBlock(items["text"].to_pylist()))
        )
        self.starts = sizes_to_offsets(self.sizes)

        nonempty = np.flatnonzero(self.sizes)
        windows = np.minimum(
            1 << np.log2(self.sizes[nonempty]).astype(int), _MAX_WINDOW
        )
        self.functions = {
            window: self._functions_needed(
                self.sizes[nonempty[windows == window]].min(), window
            )
            for window in np.unique(windows).tolist()
        }
        keys = [np.empty(0, np.uint64)]
        postings = [np.empty(0, np.intp)]
        for hash_idx in range(max(self.functions.values(), default=0)):
            permuted = _permute(self.sets.astype(np.uint32), hash_idx)
            minhashes = np.minimum.reduceat(permuted, self.starts[nonempty])
            for window in self._windows_using(hash_idx):
                keys.append(
                    _make_index_key(minhashes[windows == window], hash_idx, window)
                )
                postings.append(nonempty[windows == window])
        order = np.argsort(keys := np.concatenate(keys))
        self.keys = keys[order]
        self.holders = np.concatenate(postings)[order]
        self.may_hold = np.zeros(_FILTER_MASK + 1, bool)
        self.may_hold[self.keys & np.uint64(_FILTER_MASK)] = True

    def matches(self, texts: TextBlock) -> Iterator[tuple[int, int, int]]:
        """Yield ``(row index, item index, shared shingle count)`` for each verified candidate."""
        hashes, counts = self._shingles(texts)
        rows, keys = self._window_minima(hashes, counts)
        order = np.argsort(rows)
        offsets = sizes_to_offsets(counts)
        for start, size in zip(*find_runs(rows[order])):
            row, doc_keys = rows[order[start]], np.unique(
                keys[order[start : start + size]]
            )
            low, high = (
                np.searchsorted(self.keys, doc_keys, side) for side in ("left", "right")
            )
            items = np.unique(self.holders[concat_ranges(low, high - low)])

            doc_hashes = np.sort(hashes[offsets[row] :][: counts[row]])
            sizes = self.sizes[items]
            match_idx, _ = lookup_sorted(
                doc_hashes, self.sets[concat_ranges(self.starts[items], sizes)]
            )
            shared_counts = np.bincount(
                sizes_to_segment_ids(sizes)[match_idx], minlength=len(items)
            )
            for i in np.flatnonzero(
                100 * shared_counts >= self.options.percent * sizes
            ):
                yield row, items[i], shared_counts[i]

    def _window_minima(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row index and key of each window MinHash that matches an indexed item."""
        # One column per maximum-size window. Pad each text's last column with its last shingle.
        column_counts = -(-counts // _MAX_WINDOW)
        doc_idx = sizes_to_segment_ids(column_counts)
        starts = (
            sizes_to_offsets(counts)[doc_idx]
            + concat_ranges(0, column_counts) * _MAX_WINDOW
        )
        positions = np.minimum(
            starts + np.arange(_MAX_WINDOW)[:, None], np.cumsum(counts)[doc_idx] - 1
        )
        window_hashes = hashes.astype(np.uint32)[positions]

        rows = [np.empty(0, np.intp)]
        keys = [np.empty(0, np.uint64)]
        for hash_idx in range(max(self.functions.values(), default=0)):
            minhashes = _permute(window_hashes, hash_idx)
            for window in self._windows_using(hash_idx):
                while len(minhashes) * window > _MAX_WINDOW:
                    minhashes = np.minimum(minhashes[0::2], minhashes[1::2])
                candidates = np.flatnonzero(
                    self.may_hold.take(minhashes & _FILTER_MASK)
                )
                rows.append(doc_idx[candidates % max(len(doc_idx), 1)])
                keys.append(
                    _make_index_key(minhashes.take(candidates), hash_idx, window)
                )
        rows = np.concatenate(rows)
        keys = np.concatenate(keys)
        match_idx, _ = lookup_sorted(self.keys, keys)
        return rows[match_idx], keys[match_idx]

    def _functions_needed(self, min_size: int, window: int) -> int:
        match_prob = self.options.percent / 100 * min_size / (min_size + window - 1)
        return (
            math.ceil(math.log(self.options.miss_chance, 1 - match_prob))
            if match_prob < 1
            else 1
        )

    def _windows_using(self, hash_idx: int) -> list[int]:
        return [
            window
            for window, num_hashes in self.functions.items()
            if hash_idx < num_hashes
        ]

    def _shingles(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        return hash_shingles(texts.folded().words(PUNCTUATION), self.options.width)


def _search_blocks(blocks: tasks.Blocks, index: Broadcast) -> Iterator[tasks.Columns]:
    for rows, texts in blocks:
        if matches := list(index.value.matches(texts)):
            row_idx, item_idx, shared_counts = np.array(matches).T
            yield {
                "doc_id": rows["doc_id"].take(row_idx),
                "item_id": index.value.ids.take(item_idx),
                "shared": shared_counts,
                "containment": shared_counts / index.value.sizes[item_idx],
            }


def _permute(hashes: np.ndarray, hash_idx: int) -> np.ndarray:
    mask, multiplier = mix64(np.array([hash_idx])).view(np.uint32)
    return (hashes ^ mask) * (multiplier | 1)


def _make_index_key(minhashes: np.ndarray, hash_idx: int, window: int) -> np.ndarray:
    return minhashes.astype(np.uint64) | np.uint64(hash_idx << 40 | window << 32)
