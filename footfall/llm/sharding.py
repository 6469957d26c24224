"""Assign documents to shards using consistent hashing with bounded loads.

A document maps to the first virtual node at or after the hash of its id. If that node's shard is
full, it overflows clockwise to the first node whose shard has capacity; see Mirrokni, Thorup and
Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). This guarantees balanced shards, and
adding shards or documents reassigns few existing documents.

Spark counts the documents on each arc of the ring and ranks them clockwise. Overflow is computed
from the counts alone, as ranges of ranks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import corpus, tasks
from footfall.llm.arrays import sizes_to_offsets
from footfall.operators.ranking import with_global_row_number


@dataclass(frozen=True)
class HashRing:
    """A hash ring that caps each shard at ``1 + slack`` times the mean row count, rounded up.

    With zero slack, shard sizes differ by at most one. Positive slack reduces reassignments.
    """

    shards: int
    virtual_nodes: int = 512
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node, and no negative slack"
            )

    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and shard of each virtual node, in clockwise order."""
        shards, vnode_ids = np.divmod(
            np.arange(self.shards * self.virtual_nodes), self.virtual_nodes
        )
        names = (f"{shard}/{vnode_id}" for shard, vnode_id in zip(shards, vnode_ids))
        positions = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64).view(
            np.int64
        )
        order = np.argsort(positions, kind="stable")
        return positions[order], shards[order]

    def capacities(self, loads: np.ndarray) -> np.ndarray:
        """Return each shard's row capacity. Any remainder goes to the most loaded shards."""
        if self.slack:
            return np.full(self.shards, math.ceil((1 + self.slack) * loads.mean()))
        base_capacity, remainder = divmod(loads.sum(), self.shards)
        capacities = np.full(self.shards, base_capacity)
        capacities[np.argsort(-loads, kind="stable")[:remainder]] += 1
        return capacities


def assign_shards(docs: DataFrame, ring: HashRing) -> DataFrame:
    """Assign each ``doc_id`` a ``shard`` and a contiguous, zero-based ``slot`` within it.

    Only ids are read, so duplicate texts are distributed like any other documents.
    """
    ids = docs.select("doc_id").dropna().distinct()
    positions, shards = ring.nodes()
    # Arc 0 ends at the first node, as does the last arc, which wraps around the ring.
    arc_starts = np.append(np.iinfo(np.int64).min, positions + 1)
    position = F.xxhash64(F.col("doc_id").cast("long"))
    arc = tasks.range_lookup(position, arc_starts, arc=np.arange(len(arc_starts))).arc
    arc_counts = ids.groupBy(arc.alias("arc")).count().toArrow()
    counts = np.zeros(len(arc_starts), np.int64)
    counts[arc_counts["arc"].to_numpy()] = arc_counts["count"].to_numpy()

    start_ranks, shards, slots = _allocate_shard_ranges(
        ring, counts, np.append(shards, shards[0])
    )
    allocation = tasks.range_lookup(
        F.col("place") - 1, start_ranks, shard=shards, slot=slots
    )
    return with_global_row_number(ids, [position, "doc_id"]).select(
        "doc_id",
        allocation.shard.cast("int").alias("shard"),
        (allocation.slot + allocation.within).alias("slot"),
    )


def write_shards(docs: DataFrame, ring: HashRing, output_dir: str) -> None:
    """Write ``shard=N`` Parquet partitions, sorted by ``slot`` when read in filename order.

    Existing ``shard`` and ``slot`` columns are replaced. ``output_dir`` must not exist.
    """
    docs = corpus.deduplicate_by_id(docs.drop("shard", "slot"))
    sharded = corpus.join_doc_results(docs, assign_shards(docs, ring)).select(
        "doc.*", "shard", "slot"
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _allocate_shard_ranges(
    ring: HashRing, counts: np.ndarray, shards: np.ndarray
) -> np.ndarray:
    """Return the start rank, shard and start slot of each allocated range of clockwise ranks."""
    loads = np.zeros(ring.shards, np.int64)
    np.add.at(loads, shards, counts)
    capacities = ring.capacities(loads).tolist()
    shard_sizes = [0] * ring.shards
    allocations = []

    def allocate(ranks: range, shard: int) -> range:
        n_allocated = min(len(ranks), capacities[shard] - shard_sizes[shard])
        if n_allocated:
            allocations.append((ranks.start, shard, shard_sizes[shard]))
            shard_sizes[shard] += n_allocated
        return ranks[n_allocated:]

    arcs = zip(sizes_to_offsets(counts).tolist(), counts.tolist(), shards.tolist())
    overflow = [
        (allocate(range(start, start + count), shard), shard)
        for start, count, shard in arcs
    ]
    # The second pass allocates any overflow still pending when the ring wraps around.
    pending = []
    for ranks, shard in [*overflow, *((range(0), shard) for _, shard in overflow)]:
        pending += [ranks] if ranks else []
        while pending and shard_sizes[shard] < capacities[shard]:
            if remaining := allocate(pending.pop(), shard):
                pending.append(remaining)
    return np.array(sorted(allocations), np.int64).reshape(-1, 3).T
