"""Test bounded-load consistent hashing: load guarantees and key movement on rebalancing."""

import struct
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash

from footfall.llm import sharding
from footfall.llm.sharding import HashRing
from tests.builders import collect_sorted
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents

NUM_DOCS = 12_007


def get_shard_assignments(spark, ring, num_docs=NUM_DOCS):
    return collect_sorted(
        sharding.assign_shards(spark.range(num_docs).toDF("doc_id"), ring)
    )


@pytest.mark.parametrize(
    "ring", [HashRing(24), HashRing(7, virtual_nodes=1), HashRing(24, 4, slack=0.1)]
)
def test_clockwise_probing_skips_only_full_shards(spark, ring):
    assignments = get_shard_assignments(spark, ring)
    loads = Counter(shard for _, shard, _ in assignments)
    capacity = max(loads.values()) if ring.slack else NUM_DOCS // ring.shards
    assert [doc_id for doc_id, _, _ in assignments] == list(range(NUM_DOCS))
    assert max(loads.values()) < (1 + ring.slack) * NUM_DOCS / ring.shards + 1
    assert ring.slack or min(loads.values()) == capacity
    assert {row[1:] for row in assignments} == {
        (s, slot) for s in loads for slot in range(loads[s])
    }

    positions, owners = (array.tolist() for array in ring.nodes())
    for doc_id, shard, _ in assignments:
        position = struct.unpack(
            ">q", xxhash.xxh64_digest(struct.pack("<q", doc_id), seed=42)
        )[0]
        node = bisect_left(positions, position)
        while (owner := owners[node % len(owners)]) != shard:
            assert loads[owner] >= capacity
            node += 1


def test_adding_a_shard_or_documents_reassigns_few_keys(spark):
    before = get_shard_assignments(spark, HashRing(24))
    for after in (
        get_shard_assignments(spark, HashRing(25)),
        get_shard_assignments(spark, HashRing(24), NUM_DOCS + 120),
    ):
        assert sum(old[1] != new[1] for old, new in zip(before, after)) < 0.1 * NUM_DOCS


def test_written_shards_contain_each_document_once_in_slot_order(spark, tmp_path):
    rows = list(enumerate([*EDGE_CASE_TEXTS, *["copy"] * 20]))
    docs = make_documents(spark, [*rows, rows[3], (None, "no id")])
    sharding.write_shards(docs, HashRing(3), f"{tmp_path}/shards")
    assert (
        collect_sorted(spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "text")
        == rows
    )
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slot_columns = [
            pq.read_table(path)["slot"] for path in sorted(shard_dir.glob("*.parquet"))
        ]
        slots = [slot for column in slot_columns for slot in column.to_pylist()]
        assert slots in (list(range(10)), list(range(11)))


def test_fewer_documents_than_shards(spark):
    assert get_shard_assignments(spark, HashRing(24), 0) == []
    assert (
        len({shard for _, shard, _ in get_shard_assignments(spark, HashRing(24), 20)})
        == 20
    )
