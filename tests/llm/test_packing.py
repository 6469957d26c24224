"""Test that sequence packing round-trips exactly and its linear program finds known optima."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import cutting_stock, packing
from footfall.runtime import staged
from tests.builders import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    assign_random_ids,
    random_text,
)


def test_column_generation_finds_optimum_missed_by_first_fit_decreasing():
    # The classic worst case for first-fit decreasing, which uses 11 bins for every 9 in the optimum.
    lengths = np.array([23, 26, 27, 51])
    demand = np.array([12_000, 6_000, 6_000, 6_000])
    plan = cutting_stock.plan_patterns(lengths, demand, 100)
    assert sorted((pattern.tolist(), bins) for pattern, bins in plan) == [
        ([1, 1, 0, 1], 6_000),
        ([2, 0, 2, 0], 3_000),
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11), min_size=1
    )
)
def test_patterns_fit_capacity_and_meet_demand_exactly(histogram):
    lengths, demand = np.array(sorted(histogram.items())).T
    plan = cutting_stock.plan_patterns(lengths, demand, 40)
    assert all(0 < pattern @ lengths <= 40 and bins > 0 for pattern, bins in plan)
    assert sum(pattern * bins for pattern, bins in plan).tolist() == demand.tolist()


@pytest.mark.parametrize("capacity", [1024, 301])
def test_documents_round_trip_through_packed_sequences(spark, capacity):
    rng = random.Random(9)
    boundary_texts = [
        "a" + " a" * (count - 1) for count in (capacity - 1, capacity, 2 * capacity - 1)
    ]
    random_texts = [
        random_text(rng, int(rng.lognormvariate(4, 1.2))) for _ in range(400)
    ]
    texts = assign_random_ids(
        [*EDGE_CASE_TEXTS, *boundary_texts, *random_texts, *[random_text(rng, 9)] * 200]
    )
    expected = {
        doc_id: [*ids, 0]
        for doc_id, ids in zip(texts, reference_token_ids(list(texts.values())))
    }

    docs = make_documents(
        spark, [*texts.items(), *list(texts.items())[:5], (None, "no id")]
    )
    packed = staged(
        packing.pack_chunks(packing.chunk_documents(docs, capacity), capacity)
    )
    assembled = collect_sorted(
        packing.assemble_sequences(packed, capacity, pad_id=70_000)
    )
    sequences = [np.frombuffer(ids, "<u4").tolist() for _, ids, _, _ in assembled]
    assert [row[0] for row in assembled] == list(range(len(sequences)))
    assert {len(sequence) for sequence in sequences} == {capacity}

    restored = {doc_id: [] for doc_id in texts}
    columns = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    for doc_id, start, length, doc_tokens, sequence_id, offset in collect_sorted(
        packed, *columns
    ):
        assert (start, doc_tokens) == (len(restored[doc_id]), len(expected[doc_id]))
        restored[doc_id] += sequences[sequence_id][offset : offset + length]
    assert restored == expected
    padding = sum(sequence.count(70_000) for sequence in sequences)
    assert padding == capacity * len(sequences) - sum(map(len, expected.values()))
    assert padding < 0.02 * capacity * len(sequences)


def test_empty_table_produces_no_sequences(spark):
    assert (
        collect_sorted(
            packing.pack_chunks(packing.chunk_documents(make_documents(spark, {})))
        )
        == []
    )


def test_rejects_chunks_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 4"):
        packing.pack_chunks(
            packing.chunk_documents(make_documents(spark, {1: "a b c d e"})), capacity=4
        )
