"""Test vectorized NumPy operations on text blocks against per-text Python implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import quality, tasks, texts
from footfall.llm.texts import TextBlock, unique_per_text, hash_shingles
from tests.llm import brute_force

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A ", "b ", "é", " ", "\n", "\0", "12345678", "a b " * 5]
)
TEXT_BLOCKS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=5
)


@settings(deadline=None)
@given(TEXT_BLOCKS)
def test_hashing_preserves_shingle_overlap(block):
    words = TextBlock([text.encode() for text in block]).ascii_lower().words()
    hashes, sizes = unique_per_text(*hash_shingles(words, 3))
    hash_sets = [
        set(text_hashes.tolist())
        for text_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
    ]
    shingle_sets = brute_force.shingle_sets(dict(enumerate(block)), 3).values()
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


@settings(deadline=None)
@given(TEXT_BLOCKS)
def test_metrics_are_independent_of_other_texts_in_block(block):
    metrics = quality._compute_block_metrics(
        TextBlock([text.encode() for text in block]), [*range(5, 11)]
    )
    for row, text in enumerate(block):
        assert {
            name: values[row] for name, values in metrics.items()
        } == brute_force.repetition_stats(text)


def test_block_size_is_bounded_except_for_single_oversized_text():
    sizes = [10, 3_000_000, *[300_000] * 7, *[0] * 5_000]
    blocks = [
        block
        for _, block in texts.iter_text_blocks(
            pa.array([bytes(size) or None for size in sizes])
        )
    ]
    assert [size for block in blocks for size in block.sizes] == sizes
    assert all(
        len(block) == 1 or len(block.raw) < texts.BLOCK_BYTES for block in blocks
    )
    assert max(map(len, blocks)) <= 2_048


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300))))
def test_packed_records_round_trip_by_bucket(rows):
    records = np.array(rows, [("value", "<i8"), ("bucket", "<i4")])
    packed = pa.table(tasks.pack_records(records, records["bucket"]))
    unpacked = [
        tasks.unpack_records(packed[i : i + 1], records.dtype)
        for i in range(len(packed))
    ]
    assert [bucket_records.tolist() for bucket_records in unpacked] == [
        [row for row in rows if row[1] == bucket]
        for bucket in np.unique(records["bucket"])
    ]
