"""Unit tests for the sorted anchor scan on generated hits, with varying batch sizes and band counts."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.operators.anchor_scan import FIRST_TIME_COL, merge_into_anchors
from tests import brute_force

SCHEMA = pa.schema(
    pa.field(name, pa.int64(), nullable=False)
    for name in ("key", FIRST_TIME_COL, "last", "hits", "band")
)


def run_scan(spans, window, n_bands, batch_size):
    """Scan (key, first, last, hits) spans once. The pass is final with one band, else partial."""
    slot_width = window + 1
    records = [
        dict(zip(SCHEMA.names, (*span, span[1] % slot_width * n_bands // slot_width)))
        for span in sorted(spans, key=lambda span: span[1])
    ]
    batches = pa.Table.from_pylist(records, SCHEMA).to_batches(batch_size)
    merged = merge_into_anchors(
        batches,
        ["key", "band"],
        {"last": "max", "hits": "sum"},
        slot_width,
        n_bands > 1,
        batch_size,
    )
    return sorted(
        tuple(row.values())[:4] for batch in merged for row in batch.to_pylist()
    )


@settings(max_examples=400, deadline=None)
@given(
    hits=st.lists(
        st.tuples(st.integers(0, 2), st.integers(-60, 60)), min_size=20, max_size=120
    ),
    window=st.integers(1, 40),
    passes=st.lists(st.integers(2, 12), max_size=3),
    rows_per_step=st.integers(1, 30),
)
def test_partial_scans_then_final_scan_match_brute_force(
    hits, window, passes, rows_per_step
):
    spans = [(key, time, time, 1) for key, time in hits]
    for n_bands in [*passes, 1]:
        spans = run_scan(spans, window, n_bands, rows_per_step)
    assert spans == brute_force.sessions(hits, window)


def test_partial_scan_output_size_plateaus_as_input_grows():
    rng, window, n_slots = random.Random(1), 10**9, 20

    def count_output_rows(n_hits):
        times = [rng.randrange(n_slots * window) for _ in range(n_hits)]
        return len(run_scan([(0, time, time, 1) for time in times], window, 4, 5_000))

    assert count_output_rows(200_000) < 1.5 * count_output_rows(10_000) < 1_000


def test_empty_input_returns_no_rows():
    assert run_scan([], 5, 1, 3) == []
