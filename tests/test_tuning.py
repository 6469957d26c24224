"""Compare the window sweep with a brute-force reference on synthetic hits."""

import random
from collections import Counter

import pytest

from footfall.operators import skew
from footfall.operators.sessions import MAX_WINDOW_S
from footfall.plans.tuning import SWEEP_WINDOWS_S, window_sweep
from footfall.sources.tables import read_hits
from tests import brute_force
from tests.builders import hits, collect_sorted


def figures(hit_rows, window_s):
    valid_rows = [row for row in hit_rows if None not in row]
    sessions = brute_force.sessions(valid_rows, window_s)
    multi_hit_sessions = [
        (end - start, count) for _, start, end, count in sessions if count > 1
    ]
    url_counts = Counter(
        (client, start, uri)
        for client, start, end, _ in sessions
        for hit_client, ts, uri in valid_rows
        if hit_client == client and start <= ts <= end
    )
    total_duration_s, hit_count = map(sum, zip(*multi_hit_sessions))
    once_only_urls = list(url_counts.values()).count(1)
    return (
        window_s,
        len(sessions),
        len(multi_hit_sessions),
        total_duration_s / hit_count,
        once_only_urls / len(sessions),
    )


@pytest.mark.parametrize("hot_rows", [100, 10**6])
@pytest.mark.parametrize("windows_s", [SWEEP_WINDOWS_S, [0], [60, MAX_WINDOW_S, 60]])
def test_sweep_handles_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, windows_s, hot_rows
):
    choice = random.Random(1).choice
    clients = ["gateway"] * 4 + ["a", "b", "", None]
    uris = ["", None, *"abcdefgh"]
    timestamps = [None, *range(-3_000, 3_000, 30)]
    hit_rows = [(choice(clients), choice(timestamps), choice(uris)) for _ in range(400)]
    hit_rows += [*hit_rows[:40], ("a", None, "a"), ("alone", 0, "a"), ("alone", 0, "a")]
    hits(spark, hit_rows).write.parquet(f"{tmp_path}/page_hits.parquet")
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    expected = [
        pytest.approx(figures(hit_rows, window_s))
        for window_s in sorted(set(windows_s))
    ]
    assert (
        collect_sorted(window_sweep(read_hits(spark, str(tmp_path)), windows_s))
        == expected
    )


def test_sweep_returns_one_row_per_window_for_empty_input(spark):
    expected = [(window_s, 0, 0, None, None) for window_s in SWEEP_WINDOWS_S]
    assert collect_sorted(window_sweep(hits(spark, []))) == expected
