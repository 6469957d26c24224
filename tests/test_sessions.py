"""Test anchored and inactivity sessionization, and session metrics."""

import random

import pytest
from pyspark.sql import functions as F

from footfall import (
    ANCHORED,
    INACTIVITY,
    SessionRule,
    client_tally,
    sessionize,
    sessions_with_urls,
    tag_sessions,
)
from footfall.operators.sessions import MAX_WINDOW_S
from footfall.plans import session_tables
from footfall.operators.skew import HotKeys
from tests import brute_force
from tests.builders import hits, collect_sorted, table

SESSION_COLUMNS = ("client", "session_start", "session_end", "hit_count")


def random_timelines(seed):
    """Generate randomly ordered hits for 300 low-volume clients and one continuously active client."""
    rng = random.Random(seed)
    regular_hits = [
        (f"c{i}", rng.randint(1, 1_000)) for i in range(300) for _ in range(15)
    ]
    gateway_hits = [("gateway", rng.randrange(4_000_000) / 1_000) for _ in range(3_000)]
    return rng.sample(regular_hits + gateway_hits, len(regular_hits + gateway_hits))


def test_anchored_session_boundaries(spark):
    timelines = {
        "never idle": [0, 600, 1_200, 1_800],
        "inclusive end": [0, 900, 900.000001],
        "not fixed buckets": [0, 1_000, 1_850, 1_901],
        "not clock aligned": [800, 1_000],
        "unordered": [1_200, 0, 600],
    }
    hits_df = hits(
        spark, [(client, time) for client, times in timelines.items() for time in times]
    )
    assert collect_sorted(sessionize(hits_df), *SESSION_COLUMNS) == [
        ("inclusive end", 0, 900, 2),
        ("inclusive end", 900.000001, 900.000001, 1),
        ("never idle", 0, 600, 2),
        ("never idle", 1_200, 1_800, 2),
        ("not clock aligned", 800, 1_000, 2),
        ("not fixed buckets", 0, 0, 1),
        ("not fixed buckets", 1_000, 1_850, 2),
        ("not fixed buckets", 1_901, 1_901, 1),
        ("unordered", 0, 600, 2),
        ("unordered", 1_200, 1_200, 1),
    ]


@pytest.mark.parametrize("kind", [ANCHORED, INACTIVITY])
@pytest.mark.parametrize("window_s", [0, 2, 20, 73, 999, MAX_WINDOW_S])
def test_sessions_match_brute_force_reference(spark, kind, window_s):
    rows = random_timelines(window_s)
    actual = collect_sorted(
        sessionize(hits(spark, rows), SessionRule(kind, window_s)), *SESSION_COLUMNS
    )
    assert actual == brute_force.sessions(rows, window_s, kind)
    assert len({row[:2] for row in actual}) == len(actual)


@pytest.mark.parametrize("splits", [1, 3, 4_000, 40_000])
@pytest.mark.parametrize("hot_clients", ["true", "client > 'c2'"])
def test_sessions_are_independent_of_split_count_and_hot_keys(
    spark, splits, hot_clients
):
    rows = random_timelines(splits)
    hits_df = hits(spark, rows)
    hot_keys = HotKeys.measure(
        hits_df.filter(hot_clients), ["client"], splits=1_000, min_rows=0
    )
    sessions_df = sessionize(
        hits_df, SessionRule(window_s=30), splits=splits, hot=hot_keys
    )
    assert len(hot_keys.hashes) > 100 and collect_sorted(
        sessions_df, *SESSION_COLUMNS
    ) == brute_force.sessions(rows, 30)


def test_hits_further_apart_than_window_form_separate_sessions(spark):
    times = [101 * step for step in random.Random(2).sample(range(200), 80)]
    sessions_df = sessionize(
        hits(spark, [("a", time) for time in times]), SessionRule(window_s=100)
    )
    assert collect_sorted(sessions_df, "session_start", "hit_count") == [
        (time, 1) for time in sorted(times)
    ]


def test_sessionize_handles_client_spanning_many_arrow_batches(spark):
    hits_df = spark.range(400_000).select(
        F.lit("gateway").alias("client"),
        F.timestamp_millis(F.col("id") * 100).alias("ts"),
    )
    sessions_df = sessionize(hits_df, splits=2).select(
        F.unix_millis("session_start"), "hit_count"
    )
    starts = range(0, 400_000, 9_001)
    assert collect_sorted(sessions_df) == [
        (100 * start, min(9_001, 400_000 - start)) for start in starts
    ]


@pytest.mark.parametrize("kind", [ANCHORED, INACTIVITY])
def test_each_hit_is_tagged_once_with_correct_session(spark, kind):
    rows = random_timelines(5)
    tagged_df = tag_sessions(hits(spark, rows), SessionRule(kind, 40))
    sessions_df = tagged_df.groupBy("client", "session_start").agg(
        F.max("ts"), F.count("*")
    )
    assert collect_sorted(sessions_df) == brute_force.sessions(rows, 40, kind)


def test_sessionize_drops_null_keys_and_timestamps_but_keeps_empty_keys(spark):
    hits_df = hits(spark, [(None, 1), ("a", None), ("", 5), ("", 5)])
    assert collect_sorted(sessionize(hits_df), *SESSION_COLUMNS) == [("", 5, 5, 2)]


@pytest.mark.parametrize("kind", [ANCHORED, INACTIVITY])
def test_sessionize_aggregates_sums_and_maxima_ignoring_nulls(spark, kind):
    hits_df = hits(
        spark, [("a", 0, "xx"), ("a", 9, None), ("a", 800, "y"), ("a", 5_000, None)]
    )
    sessions_df = sessionize(
        hits_df,
        SessionRule(kind),
        sums={"letters": F.length("uri")},
        maxima={"last": F.col("uri")},
    )
    assert collect_sorted(sessions_df, "session_start", "letters", "last") == [
        (0, 3, "y"),
        (5_000, None, None),
    ]


@pytest.mark.parametrize("kind", [ANCHORED, INACTIVITY])
def test_incremental_sessionization_matches_full_run(spark, kind):
    rows = random_timelines(9)
    rule = SessionRule(kind, 60)
    existing_sessions_df = sessionize(
        hits(spark, [hit for hit in rows if hit[1] < 500]), rule
    )
    new_hits_df = hits(spark, [hit for hit in rows if hit[1] >= 500])
    extended_df = sessionize(new_hits_df, rule, extending=existing_sessions_df)
    assert collect_sorted(extended_df, *SESSION_COLUMNS) == brute_force.sessions(
        rows, 60, kind
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"window_s": -1},
        {"window_s": 1.5},
        {"window_s": "9"},
        {"kind": "x"},
        {"keys": "client"},
    ],
)
def test_session_rule_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        SessionRule(**settings)


def test_sessionize_rejects_non_timestamp_time_column(spark):
    with pytest.raises(TypeError, match="timestamp"):
        sessionize(table(spark, "client string, ts long", [("a", 1)]))


def test_session_url_counts_and_client_totals(spark):
    visits = [("a", 0, "/x"), ("a", 1, "/x"), ("a", 3, ""), ("c", 0)] + [
        ("b", 7, "/x")
    ] * 2
    sessions_df = sessions_with_urls(hits(spark, visits))
    assert collect_sorted(sessions_df, "client", "once_only_urls", "distinct_urls") == [
        ("a", 1, 2),
        ("b", 0, 1),
        ("c", 1, 1),
    ]
    assert collect_sorted(client_tally(sessions_df)) == [
        ("a", 1, 3_000_000, 3.0),
        ("b", 1, 0, 0.0),
    ]


def test_nested_sessions_order_hits_by_time_then_uri(spark):
    hits_df = hits(
        spark, [("a", 5, "/b"), ("a", 5, "/a"), ("a", 1, "/z"), ("a", 5, "/a")]
    )
    assert collect_sorted(session_tables.nested_sessions(hits_df)) == [
        ("a", 1, 4, [(1, "/z"), (5, "/a"), (5, "/a"), (5, "/b")])
    ]


def test_client_samples_are_nested_and_independent_of_traffic(spark):
    low_traffic_df = hits(spark, [(f"c{i}", 0) for i in range(500)])
    high_traffic_df = hits(
        spark, [(f"c{i}", time) for i in range(500) for time in range(i % 4 + 1)]
    )

    def sample(df, fraction):
        return set(
            collect_sorted(session_tables.sample_clients(df, fraction), "client")
        )

    assert (
        set()
        == sample(low_traffic_df, 0)
        < sample(low_traffic_df, 0.1)
        == sample(high_traffic_df, 0.1)
        < sample(low_traffic_df, 0.5)
    )
    assert len(sample(low_traffic_df, 1)) == 500
