"""Test boundary conditions in the analyses against hand-computed results."""

from footfall import sessionize
from footfall.plans import conversion, identity, quality, reliability, traffic, tuning
from footfall.plans.page_graph import PageGraph
from tests.builders import (
    DAY,
    timestamp_at,
    date_at,
    hits,
    make_log_line,
    make_lines_df,
    collect_sorted,
    table,
)

STAGES = ["/item/a", "/basket", "/checkout", "/order/done"]


def test_funnel_requires_strictly_increasing_timestamps_within_session(spark):
    stage_times = {
        "in turn": [0, 1, 2, 3],
        "tied": [0, 1, 1, 2],
        "orders in a second session": [0, 1, 2, 901],
        "item last": [9, 1, 2, 3],
    }
    rows = [
        (client, *hit)
        for client in stage_times
        for hit in zip(stage_times[client], STAGES)
    ]
    hits_df = hits(spark, [*rows, ("idle", DAY, "/")])
    assert collect_sorted(conversion.compute_funnel(hits_df)) == [
        (date_at(0), 5, 4, 3, 2, 1),
        (date_at(1), 1, 0, 0, 0, 0),
    ]


def test_seven_day_attribution_window_is_inclusive(spark):
    rows = [
        ("just", 0, "/?utm_source=b"),
        ("just", 0, "/?x=1&utm_source=a#top"),
        ("just", 7 * DAY, "/order/done"),
        ("just", 7 * DAY + 1, "/order/done?utm_source=afterwards"),
        ("stale", 0, "/?utm_source=a"),
        ("stale", 7 * DAY + 0.000001, "/order/done?old_utm_source=a&utm_source="),
    ]
    assert collect_sorted(conversion.campaign_attribution(hits(spark, rows))) == [
        ("(direct)", 1, 1, None),
        ("a", 1, 1, 7 * DAY),
    ]


def test_search_outcomes_normalizes_terms_and_counts_only_subsequent_hits(spark):
    rows = [
        ("a", 0, "/find?q=Caf%C3%A9+Mug"),
        ("a", 1, "/find?sheet=2&q=café+mug+"),
        ("a", 2, "/item/mug?q=not+a+search"),
        ("a", 3, "/find?q=50%"),
        ("a", 4, "/order/done"),
        ("b", 0, "/find?q=café%20mug"),
        ("b", 1, "/find?q=+"),
        ("b", 901, "/item/mug"),
    ]
    assert collect_sorted(conversion.search_outcomes(hits(spark, rows))) == [
        ("50%", 1, 1, 0, 1),
        ("café mug", 3, 2, 1, 1),
    ]


def test_sessions_sharing_boundary_timestamp_are_concurrent(spark):
    rows = [("a", 10), ("a", 120), ("b", 120), ("c", 120.000001), ("d", 5)]
    assert collect_sorted(
        traffic.concurrent_sessions(sessionize(hits(spark, rows)))
    ) == [
        (0, 2, 2, 1),
        (60, 0, 1, 1),
        (120, 2, 3, 2),
    ]


def test_gap_histogram_upper_bounds_are_inclusive(spark):
    rows = [("a", time) for time in (0, 0, 1, 5, 9.000001)]
    shares = collect_sorted(
        tuning.gap_histogram(hits(spark, rows)), "upper_s", "cumulative_share"
    )
    assert shares == [(0, 0.25), (1, 0.5), (4, 0.75), (8, 1)]


def test_click_depth_is_null_beyond_ten_hops(spark):
    graph = PageGraph(hits(spark, [("a", i, f"/{i:02}?x") for i in range(12)]))
    assert [depth for _, depth in collect_sorted(graph.click_depth(home="/00"))] == [
        *range(11),
        None,
    ]


def test_clients_linked_by_visitor_id_share_one_session(spark):
    rows = [
        ("c", 0, "/?vid=1"),
        ("b", 1, "/?vid=1"),
        ("b", 2, "/?vid=2"),
        ("a", 3, "/?x&vid=2"),
    ]
    rows += [("y", 0, "/?vid="), ("z", 0, "/?vid=&provid=1")]
    assert collect_sorted(identity.linked_clients(hits(spark, rows))) == [
        *((client, "a", 3, 1) for client in "abc"),
        *((client, client, 1, 1) for client in "yz"),
    ]


def test_backend_incidents_detects_bursts_and_ignores_isolated_errors(spark):
    lines = [
        make_log_line("steady", 60 * i, status="200" if i % 200 else "500")
        for i in range(1_400)
    ]
    for start in (1_800, 3_600):
        lines += [
            make_log_line(f"victim-{i % 3}", start + i, status="503") for i in range(5)
        ]
    assert collect_sorted(
        reliability.backend_incidents(make_lines_df(spark, lines))
    ) == [("10.0.0.1:80", 1_800, 4_500, 40, 10, 3)]


def make_backend_lines(backend, period, n_successes, n_errors):
    statuses = enumerate(["200"] * n_successes + ["503"] * n_errors)
    return [
        make_log_line(f"c{i}", 900 * period + i, status=status, backend=backend)
        for i, status in statuses
    ]


def test_reports_incident_when_one_of_two_backends_fails(spark):
    lines = [
        line
        for period in (0, 1)
        for line in make_backend_lines("dead", period, 0, 9)
        + make_backend_lines("well", period, 9, 0)
    ]
    incidents_df = reliability.backend_incidents(make_lines_df(spark, lines))
    assert collect_sorted(incidents_df) == [("dead", 0, 1_800, 18, 18, 9)]


def test_global_outage_is_not_flagged_and_does_not_mask_later_incident(spark):
    lines = []
    for backend in "abcd":
        lines += (
            make_backend_lines(backend, 0, 200, 0)
            + make_backend_lines(backend, 1, 0, 20)
            + make_backend_lines(backend, 2, 9, 9)
        )
    # No other backend has traffic in this period, so the baseline is their long-run error rate.
    lines += make_backend_lines("a", 9, 0, 30)
    assert collect_sorted(
        reliability.backend_incidents(make_lines_df(spark, lines))
    ) == [("a", 8_100, 9_000, 30, 30, 30)]


def test_delivery_lag_deduplicates_redelivered_lines_keeping_first_arrival(spark):
    lines_df = (
        make_lines_df(spark, [make_log_line("a"), make_log_line("twice")], file_id=1)
        .union(
            make_lines_df(
                spark,
                [
                    make_log_line("a"),
                    make_log_line("twice"),
                    make_log_line("twice"),
                    make_log_line("b"),
                ],
                file_id=2,
            )
        )
        .union(
            make_lines_df(spark, [make_log_line("a"), make_log_line("b")], file_id=3)
        )
        .union(
            make_lines_df(
                spark,
                [make_log_line("a"), make_log_line("a"), make_log_line("a", 60)],
                file_id=4,
            )
        )
    )
    arrivals = {1: ("x.log", 10), 2: ("x.log", 50), 3: ("x.log", 900), 4: ("y.log", 5)}
    deliveries_df = table(
        spark,
        "file_id long, file_name string, balancer string, delivered_at timestamp",
        [
            (file_id, name, "edge", timestamp_at(60 * minute))
            for file_id, (name, minute) in arrivals.items()
        ],
    )
    lags_df = quality.delivery_lag(lines_df, deliveries_df, percents=(10, 70, 72, 100))
    assert collect_sorted(lags_df, "pct", "hits", "lag_minutes") == [
        (10, 7, 4),
        (70, 7, 10),
        (72, 7, 50),
        (100, 7, 50),
    ]
