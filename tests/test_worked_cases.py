"""One hand-computed test case per catalog job, covering a tie or boundary condition."""

import pytest
from pyspark.sql import functions as F

from footfall.queries import get_catalog
from footfall.sources.tables import SCHEMAS
from tests.builders import (
    DAY,
    timestamp_at,
    date_at,
    make_feed,
    hits,
    make_log_line,
    make_lines_df,
    collect_sorted,
    table,
)

MICROS_PER_SECOND = 1_000_000


@pytest.fixture
def job(spark, tmp_path):
    """Run a job on hits, log lines or other tables and return sorted rows of the given columns."""

    def run(job_name, columns, hit_rows=None, log_lines=None, **tables):
        if hit_rows:
            tables["page_hits"] = hits(spark, hit_rows).withColumn(
                "received_at", F.col("ts")
            )
        if log_lines:
            tables["access_log"] = make_lines_df(spark, log_lines)
        for table_name, df in tables.items():
            df.coalesce(1).write.parquet(f"{tmp_path}/{table_name}.parquet")
        return collect_sorted(
            get_catalog()[job_name](spark, str(tmp_path)), *columns.split()
        )

    return run


def make_timelines(**times_by_client):
    return [(client, ts) for client, times in times_by_client.items() for ts in times]


def make_page_visits(**pages_by_client):
    """Build hits one second apart for each client. A string yields one page per character."""
    return [
        (client, ts, page)
        for client, pages in pages_by_client.items()
        for ts, page in enumerate(pages)
    ]


def test_average_includes_zero_duration_sessions_and_excludes_single_hit_sessions(job):
    hit_rows = make_timelines(a=[0, 300, 900, 900.000001], b=[5, 5], c=[0])
    columns = "sessions hits seconds_per_session seconds_per_hit"
    assert job("avg_time_per_session", columns, hit_rows) == [(2, 5, 450, 180)]


def test_tied_longest_sessions_share_a_rank_and_earliest_is_reported(job):
    hit_rows = make_timelines(
        a=[0, 50, 1_000, 1_020, 1_050], b=[7, 57], c=[0, 0], d=[0]
    )
    assert job(
        "clients_by_longest_session", "place client session_start hit_count", hit_rows
    ) == [
        (1, "a", 0, 2),
        (1, "b", 7, 2),
        (3, "c", 0, 2),
    ]


def test_report_lines_round_half_up_and_break_ties_by_client(job):
    hit_rows = make_timelines(
        b=[0, 1], a=[0, 1], half=[0, 0.000002, 1_000, 1_000.000003]
    )
    assert job("top_engaged_clients", "place report_line", hit_rows) == [
        (1, "client: a 1.000000"),
        (2, "client: b 1.000000"),
        (3, "client: half 0.000003"),
    ]


def test_balancers_are_sessionized_separately_and_reported_even_without_data(
    spark, job
):
    log_df = make_lines_df(
        spark, [make_log_line("a", 0), make_log_line("a", 3)], 1
    ).union(make_lines_df(spark, [make_log_line("a", 1)], 2))
    balancers = enumerate(["busy", "quiet", "idle"], start=1)
    files_df = table(
        spark,
        SCHEMAS["log_files"],
        [(file_id, "x.log", name, timestamp_at(9)) for file_id, name in balancers],
    )
    columns = "balancer duration_line url_line"
    assert job(
        "balancer_session_reports", columns, access_log=log_df, log_files=files_df
    ) == [
        ("busy", "1.500000 seconds", "0 1 => avg unique per session 0.0000"),
        ("idle", "Not enough data", "Not enough data"),
        ("quiet", "Not enough data", "1 1 => avg unique per session 1.0000"),
    ]


def test_preview_is_ordered_by_client_then_session_start(job):
    lines = [
        make_log_line("b", 0),
        make_log_line("a", 900),
        *(make_log_line("a", 1_000 * i) for i in range(21)),
    ]
    assert job(
        "session_counts_preview", "client session_start hit_count", log_lines=lines
    ) == [("a", 1_000 * i, 1 if i else 2) for i in range(20)]


def test_event_sessions_include_one_day_boundary_and_ignore_null_types(spark, job):
    raw_events = [
        (1, 0, "x"),
        (1, 5, None),
        (1, DAY, "y"),
        (1, DAY, "y"),
        (1, DAY + 1, "x"),
    ]
    rows = [
        (user_id, timestamp_at(ts).replace(tzinfo=None), event_type)
        for user_id, ts, event_type in raw_events
    ]
    events_df = table(spark, SCHEMAS["events"], [*rows, (None, rows[0][1], "x")])
    columns = "session_start event_count duration_us once_only_types"
    assert job("event_sessions", columns, events=events_df) == [
        (0, 4, DAY * MICROS_PER_SECOND, 1),
        (DAY + 1, 1, None, 1),
    ]


def test_once_only_count_excludes_urls_revisited_within_the_window(job):
    hit_rows = [("a", 0, "/x"), ("a", 0, "/y"), ("a", 60, "/x"), ("a", 301, "/y")]
    columns = "window_s sessions seconds_per_hit avg_once_only_urls"
    assert job("window_sweep", columns, hit_rows) == [
        (0, 3, 0, 4 / 3),
        *((window_s, 2, 20, 1) for window_s in (60, 300)),
        *((window_s, 1, 75.25, 0) for window_s in (900, 1_800, 3_600, DAY)),
    ]


def test_anchored_inactivity_and_clock_session_boundaries(job):
    hit_rows = make_timelines(a=[0, 900, 1_800], b=[0, 899.999999, 1_800])
    columns = "client anchored_sessions inactivity_sessions clock_sessions split_visits"
    assert job("session_rule_comparison", columns, hit_rows) == [
        ("a", 2, 1, 3, 1),
        ("b", 2, 2, 2, 0),
    ]


def test_deduplication_preserves_revisits(job):
    hit_rows = make_timelines(a=[0, 0], b=[0, 12, 12])
    columns = "repeats hits sessions engaged_clients once_only_urls seconds_per_hit"
    assert job("repeated_hit_impact", columns, hit_rows) == [
        ("kept", 5, 2, 2, 0, 2.4),
        ("removed", 3, 2, 1, 1, 6),
    ]


def test_duplicates_are_counted_by_received_date_and_one_hour_lag_is_not_late(
    spark, job
):
    rows = [
        ("a", 0, "", 3_600),
        ("a", 0, "", DAY),
        ("b", 9, "/", 8),
        (None, -DAY, "/", 0),
    ]
    columns = (
        "received_date row_count incomplete_rows repeated_rows early_rows late_rows"
    )
    assert job(
        "hit_feed_quality", f"{columns} max_lag_us", page_hits=make_feed(spark, rows)
    ) == [
        (date_at(0), 3, 1, 0, 1, 0, 3_600 * MICROS_PER_SECOND),
        (date_at(1), 1, 0, 1, 0, 1, DAY * MICROS_PER_SECOND),
    ]


def test_user_agents_are_case_sensitive_and_sessionized_separately(job):
    lines = [
        make_log_line("a", ts, agent=agent)
        for ts, agent in ((0, "X"), (900, "X"), (901, "X"))
    ]
    columns = "user_agent session_start hit_count client_agents"
    assert job(
        "agent_sessions", columns, log_lines=[*lines, make_log_line("a", 5, agent="x")]
    ) == [
        ("X", 0, 2, 2),
        ("X", 901, 1, 2),
        ("x", 5, 1, 2),
    ]


def test_latency_percentile_uses_nearest_rank_and_ignores_missing_values(job):
    lines = [make_log_line(seconds=3_599, latency=str(i)) for i in range(1, 21)]
    lines += [make_log_line(seconds=3_600, latency=str(i)) for i in range(1, 22)]
    lines += [
        make_log_line(latency="-1", status=status) for status in ("500", "5000", "499")
    ]
    assert job(
        "backend_health", "hour_start hits server_errors p95_latency_s", log_lines=lines
    ) == [
        (0, 23, 1, 19),
        (3_600, 21, 0, 20),
    ]


def test_error_at_last_timestamp_ends_session_and_one_day_return_window_is_inclusive(
    job,
):
    lines = [
        make_log_line("a", 0),
        make_log_line("a", 0, status="500"),
        make_log_line("a", DAY),
    ]
    lines += [
        make_log_line("b", 0, status="503"),
        make_log_line("b", 4),
        make_log_line("b", DAY + 5),
    ]
    assert job(
        "session_error_impact",
        "outcome sessions avg_duration_s return_rate",
        log_lines=lines,
    ) == [
        ("clean", 2, 0, 0),
        ("ended_on_error", 1, 0, 1),
        ("recovered", 1, 4, 0),
    ]


CROSS_MIDNIGHT_HITS = make_timelines(a=[DAY - 1, DAY + 9, 2 * DAY], b=[0, DAY], c=[DAY])


def test_session_is_attributed_to_date_of_first_hit(job):
    columns = "session_date sessions hits new_clients bounce_rate avg_duration_s"
    assert job("daily_session_metrics", columns, CROSS_MIDNIGHT_HITS) == [
        (date_at(0), 2, 3, 2, 0.5, 10),
        (date_at(1), 2, 2, 1, 1, None),
        (date_at(2), 1, 1, 0, 1, None),
    ]


def test_session_spanning_midnight_does_not_count_toward_next_day_retention(job):
    assert job(
        "retention_cohorts", "cohort_date day_offset retention", CROSS_MIDNIGHT_HITS
    ) == [
        (date_at(0), 0, 1),
        (date_at(0), 1, 0.5),
        (date_at(0), 2, 0.5),
        (date_at(1), 0, 1),
    ]


def test_percentiles_use_lower_median_without_interpolation(job):
    hit_rows = make_timelines(
        a=[0, 1], b=[3_599, 3_600, 3_608], c=[3_600, 3_604], d=[0]
    )
    assert job(
        "session_percentiles", "start_hour sessions p50_us p90_us p99_hits", hit_rows
    ) == [
        (-1, 3, 4 * MICROS_PER_SECOND, 9 * MICROS_PER_SECOND, 3),
        (0, 2, MICROS_PER_SECOND, 9 * MICROS_PER_SECOND, 3),
        (1, 1, 4 * MICROS_PER_SECOND, 4 * MICROS_PER_SECOND, 2),
    ]


def test_burst_window_is_end_exclusive_and_ties_break_by_earliest_start(job):
    hit_rows = [("a", 50, "/x"), ("a", 70, "/x"), ("a", 110, "/y")]
    assert job("client_burst_rates", "peak_hits peak_start peak_urls", hit_rows) == [
        (2, 50, 1)
    ]


def test_previous_rank_can_exceed_twenty_but_looks_back_only_one_day(job):
    hit_rows = make_timelines(**{f"c{i:02}": [0, 5] for i in range(22)})
    hit_rows += make_timelines(c21=[DAY, DAY + 1], c00=[2 * DAY, 2 * DAY])
    columns = "session_date place client previous_place"
    assert job("daily_top_engaged_clients", columns, hit_rows)[19:] == [
        (date_at(0), 20, "c19", None),
        (date_at(1), 1, "c21", 22),
        (date_at(2), 1, "c00", None),
    ]


def test_subnet_grouping_does_not_normalize_ip_addresses(job):
    hit_rows = make_timelines(
        **{"192.0.2.1": [0, 8], "192.0.02.1": [0], "192.0.2.1 ": [0, 2]}
    )
    assert job(
        "subnet_engagement", "network client_count avg_duration_s", hit_rows
    ) == [
        ("192.0.0.0/16", 2, 8),
        ("192.0.0.0/8", 2, 8),
        ("192.0.02.0/24", 1, None),
        ("192.0.2.0/24", 1, 8),
        ("all", 3, 5),
        ("other", 1, 2),
    ]


def test_reach_counts_full_urls_per_session(job):
    hit_rows = [("a", 0, "/x"), ("a", 900, "/x"), ("a", 901, "/x"), ("b", 0, "/x?1")]
    columns = "uri hits sessions once_only_sessions client_count"
    assert job("url_session_reach", columns, hit_rows) == [
        ("/x", 3, 2, 1, 1),
        ("/x?1", 1, 1, 1, 1),
    ]


def test_entry_and_exit_pages_break_timestamp_ties_by_url(job):
    hit_rows = [("a", 0, "/y"), ("a", 0, "/x#top"), ("b", 0, "/x?1")]
    assert job(
        "entry_exit_pages", "page entries exits bounces bounce_rate", hit_rows
    ) == [
        ("/x", 2, 1, 1, 0.5),
        ("/y", 0, 1, 0, None),
    ]


def test_transitions_include_reloads_and_do_not_cross_sessions(job):
    hit_rows = [("a", 0, "x"), ("a", 4, "x?1"), ("a", 900, "y"), ("a", 901, "z")]
    assert job("page_transitions", "from_page to_page share avg_gap_s", hit_rows) == [
        ("x", "x", 0.5, 4),
        ("x", "y", 0.5, 896),
    ]


def test_paths_skip_reloads_and_rank_by_sessions_not_occurrences(job):
    columns = "place page_1 page_2 page_3 sessions occurrences"
    assert job(
        "top_session_paths", columns, make_page_visits(a="qpqpq", b="xxyz", c="xyz")
    ) == [
        (1, *"xyz", 2, 2),
        (2, *"pqp", 1, 1),
        (3, *"qpq", 1, 2),
    ]


def test_items_are_covisited_up_to_five_item_hits_apart(job):
    pages = ["/item/a", "/basket", *["/item/b"] * 4, "/item/c", "/item/d"]
    covisits = job(
        "item_covisits", "page place other_page sessions", make_page_visits(a=pages)
    )
    assert [row[1:] for row in covisits if row[0] == "/item/a"] == [
        (1, "/item/b", 1),
        (2, "/item/c", 1),
    ]


def test_pagerank_redistributes_dangling_node_score_for_exactly_twenty_iterations(job):
    # Each iteration maps the first page's score s to 0.075 + 0.425 (1 - s).
    fixed_point = 0.5 / 1.425
    x_score = fixed_point + (0.5 - fixed_point) * 0.425**20
    scores = dict(job("page_importance", "page score", make_page_visits(a="xy")))
    assert scores == pytest.approx({"x": x_score, "y": 1 - x_score}, rel=0, abs=1e-12)


def test_order_probability_propagates_back_exactly_fifteen_hits(job):
    hit_rows = make_page_visits(a=[*"abcdefghijklmnop", "/order/done", "z"], b="b")
    probabilities = dict(job("page_order_chance", "page order_chance", hit_rows))
    assert [probabilities[page] for page in ("a", "b", "c", "/order/done", "z")] == [
        0,
        0.5,
        1,
        1,
        0,
    ]
