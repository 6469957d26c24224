"""Test models and sketches on synthetic traffic: edge cases, sparse data and data leakage."""

import math
import random

import pytest
from pyspark.sql import functions as F

from footfall import sessionize, sessions_with_urls
from footfall.models import (
    anomalies,
    bots,
    duration,
    gap_mixture,
    load,
    next_page,
    segments,
    unique_urls,
)
from footfall.plans import sketches
from footfall.queries.predictions import human_engaged_clients
from tests.builders import (
    DAY,
    SHOP,
    timestamp_at,
    date_at,
    hits,
    make_log_line,
    make_lines_df,
    collect_sorted,
    table,
)

LABEL_SCHEMA = "client string, is_bot boolean, reviewed_at timestamp"


def generate_traffic(seed, first_day, days, visits=150):
    rng = random.Random(seed)
    rows = []
    for _ in range(visits):
        client = f"c{rng.randrange(40)}"
        start = (first_day + rng.random() * days) * DAY
        for _ in range(rng.randint(1, 6)):
            time = min(start + rng.randrange(600), (first_day + days) * DAY - 1)
            rows.append((client, round(time), f"{SHOP}/item/{rng.randrange(9)}"))
    return rows


def assert_same_numbers(left, right):
    assert [row[:-1] for row in left] == [row[:-1] for row in right]
    assert [row[-1] for row in left] == pytest.approx(
        [row[-1] for row in right], rel=1e-6
    )
    assert len({row[-1] for row in left}) > 1


def test_load_forecast_ignores_hits_from_target_minute_onward(spark):
    noon = 3.5 * DAY
    history = generate_traffic(1, 0, 4)

    def forecast_until_noon(rows):
        forecast_df = load.forecast_load(hits(spark, rows), date_at(3), days=1)
        assert forecast_df.count() == 1_440
        return collect_sorted(
            forecast_df.filter(F.col("minute_start") <= timestamp_at(noon)).drop(
                "actual_hits"
            )
        )

    assert_same_numbers(
        forecast_until_noon(history),
        forecast_until_noon(history + [("flood", noon)] * 500),
    )


def test_duration_forecast_ignores_hits_after_session_start(spark):
    first_hits = [(f"c{i}", 3.5 * DAY, "") for i in range(45)]
    future_hits = [(client, time + 400, "/more") for client, time, _ in first_hits]

    def predict(rows):
        return collect_sorted(
            duration.forecast_durations(hits(spark, rows), date_at(3)).drop("actual_s")
        )

    history = generate_traffic(2, 0, 3) + first_hits
    assert_same_numbers(predict(history), predict(history + future_hits))


def test_unique_url_forecast_ignores_future_hits_of_session_spanning_midnight(spark):
    history = generate_traffic(3, 0, 8) + [("c1", 8 * DAY - 10, "/x")]
    future_hits = generate_traffic(4, 8, 4) + [
        ("c1", 8 * DAY + 10, "/x"),
        ("newcomer", 9 * DAY),
    ]

    def predict(rows):
        forecast_df = unique_urls.forecast_unique_urls(
            hits(spark, rows), date_at(8), days=3
        )
        return collect_sorted(forecast_df.drop("actual_urls"))

    assert_same_numbers(predict(history), predict(history + future_hits))


def test_next_page_falls_back_from_page_to_section_to_site(spark):
    def make_transitions(start, *pairs):
        return [
            ("a", start + 2_000 * i + step, SHOP + path)
            for i, pair in enumerate(pairs)
            for step, path in enumerate(pair)
        ]

    train_rows = make_transitions(
        0,
        *[("/item/a", "/help/size")] * 3,
        *[(f"/item/{i}", "/basket") for i in range(4)],
        *[("/basket", "/")] * 5,
    )
    test_rows = make_transitions(
        DAY, ("/item/a?x", "/help/size"), ("/item/new", "/"), ("/unseen", "/#top")
    )
    assert collect_sorted(
        next_page.evaluate_prefetch(hits(spark, train_rows + test_rows), date_at(1))
    ) == [
        (f"{SHOP}/item/a", 1, f"{SHOP}/help/size", 1),
        (f"{SHOP}/item/new", 1, f"{SHOP}/basket", 0),
        (f"{SHOP}/unseen", 1, f"{SHOP}/", 1),
    ]
    untrained_df = next_page.evaluate_prefetch(hits(spark, test_rows), date_at(1))
    assert collect_sorted(untrained_df, "predicted_page", "correct") == [(None, 0)] * 3


def test_bot_scoring_uses_latest_non_null_label_and_base_rate_for_single_class(spark):
    labels = [
        ("changed", True, timestamp_at(0)),
        ("changed", False, timestamp_at(DAY)),
        ("changed", None, timestamp_at(2 * DAY)),
        ("tied", False, timestamp_at(5)),
        ("tied", True, timestamp_at(5)),
        ("", None, timestamp_at(0)),
        ("without hits", False, timestamp_at(0)),
    ]
    hits_df = hits(spark, [(client, 0, "") for client in ("changed", "tied", "")])
    scores_df = bots.score_clients(
        hits_df, sessionize(hits_df), table(spark, LABEL_SCHEMA, labels), date_at(1)
    )
    assert collect_sorted(scores_df) == [
        ("", "unlabelled", None, 2 / 3),
        ("changed", "test", False, 2 / 3),
        ("tied", "train", True, 2 / 3),
    ]


def test_human_ranking_excludes_unlabelled_probes(spark, tmp_path):
    visits, labels = [(None, 0, "/")], []
    for i in range(30):
        visits += [
            (f"probe {i}", 60 * step, f"{SHOP}/status/ping") for step in range(16)
        ]
        visits += [
            (f"person {i}", 0, f"{SHOP}/"),
            (f"person {i}", i, f"{SHOP}/item/{i}"),
        ]
    for i in range(15):
        labels += [
            (f"probe {i}", i > 0, timestamp_at(0)),
            (f"person {i}", False, timestamp_at(0)),
        ]
    hits(spark, visits).write.parquet(f"{tmp_path}/page_hits.parquet")
    table(spark, LABEL_SCHEMA, labels).write.parquet(
        f"{tmp_path}/client_labels.parquet"
    )
    ranking = collect_sorted(
        human_engaged_clients(spark, str(tmp_path)), "place", "client", "avg_duration_s"
    )
    probe_labelled_human = (1, "probe 0", 900)
    assert ranking == [
        probe_labelled_human,
        *((31 - n, f"person {n}", n) for n in range(29, 10, -1)),
    ]


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    visits = [(f"once {i}", 0) for i in range(5)] + [
        ("daily", i * DAY) for i in range(9)
    ]
    clients_df = segments.segment_clients(sessions_with_urls(hits(spark, visits)))
    assert set(collect_sorted(clients_df, "sessions", "segment")) == {(1, 0), (9, 1)}


def test_gap_mixture_handles_two_distinct_gaps_and_no_usable_gaps(spark):
    times = [0, 0.5, 20.5, 40.5, 60.5, DAY + 60.5]
    mixture_df = gap_mixture.fit_gap_mixture(
        hits(spark, [("a", time) for time in times]), iterations=3
    )
    between_sessions, within_session = collect_sorted(mixture_df)
    assert within_session[1:] == pytest.approx((0.75, math.log(20), 0.01, 0))
    assert between_sessions[1:] == pytest.approx((0.25, math.log(DAY), 0.01, 1))
    assert (
        collect_sorted(
            gap_mixture.fit_gap_mixture(hits(spark, [("a", 0), ("a", 0.5), ("b", 9)]))
        )
        == []
    )


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    lines = [
        make_log_line(*visit) for visit in generate_traffic(5, 0, 5, visits=300)
    ] + ["", "damaged"]
    lines += [
        make_log_line("scraper", i / 2 + i % 3 / 9, f"{SHOP}/item/{i}")
        for i in range(200)
    ]
    lines += [
        make_log_line("guesser", i**2, f"{SHOP}/admin/{i}", status="403")
        for i in range(25)
    ]
    lines += [make_log_line("probe", 60 * i, f"{SHOP}/item/1") for i in range(15)]
    ranked_df = anomalies.rank_sessions(make_lines_df(spark, lines))
    assert collect_sorted(ranked_df.agg(F.sum("hit_count"))) == [(len(lines) - 2,)]
    top = {row.client: row for row in ranked_df.filter("place <= 3").collect()}
    assert set(top) == {"scraper", "guesser", "probe"}
    assert top["scraper"].reason in ("fast", "sweeping")
    assert top["guesser"].reason in ("client_errors", "off_the_map")
    assert top["probe"].reason in ("regular", "repetitive")


def test_sketches_count_empty_strings_and_use_seven_calendar_day_window(spark):
    visits = [("", 0, ""), ("a", DAY - 1, ""), ("a", 6 * DAY, "/"), ("b", 7 * DAY, "/")]
    assert collect_sorted(
        sketches.active_clients(sketches.daily_sketches(hits(spark, visits)))
    ) == [
        (date_at(0), 2, 2, 1, 2),
        (date_at(6), 1, 1, 1, 2),
        (date_at(7), 1, 1, 1, 2),
    ]


def test_heavy_hitter_threshold_is_inclusive(spark):
    visits = [
        ("" if i < 5 else f"c{i}", 0, "/" if i < 4 else f"/{i}") for i in range(1_000)
    ]
    assert collect_sorted(sketches.heavy_hitters(hits(spark, visits))) == [
        ("client", "", 5, 1_000)
    ]


def test_session_quantiles_omit_metrics_without_values(spark):
    sessions_df = sessions_with_urls(hits(spark, [("a", 0), ("", 0)]))
    assert collect_sorted(sketches.session_quantiles(sessions_df, [50])) == [
        ("hit_count", 50, 2, 1),
        ("once_only_urls", 50, 2, 1),
    ]
