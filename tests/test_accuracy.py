"""Validate models on held-out data and estimates against exact results, using the larger sample."""

from __future__ import annotations

import datetime as dt
import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from footfall.queries import analyses, logs, predictions, sessions
from footfall.queries.sql import load_statements
from tests.comparison import run_sql

HELD_OUT_FROM = pd.Timestamp(predictions.TRAFFIC_HELD_OUT_FROM)


@pytest.fixture(scope="module")
def run(spark, large_tables):
    return lambda job: job(spark, large_tables).toArrow().to_pandas()


@pytest.fixture(scope="module")
def exact_hits(large_tables) -> pd.DataFrame:
    hits = run_sql(load_statements()["session_hits"], large_tables).to_pandas()
    return hits.sort_values(["client", "session_start", "hit_no"], ignore_index=True)


@pytest.fixture(scope="module")
def exact_sessions(exact_hits) -> pd.DataFrame:
    is_once_only = ~exact_hits.duplicated(
        ["client", "session_start", "uri"], keep=False
    )
    return (
        exact_hits.assign(once=is_once_only)
        .groupby(["client", "session_start"], as_index=False)
        .agg(
            hit_count=("uri", "size"),
            duration_us=("offset_us", "max"),
            once_only_urls=("once", "sum"),
        )
    )


def rmse(predicted, actual) -> float:
    return math.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2))


def test_load_forecast_beats_persistence_and_mean_baselines(run, exact_hits):
    forecast = run(predictions.load_forecast).sort_values("minute_start")
    grid = pd.date_range(
        HELD_OUT_FROM - pd.Timedelta(minutes=1), periods=4_321, freq="min"
    )
    counts = (
        exact_hits.ts.dt.floor("min")
        .value_counts()
        .reindex(grid, fill_value=0)
        .to_numpy()
    )
    assert list(forecast.minute_start.dt.tz_convert(None)) == list(grid[1:])
    assert list(forecast.actual_hits) == list(counts[1:])
    assert (forecast.predicted_hits >= 0).all()
    model_rmse = rmse(forecast.predicted_hits, forecast.actual_hits)
    assert model_rmse <= rmse(counts[:-1], counts[1:])
    assert model_rmse <= 0.95 * counts[1:].std()


def test_duration_forecast_beats_training_mean_baseline(run, exact_sessions):
    forecast = run(predictions.session_duration_forecast).sort_values(
        ["client", "session_start"]
    )
    durations_s = exact_sessions.duration_us / 1e6
    is_held_out = exact_sessions.session_start >= HELD_OUT_FROM
    assert list(forecast.actual_s) == list(durations_s[is_held_out])
    assert forecast.predicted_s.between(0, 900).all()
    baseline_rmse = rmse(durations_s[~is_held_out].mean(), forecast.actual_s)
    assert rmse(forecast.predicted_s, forecast.actual_s) <= 0.95 * baseline_rmse


def test_unique_url_forecast_beats_best_constant_baseline(run, exact_sessions):
    forecast = run(predictions.unique_url_forecast).set_index("client").sort_index()
    days_ahead = (exact_sessions.session_start - HELD_OUT_FROM).dt.days
    actual = (
        exact_sessions[days_ahead.between(0, 2)].groupby("client").once_only_urls.sum()
    )
    assert list(forecast.index) == sorted(set(exact_sessions.client[days_ahead < 0]))
    assert list(forecast.actual_urls) == list(
        actual.reindex(forecast.index, fill_value=0)
    )
    assert (forecast.predicted_urls >= 0).all()
    log_counts = np.log1p(forecast)
    assert rmse(
        log_counts.predicted_urls, log_counts.actual_urls
    ) <= 0.98 * log_counts.actual_urls.std(ddof=0)


def test_next_page_prediction_beats_most_frequent_baseline(run, exact_hits):
    predicted = run(predictions.next_page_prediction).set_index("page")
    transitions = exact_hits.assign(page=exact_hits.uri.str.extract("^([^?#]*)")[0])
    transitions["to_page"] = transitions.groupby(
        ["client", "session_start"]
    ).page.shift(-1)
    transitions = transitions.dropna()
    train = transitions[transitions.session_start < HELD_OUT_FROM]
    test = transitions[transitions.session_start >= HELD_OUT_FROM]
    is_correct = test.to_page == test.page.map(predicted.predicted_page)
    assert predicted.predicted_page.notna().all()
    assert predicted.test_transitions.to_dict() == test.page.value_counts().to_dict()
    assert predicted.correct.to_dict() == is_correct.groupby(test.page).sum().to_dict()
    assert is_correct.sum() >= 1.3 * (test.to_page == train.to_page.mode()[0]).sum()


def test_bot_classifier_meets_auc_threshold_on_held_out_labels(run, exact_sessions):
    clients = run(predictions.bot_classifier)
    assert sorted(clients.client) == sorted(set(exact_sessions.client))
    assert clients.bot_score.between(0, 1).all()
    test = clients[clients.label_set == "test"]
    is_bot = test.is_bot.astype(bool)
    n_bots, n_humans = is_bot.sum(), (~is_bot).sum()
    roc_auc = (test.bot_score.rank()[is_bot].sum() - n_bots * (n_bots + 1) / 2) / (
        n_bots * n_humans
    )
    assert roc_auc >= 0.8


def test_self_declared_bots_are_overrepresented_in_top_anomalies(run, large_tables):
    # User agents are not an input to the ranking, so they serve as held-out labels.
    agents = run_sql(load_statements()["agent_sessions"], large_tables).to_pandas()
    is_browser = (
        agents.user_agent.str.startswith("Webglass").groupby(agents.client).any()
    )
    ranked = run(logs.session_anomalies).sort_values("place")
    is_bot = ~ranked.client.map(is_browser)
    assert ranked.anomaly_score.is_monotonic_decreasing
    assert is_bot[: len(ranked) // 50].mean() >= 3 * is_bot.mean()


def test_client_segments_are_compact_and_match_nearest_centroids(run, exact_sessions):
    clients = run(predictions.client_segments).set_index("client").sort_index()
    profiles = exact_sessions.groupby("client").agg(
        sessions=("hit_count", "size"),
        avg_hits=("hit_count", "mean"),
        avg_duration_s=("duration_us", "mean"),
        avg_once_only_urls=("once_only_urls", "mean"),
    )
    profiles["avg_duration_s"] /= 1e6
    pd.testing.assert_frame_equal(clients.drop(columns="segment"), profiles)

    log_profiles = np.log1p(profiles)
    features = (log_profiles - log_profiles.mean()) / log_profiles.std(ddof=0)
    centroids = features.groupby(clients.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == clients.segment).mean() >= 0.95
    assigned_sq_distances = sq_distances[np.arange(len(features)), clients.segment]
    assert assigned_sq_distances.sum() <= 0.4 * (features**2).to_numpy().sum()


def test_gap_mixture_matches_reference_expectation_maximization(run, exact_hits):
    fitted = (
        run(predictions.session_gap_mixture)
        .set_index("component")
        .loc[["within", "between"]]
    )
    gaps = exact_hits.groupby("client").ts.diff() / pd.Timedelta(seconds=1)
    x = np.log(gaps[gaps >= 1].to_numpy())[:, None]
    weight, mean, sd = np.full(2, 0.5), np.log([30, 30_000]), np.ones(2)
    for _ in range(20):
        density = weight / sd * np.exp(-(((x - mean) / sd) ** 2) / 2)
        posterior = density / density.sum(axis=1, keepdims=True)
        weight, mean = posterior.mean(axis=0), (posterior * x).sum(
            axis=0
        ) / posterior.sum(axis=0)
        sd = np.sqrt(
            (posterior * (x - mean) ** 2).sum(axis=0) / posterior.sum(axis=0)
        ).clip(min=0.01)
    tail_probs = [
        1 - NormalDist(*params).cdf(math.log(900)) for params in zip(mean, sd)
    ]
    np.testing.assert_allclose(
        fitted.to_numpy().T, [weight, mean, sd, tail_probs], rtol=1e-9
    )


def test_distinct_count_estimates_are_within_five_percent(run, exact_hits):
    estimates = run(analyses.approx_active_clients)
    dates = exact_hits.ts.dt.date
    assert (
        dict(zip(estimates.hit_date, estimates.hits)) == dates.value_counts().to_dict()
    )
    for row in estimates.itertuples():
        day_hits = exact_hits[dates == row.hit_date]
        week_hits = exact_hits[
            dates.between(row.hit_date - dt.timedelta(6), row.hit_date)
        ]
        exact = (
            day_hits.client.nunique(),
            day_hits.uri.nunique(),
            week_hits.client.nunique(),
        )
        estimated = (row.est_clients, row.est_urls, row.est_clients_7d)
        assert estimated == pytest.approx(exact, rel=0.05)


def test_quantile_estimates_are_observed_values_within_rank_tolerance(
    run, exact_sessions
):
    estimates = run(analyses.approx_session_quantiles).sort_values("pct")
    assert len(estimates) == 21
    for measure, group in estimates.groupby("measure_name"):
        min_hits = 2 if measure == "duration_us" else 1
        values = exact_sessions[measure][exact_sessions.hit_count >= min_hits]
        assert group.estimate.is_monotonic_increasing
        assert (
            group.estimate.isin(values).all() and (group.sessions == len(values)).all()
        )
        for row in group.itertuples():
            assert (values < row.estimate).mean() <= (row.pct + 0.5) / 100
            assert (values <= row.estimate).mean() >= (row.pct - 0.5) / 100


def test_finds_all_heavy_hitters_within_error_bound(run, exact_hits):
    heavy_hitters = run(analyses.approx_heavy_hitters)
    total_hits = len(exact_hits)
    assert set(heavy_hitters.total_hits) == {total_hits}
    for dimension in ("client", "uri"):
        exact = exact_hits[dimension].value_counts()
        estimated = (
            heavy_hitters[heavy_hitters.dimension == dimension]
            .set_index("heavy_value")
            .est_hits
        )
        assert set(exact.index[exact >= 0.005 * total_hits]) <= set(estimated.index)
        assert (
            (estimated - exact[estimated.index]).between(0, 0.0005 * total_hits).all()
        )


def test_client_sample_keeps_all_sessions_for_ten_percent_of_clients(
    run, exact_sessions
):
    sample = run(sessions.client_sample_sessions).sort_values(
        ["client", "session_start"]
    )
    sample["session_start"] = sample.session_start.dt.tz_convert(None)
    n_clients = exact_sessions.client.nunique()
    assert abs(sample.client.nunique() - n_clients / 10) <= 1 + 1.2 * math.sqrt(
        n_clients
    )
    expected = exact_sessions[exact_sessions.client.isin(sample.client)][sample.columns]
    assert sample.to_numpy().tolist() == expected.to_numpy().tolist()
