"""Models trained on collector hits. Predictions include held-out ground truth for evaluation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from footfall.models import (
    bots,
    duration,
    gap_mixture,
    load,
    next_page,
    segments,
    unique_urls,
)
from footfall.operators.measures import client_tally, sessions_with_urls
from footfall.operators.sessions import sessionize
from footfall.plans.engagement import top_clients
from footfall.runtime import checkpoint
from footfall.sources.tables import read_hits, read_table

# Default train/test split: traffic and labels on or after these UTC dates are held out.
TRAFFIC_HELD_OUT_FROM = dt.date(2024, 3, 8)
LABELS_HELD_OUT_FROM = dt.date(2024, 3, 18)
FORECAST_DAYS = 3


def load_forecast(
    spark: SparkSession, data_dir: str, held_out_from: dt.date = TRAFFIC_HELD_OUT_FROM
) -> DataFrame:
    """Forecast each minute's hit count from the preceding traffic."""
    return load.forecast_load(read_hits(spark, data_dir), held_out_from, FORECAST_DAYS)


def session_duration_forecast(
    spark: SparkSession, data_dir: str, held_out_from: dt.date = TRAFFIC_HELD_OUT_FROM
) -> DataFrame:
    """Predict each session's duration from the data available at session start."""
    return duration.forecast_durations(read_hits(spark, data_dir), held_out_from)


def unique_url_forecast(
    spark: SparkSession, data_dir: str, held_out_from: dt.date = TRAFFIC_HELD_OUT_FROM
) -> DataFrame:
    """Forecast each known client's once-only URL count over the next three days."""
    hits = read_hits(spark, data_dir)
    return unique_urls.forecast_unique_urls(hits, held_out_from, FORECAST_DAYS)


def next_page_prediction(
    spark: SparkSession, data_dir: str, held_out_from: dt.date = TRAFFIC_HELD_OUT_FROM
) -> DataFrame:
    """Predict the page to prefetch after each page, and evaluate on later sessions."""
    return next_page.evaluate_prefetch(read_hits(spark, data_dir), held_out_from)


def bot_classifier(
    spark: SparkSession, data_dir: str, held_out_from: dt.date = LABELS_HELD_OUT_FROM
) -> DataFrame:
    """Score each client as bot or human based on its behaviour."""
    hits = read_hits(spark, data_dir)
    labels = read_table(spark, data_dir, "client_labels")
    return bots.score_clients(hits, sessionize(hits), labels, held_out_from)


def human_engaged_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most engaged clients, excluding known and likely bots."""
    hits = read_hits(spark, data_dir)
    labels = read_table(spark, data_dir, "client_labels")
    sessions = checkpoint(sessionize(hits))
    human_clients = bots.filter_human_clients(
        bots.score_clients(hits, sessions, labels, test_from=dt.date.max)
    )
    ranked_clients = top_clients(client_tally(sessions).join(human_clients, "client"))
    return ranked_clients.select(
        "place", "client", "session_count", "avg_duration_s", "bot_score"
    )


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into five segments by visit frequency, depth and duration."""
    return segments.segment_clients(sessions_with_urls(read_hits(spark, data_dir)))


def session_gap_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model to estimate the typical time gap within and between visits."""
    return gap_mixture.fit_gap_mixture(read_hits(spark, data_dir))
