"""Queries on collector hits for sessionization, session metrics and client engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.times import SECONDS_PER_DAY
from footfall.operators.measures import client_tally, sessions_with_urls
from footfall.operators.sessions import INACTIVITY, SessionRule, sessionize
from footfall.plans import engagement, session_tables
from footfall.sources.tables import read_hits, read_table


def client_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each client's hits chronologically and add the time gap since the previous hit."""
    return session_tables.client_timeline(read_hits(spark, data_dir))


def sessions_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed session table: one row per session, with its hits nested in order."""
    return session_tables.nested_sessions(read_hits(spark, data_dir))


def session_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit with its session and its position within that session."""
    return session_tables.numbered_hits(read_hits(spark, data_dir))


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and size of each session with at least two hits."""
    return session_tables.session_durations(sessionize(read_hits(spark, data_dir)))


def session_unique_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct URLs and URLs hit exactly once in each session."""
    return sessions_with_urls(read_hits(spark, data_dir)).drop(
        "session_end", "duration_us"
    )


def sessions_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize hits, splitting only on inactivity gaps longer than 15 minutes."""
    hits = read_hits(spark, data_dir)
    return sessions_with_urls(hits, SessionRule(INACTIVITY)).drop("once_only_urls")


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a generic event table by user with a one-day window."""
    rule = SessionRule(window_s=SECONDS_PER_DAY, keys=("user_id",))
    return session_tables.event_sessions(
        read_table(spark, data_dir, "events"), rule, "event_type"
    )


def client_sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete sessions for a deterministic 10% sample of clients."""
    sampled_hits = session_tables.sample_clients(
        read_hits(spark, data_dir), fraction=0.1
    )
    return sessionize(sampled_hits).select(
        "client", "session_start", "hit_count", "duration_us"
    )


def client_duration_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, total duration and mean duration of multi-hit sessions per client."""
    return client_tally(sessionize(read_hits(spark, data_dir)))


def top_engaged_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 clients by mean session duration, with their report lines."""
    ranked_clients = engagement.top_clients(client_duration_tally(spark, data_dir))
    return ranked_clients.select("place", "client", "avg_duration_s", "report_line")


def avg_time_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean duration per multi-hit session with the report's per-hit metric."""
    return engagement.average_times(sessionize(read_hits(spark, data_dir)))


def clients_by_longest_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by maximum session duration."""
    return engagement.clients_by_longest_session(sessionize(read_hits(spark, data_dir)))


def daily_top_engaged_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 20 most engaged clients, with their rank on the previous day."""
    return engagement.daily_top_clients(sessionize(read_hits(spark, data_dir)))


def subnet_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up session and engagement metrics to /24, /16 and /8 subnets."""
    return engagement.network_engagement(sessionize(read_hits(spark, data_dir)))
