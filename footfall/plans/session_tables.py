"""Base tables for session analysis, at hit or session grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import micros_between
from footfall.operators.measures import is_multi_hit, sessions_with_urls
from footfall.operators.ordering import SessionOrdering
from footfall.operators.sessions import (
    DEFAULT_RULE,
    SessionRule,
    join_sessions,
    tag_sessions,
)
from footfall.operators.timeline import with_adjacent_timestamps


def client_timeline(hits: DataFrame) -> DataFrame:
    """Number each client's hits by timestamp, then URI, and add the gap since the previous hit."""
    return with_adjacent_timestamps(hits, ties=["uri"]).select(
        "client",
        F.col("position").alias("hit_no"),
        "ts",
        "uri",
        micros_between("previous_ts", "ts").alias("gap_us"),
    )


def nested_sessions(hits: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Return one row per session, with a ``hits`` array sorted by timestamp, then URI.

    Each session must fit in a single row. See :func:`numbered_hits` for the flattened equivalent.
    """
    tagged_hits = tag_sessions(hits, rule)
    return tagged_hits.groupBy(*rule.session_key).agg(
        F.count("*").alias("hit_count"),
        F.sort_array(F.collect_list(F.struct("ts", "uri"))).alias("hits"),
    )


def numbered_hits(hits: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Return each hit with its session key and number, and its position and offset in the session."""
    session_no = F.row_number().over(
        Window.partitionBy(*rule.keys).orderBy("session_start")
    )
    ordering = SessionOrdering(hits, rule)
    sessions = ordering.sessions.withColumn("session_no", session_no.cast("long"))
    return ordering.with_position(
        join_sessions(hits, sessions, rule, ordering.hot)
    ).select(
        *rule.session_key,
        F.col("position").alias("hit_no"),
        "session_no",
        "ts",
        "uri",
        micros_between("session_start", "ts").alias("offset_us"),
    )


def session_durations(sessions: DataFrame) -> DataFrame:
    """Return the duration and hit count of each session with at least two hits."""
    multi_hit_sessions = sessions.filter(is_multi_hit())
    return multi_hit_sessions.select(
        "client", "session_start", "duration_us", "hit_count"
    )


def event_sessions(events: DataFrame, rule: SessionRule, event_type: str) -> DataFrame:
    """Sessionize any event table and count the event types that occur exactly once per session."""
    return sessions_with_urls(events, rule, url=event_type).select(
        *rule.session_key,
        F.col("hit_count").alias("event_count"),
        F.when(is_multi_hit(), F.col("duration_us")).alias("duration_us"),
        F.col("once_only_urls").alias("once_only_types"),
    )


def sample_clients(hits: DataFrame, fraction: float) -> DataFrame:
    """Return all hits for a deterministic sample of clients, keeping sessions intact.

    Sampling depends only on a hash of the client, so it is stable across reruns and longer logs,
    and a larger fraction gives a superset of any smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, got {fraction!r}")
    hash_bits = 53
    client_hash = F.shiftrightunsigned(F.xxhash64("client"), 64 - hash_bits)
    return hits.filter(client_hash < int(fraction * 2**hash_bits))
