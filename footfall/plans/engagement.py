"""Engagement by session duration: overall and daily client rankings, and network rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.addresses import get_network_prefixes
from footfall.functions.report_lines import format_client_line
from footfall.functions.times import utc_date
from footfall.operators.measures import (
    client_tally,
    is_multi_hit,
    mean_seconds,
    engagement_sort_keys,
    session_totals,
)
from footfall.operators.ranking import top_n, with_group_row_number, with_global_rank

TOP_CLIENTS = 20


def top_clients(client_totals: DataFrame, limit: int = TOP_CLIENTS) -> DataFrame:
    """Return the top clients by mean session duration, with ``place`` and ``report_line``."""
    line = format_client_line(
        F.col("client"), F.col("total_duration_us"), F.col("session_count")
    )
    return top_n(client_totals, engagement_sort_keys(), limit).withColumn(
        "report_line", line
    )


def average_times(sessions: DataFrame) -> DataFrame:
    """Return one row with the mean duration per session and per hit, over multi-hit sessions."""
    return session_totals(sessions).select(
        F.col("multi_hit_sessions").alias("sessions"),
        F.col("multi_hit_hits").alias("hits"),
        mean_seconds("total_duration_us", "multi_hit_sessions").alias(
            "seconds_per_session"
        ),
        mean_seconds("total_duration_us", "multi_hit_hits").alias("seconds_per_hit"),
    )


def clients_by_longest_session(sessions: DataFrame) -> DataFrame:
    """Rank clients by their longest multi-hit session.

    If a client has equally long sessions, the earliest is used. Tied clients share a ``place``.
    """
    sort_key = F.struct(
        (-F.col("duration_us")).alias("negated"), "session_start", "hit_count"
    )
    longest_sessions = (
        sessions.filter(is_multi_hit())
        .groupBy("client")
        .agg(F.min(sort_key).alias("best"))
        .select(
            "client",
            "best.session_start",
            (-F.col("best.negated")).alias("duration_us"),
            "best.hit_count",
        )
    )
    return with_global_rank(longest_sessions, "duration_us", ["client"])


def daily_top_clients(sessions: DataFrame, limit: int = TOP_CLIENTS) -> DataFrame:
    """Return the top clients per UTC date, with their previous-day rank among all clients."""
    dated_sessions = sessions.withColumn("session_date", utc_date("session_start"))
    daily_totals = client_tally(dated_sessions, "session_date")
    ranked = with_group_row_number(
        daily_totals, ["session_date"], engagement_sort_keys()
    )
    previous_day_ranks = ranked.select(
        F.date_add("session_date", 1).alias("session_date"),
        "client",
        F.col("place").alias("previous_place"),
    )
    top_ranked = ranked.filter(F.col("place") <= limit)
    return top_ranked.join(
        previous_day_ranks, ["session_date", "client"], "left"
    ).select(
        "session_date",
        "place",
        "client",
        "session_count",
        "avg_duration_s",
        "previous_place",
    )


def network_engagement(sessions: DataFrame) -> DataFrame:
    """Aggregate clients, sessions, hits and mean multi-hit duration per /24, /16 and /8 network."""
    avg_duration = mean_seconds(F.sum("total_duration_us"), F.sum("multi_hit_sessions"))
    return (
        session_totals(sessions, "client")
        .withColumn("network", F.explode(get_network_prefixes(F.col("client"))))
        .groupBy("network")
        .agg(
            F.count("*").alias("client_count"),
            F.sum("sessions").alias("sessions"),
            F.sum("hits").alias("hits"),
            avg_duration.alias("avg_duration_s"),
        )
    )
