"""Identity resolution for visitors who share an IP address or use several addresses."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.log_fields import extract_user_agent
from footfall.functions.shop import extract_visitor_token
from footfall.operators.graphs import connected_components
from footfall.operators.parsing import parse_hits
from footfall.operators.sessions import DEFAULT_RULE, SessionRule, sessionize
from footfall.operators.skew import lookup, with_group_aggregate
from footfall.runtime import cached, checkpoint


def agent_sessions(lines: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Sessionize by IP address and user agent, adding each address's distinct user agent count."""
    visitor_key = ("client", "user_agent")
    user_agent = F.coalesce(extract_user_agent(F.col("quoted_parts")), F.lit("-"))
    session_number = F.row_number().over(
        Window.partitionBy(*visitor_key).orderBy("session_start")
    )
    with cached(
        parse_hits(lines, user_agent=user_agent).select(*visitor_key, "ts")
    ) as hits:
        sessions = sessionize(hits, replace(rule, keys=visitor_key))
        sessions = checkpoint(
            sessions.withColumn("new_agent", (session_number == 1).cast("int"))
        )
    return with_group_aggregate(
        sessions,
        "client_agents",
        F.sum,
        "new_agent",
        by=["client"],
        salt=["user_agent"],
    ).select(*visitor_key, "session_start", "hit_count", "duration_us", "client_agents")


def build_client_groups(hits: DataFrame) -> DataFrame:
    """Map each ``client`` to the smallest client in its connected component of shared tokens.

    That smallest client, ``group_client``, has no row of its own. Edges link the clients of each
    visitor token to the smallest of them, avoiding a pairwise explosion for widely shared tokens.
    """
    tokens = (
        hits.select("client", extract_visitor_token("uri").alias("token"))
        .dropna()
        .distinct()
    )
    edges = with_group_aggregate(
        checkpoint(tokens), "smallest", F.min, "client", by=["token"], salt=["client"]
    )
    return connected_components(edges.select("client", "smallest")).toDF(
        "client", "group_client"
    )


def linked_clients(hits: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Return each client's group, its size and the session count over the group's combined hits."""
    group_hits = lookup(
        hits.select("client", "ts"), build_client_groups(hits), "client", salt=["ts"]
    )
    group_hits = group_hits.withColumn(
        "group_client", F.coalesce("group_client", "client")
    )
    members = checkpoint(group_hits.select("client", "group_client").distinct())
    group_sizes = members.groupBy("group_client").agg(F.count("*").alias("group_size"))
    group_stats = (
        sessionize(group_hits, replace(rule, keys=("group_client",)))
        .groupBy("group_client")
        .agg(F.count("*").alias("group_sessions"))
        .join(group_sizes, "group_client")
    )
    enriched = lookup(members, checkpoint(group_stats), "group_client", salt=["client"])
    return enriched.select("client", "group_client", "group_size", "group_sessions")
