"""Site navigation analyses. Hits within a session are ordered by timestamp, then URI."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.shop import is_item
from footfall.functions.times import micros_between
from footfall.functions.urls import strip_query_and_fragment
from footfall.operators.measures import mean_seconds, sum_micros
from footfall.operators.ordering import SessionOrdering
from footfall.operators.ranking import top_n, top_n_per_group
from footfall.operators.sessions import DEFAULT_RULE, SessionRule, tag_sessions
from footfall.operators.skew import with_group_aggregate
from footfall.runtime import checkpoint


def hits_with_next_page(hits: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Return each hit's ``from_page``, the next ``to_page`` and the ``gap_us`` between them.

    ``to_page`` and ``gap_us`` are null for the last hit of a session.
    """
    ordering = SessionOrdering(hits, rule)
    views = ordering.hits.withColumn("from_page", strip_query_and_fragment("uri"))
    return ordering.with_position(
        views, to_page=("from_page", 1), next_ts=("ts", 1)
    ).select(
        *rule.session_key,
        "from_page",
        "to_page",
        micros_between("ts", "next_ts").alias("gap_us"),
    )


def url_reach(hits: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Count each URL's hits, sessions, sessions that hit it exactly once, and distinct clients."""
    return (
        tag_sessions(hits, rule)
        .groupBy("uri", *rule.session_key)
        .agg(F.count("*").alias("visits"))
        .groupBy("uri")
        .agg(
            F.sum("visits").alias("hits"),
            F.count("*").alias("sessions"),
            F.count_if(F.col("visits") == 1).alias("once_only_sessions"),
            F.count_distinct(*rule.keys).alias("client_count"),
        )
    )


def entry_exit_pages(hits: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Compute hits, entries, exits, bounces and bounce rate per page.

    Only hits at a session's first or last timestamp are grouped by session, with no need to sort.
    """
    is_first = F.col("ts") == F.col("session_start")
    is_last = F.col("ts") == F.col("session_end")
    entry_exit_map = F.create_map(F.lit(True), "entry", F.lit(False), "exit")
    is_entry = F.col("is_entry")
    entry_exit_counts = (
        tag_sessions(hits, rule)
        .filter(is_first | is_last)
        .groupBy(*rule.session_key, "hit_count")
        .agg(
            F.min(F.when(is_first, F.col("uri"))).alias("entry"),
            F.max(F.when(is_last, F.col("uri"))).alias("exit"),
        )
        .select("hit_count", F.explode(entry_exit_map).alias("is_entry", "uri"))
        .groupBy(strip_query_and_fragment("uri").alias("page"))
        .agg(
            F.count_if(is_entry).alias("entries"),
            F.count_if(~is_entry).alias("exits"),
            F.count_if(is_entry & (F.col("hit_count") == 1)).alias("bounces"),
        )
    )
    return (
        hits.groupBy(strip_query_and_fragment("uri").alias("page"))
        .agg(F.count("*").alias("hits"))
        .join(entry_exit_counts, "page", "left")
        .fillna(0)
        .withColumn("bounce_rate", F.try_divide("bounces", "entries"))
    )


def page_transitions(hits: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Compute the count, share of outgoing traffic and mean time gap of each page transition."""
    transitions = checkpoint(
        hits_with_next_page(hits, rule)
        .filter(F.col("to_page").isNotNull())
        .groupBy("from_page", "to_page")
        .agg(
            F.count("*").alias("transitions"),
            sum_micros(F.col("gap_us")).alias("gaps_us"),
        )
    )
    return with_group_aggregate(
        transitions, "leaving", F.sum, "transitions", by=["from_page"], salt=["to_page"]
    ).select(
        "from_page",
        "to_page",
        "transitions",
        (F.col("transitions") / F.col("leaving")).alias("share"),
        mean_seconds("gaps_us", "transitions").alias("avg_gap_s"),
    )


def top_paths(
    hits: DataFrame, rule: SessionRule = DEFAULT_RULE, length: int = 3, limit: int = 100
) -> DataFrame:
    """Return the top paths of ``length`` pages by session count. Reloads count as one page."""
    ordering = SessionOrdering(hits, rule, in_lots=True)
    views = ordering.hits.withColumn("page", strip_query_and_fragment("uri"))
    is_page_change = ~F.col("page").eqNullSafe(F.col("next_page"))
    views = ordering.with_position(views, next_page=("page", 1)).filter(is_page_change)
    path_cols = {f"page_{offset + 1}": ("page", offset) for offset in range(length)}
    paths = (
        ordering.with_position(views, **path_cols)
        .filter(F.col(f"page_{length}").isNotNull())
        .transform(ordering.count_groups, list(path_cols), "sessions")
    )
    return top_n(paths, [F.desc("sessions"), *path_cols], limit).select(
        "place", *paths.columns
    )


def item_covisits(
    hits: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    max_distance: int = 5,
    limit: int = 5,
) -> DataFrame:
    """Return the top ``limit`` co-visited items for each item page, by session count.

    Items are co-visited if they are at most ``max_distance`` item views apart. Bounding the
    lookahead keeps the cost linear in long sessions. Each unordered pair is counted once, then
    emitted in both directions.
    """
    ordering = SessionOrdering(hits, rule, in_lots=True)
    views = ordering.hits.withColumn("page", strip_query_and_fragment("uri")).filter(
        is_item(F.col("page"))
    )
    lead_cols = {
        f"ahead_{offset}": ("page", offset) for offset in range(1, max_distance + 1)
    }
    sorted_pair = (
        F.least("page", "other").alias("low"),
        F.greatest("page", "other").alias("high"),
    )
    symmetric_pairs = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        "page", "other_page"
    )
    covisits = (
        ordering.with_position(views, **lead_cols)
        .select(
            *rule.session_key, "page", F.explode(F.array(*lead_cols)).alias("other")
        )
        .filter(F.col("other") != F.col("page"))
        .select(*rule.session_key, *sorted_pair)
        .transform(ordering.count_groups, ["low", "high"], "sessions")
        .select(symmetric_pairs, "sessions")
    )
    top_covisits = top_n_per_group(
        covisits, ["page"], [F.desc("sessions"), "other_page"], limit
    )
    return top_covisits.select("page", "place", "other_page", "sessions")
