"""Conversion analyses: checkout funnel, site search and campaign attribution."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import shop
from footfall.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
)
from footfall.functions.urls import strip_query_and_fragment
from footfall.operators.measures import mean_seconds, sum_micros
from footfall.operators.ordering import SessionOrdering
from footfall.operators.sessions import (
    DEFAULT_RULE,
    SessionRule,
    join_sessions,
    sessionize,
)
from footfall.operators.skew import HotKeys
from footfall.runtime import checkpoint

CHECKOUT_STAGES = {
    "item": shop.is_item,
    "basket": shop.is_basket,
    "checkout": shop.is_checkout,
    "order": shop.is_order,
}
DIRECT = "(direct)"


def compute_funnel(
    hits: DataFrame,
    stages: Mapping[str, Callable[[Column], Column]] = CHECKOUT_STAGES,
    rule: SessionRule = DEFAULT_RULE,
) -> DataFrame:
    """Count total sessions and sessions reaching each funnel stage, per UTC date.

    ``stages`` maps stage names to page predicates. Stages must be reached at strictly increasing
    timestamps. Greedily taking the earliest eligible hit never rules out a later stage, so one
    minimum per stage is sufficient.
    """
    ordering = SessionOrdering(hits, rule)
    flags = {
        f"at_{name}": pred(strip_query_and_fragment("uri"))
        for name, pred in stages.items()
    }
    funnel_hits = ordering.hits.withColumns(flags).filter(
        F.array_contains(F.array(*flags), True)
    )
    after_previous_stage = F.lit(True)
    for name in stages:
        eligible_ts = F.when(F.col(f"at_{name}") & after_previous_stage, F.col("ts"))
        funnel_hits = ordering.with_minimum(funnel_hits, f"reached_{name}", eligible_ts)
        after_previous_stage = F.col("ts") > F.col(f"reached_{name}")

    reached_cols = [f"reached_{name}" for name in stages]
    session_date = utc_date("session_start").alias("session_date")
    stage_counts = (
        funnel_hits.select(*rule.session_key, *reached_cols)
        .distinct()
        .groupBy(session_date)
        .agg(*(F.count(name).alias(name) for name in reached_cols))
    )
    session_counts = ordering.sessions.groupBy(session_date).agg(
        F.count("*").alias("sessions")
    )
    return session_counts.join(stage_counts, "session_date", "left").fillna(0)


def search_outcomes(hits: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Count searches, sessions, and sessions with a later item view or order, per search term.

    A frequently searched term with a low conversion rate indicates a gap in the catalogue.
    """
    page = strip_query_and_fragment("uri")
    last_times = {
        "last_item": F.when(shop.is_item(page), F.col("ts")),
        "last_order": F.when(shop.is_order(page), F.col("ts")),
    }
    searches = hits.withColumn("term", shop.extract_search_term("uri")).filter(
        F.col("term") != ""
    )
    hot = HotKeys.measure(hits, rule.keys)
    return (
        join_sessions(
            searches, sessionize(hits, rule, maxima=last_times, hot=hot), rule, hot
        )
        .groupBy("term", *rule.session_key, *last_times)
        .agg(F.count("*").alias("searches"), F.min("ts").alias("first_search"))
        .groupBy("term")
        .agg(
            F.sum("searches").alias("searches"),
            F.count("*").alias("sessions"),
            F.count_if(F.col("last_item") > F.col("first_search")).alias(
                "item_sessions"
            ),
            F.count_if(F.col("last_order") > F.col("first_search")).alias(
                "order_sessions"
            ),
        )
    )


def campaign_attribution(
    hits: DataFrame,
    lookback_s: int = 7 * SECONDS_PER_DAY,
    rule: SessionRule = DEFAULT_RULE,
) -> DataFrame:
    """Attribute each session with an order to its client's last-touch traffic source.

    The touchpoint may be in any session, up to ``lookback_s`` before the session's first order hit.
    Timestamp ties resolve to the smallest source. Orders without a touchpoint are ``(direct)``.
    """
    order_ts = F.when(shop.is_order(strip_query_and_fragment("uri")), F.col("ts"))
    hot = HotKeys.measure(hits, rule.keys)
    sessions = checkpoint(
        sessionize(hits, rule, minima={"ordered_at": order_ts}, hot=hot)
    )
    touchpoints = (
        hits.withColumn("source", shop.extract_campaign_source("uri"))
        .filter(F.col("source").isNotNull())
        .groupBy(*rule.keys, "ts")
        .agg(F.min("source").alias("source"))
    )

    # Aggregate each session to its last touchpoint overall and its last one before the order,
    # so the lookback window processes one row per session rather than one per hit.
    touchpoint = F.struct("ts", "source")
    has_order = F.col("ordered_at").isNotNull()
    client_window = Window.partitionBy(*rule.keys).orderBy("session_start")
    prior_touchpoint = F.max("last").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    orders = (
        join_sessions(touchpoints, sessions, rule, hot)
        .unionByName(sessions.filter(has_order), allowMissingColumns=True)
        .groupBy(*rule.session_key, "ordered_at")
        .agg(
            F.max(touchpoint).alias("last"),
            F.max(F.when(F.col("ts") <= F.col("ordered_at"), touchpoint)).alias(
                "before_order"
            ),
        )
        .withColumn("credited", F.coalesce("before_order", prior_touchpoint))
        .filter(has_order)
    )

    lead_us = micros_between("credited.ts", "ordered_at")
    recent = lead_us <= lookback_s * MICROS_PER_SECOND
    return (
        orders.withColumn("lead_us", F.when(recent, lead_us))
        .groupBy(
            F.when(recent, F.col("credited.source"))
            .otherwise(DIRECT)
            .alias("traffic_source")
        )
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct(*rule.keys).alias("client_count"),
            mean_seconds(sum_micros(F.col("lead_us")), F.count("lead_us")).alias(
                "avg_lead_s"
            ),
        )
    )
