"""Session metrics: unique URLs, overall totals and client engagement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import ratio_sort_keys_desc, sum_or_zero
from footfall.functions.times import MICROS_PER_SECOND
from footfall.operators.sessions import DEFAULT_RULE, SessionRule, tag_sessions

URL_COUNT_COLUMNS = ("once_only_urls", "distinct_urls")


def is_multi_hit(hit_count: Column | None = None) -> Column:
    """Check whether a session has two or more hits, and so a meaningful (even zero) duration."""
    return (F.col("hit_count") if hit_count is None else hit_count) >= 2


def count_urls(
    hits: DataFrame, rule: SessionRule = DEFAULT_RULE, url: str = "uri"
) -> DataFrame:
    """Aggregate hits tagged with session columns into sessions with two URL counts.

    ``once_only_urls`` counts the non-null values of ``url`` hit exactly once, and
    ``distinct_urls`` counts the distinct values: hits on a, a and b give 1 and 2.
    """
    session_aggs = [F.max(name).alias(name) for name in ("session_end", "duration_us")]
    return (
        hits.groupBy(*rule.session_key, url)
        .agg(F.count("*").alias("_visits"), *session_aggs)
        .groupBy(*rule.session_key)
        .agg(
            *session_aggs,
            F.sum("_visits").alias("hit_count"),
            F.count_if(F.col(url).isNotNull() & (F.col("_visits") == 1)).alias(
                "once_only_urls"
            ),
            F.count(url).alias("distinct_urls"),
        )
    )


def sessions_with_urls(
    hits: DataFrame, rule: SessionRule = DEFAULT_RULE, url: str = "uri"
) -> DataFrame:
    """Sessionize ``hits`` and count each session's URLs with :func:`count_urls`."""
    return count_urls(tag_sessions(hits, rule), rule, url)


def sum_micros(durations: Column) -> Column:
    """Sum microsecond durations as decimals to avoid overflow."""
    return sum_or_zero(durations.cast("decimal(20,0)"))


def mean_seconds(total_us: Column | str, divisor: Column | str) -> Column:
    """Return the mean in seconds from a microsecond total and a count; null if the count is 0."""
    total_us = F.col(total_us) if isinstance(total_us, str) else total_us
    return F.try_divide(total_us.cast("double"), divisor) / MICROS_PER_SECOND


def session_totals(sessions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the additive totals used by every summary, overall or by ``group_cols``.

    ``sessions`` and ``hits`` cover all sessions; ``multi_hit_sessions``, ``multi_hit_hits`` and
    ``total_duration_us`` cover those with two or more hits. URL counts are summed if present.
    """
    return sessions.groupBy(*group_cols).agg(
        F.count("*").alias("sessions"),
        sum_or_zero("hit_count").alias("hits"),
        F.count_if(is_multi_hit()).alias("multi_hit_sessions"),
        sum_or_zero(F.when(is_multi_hit(), F.col("hit_count"))).alias("multi_hit_hits"),
        sum_micros(F.col("duration_us")).alias("total_duration_us"),
        *(
            sum_or_zero(name).alias(name)
            for name in URL_COUNT_COLUMNS
            if name in sessions.columns
        ),
    )


def client_tally(sessions: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Compute each client's multi-hit session count, total duration and mean in seconds."""
    per_session = sessions.filter(is_multi_hit()).select(
        *extra_group_cols,
        "client",
        F.lit(1).alias("session_count"),
        F.col("duration_us").alias("total_duration_us"),
    )
    return merge_client_totals(per_session, *extra_group_cols)


def merge_client_totals(partial_totals: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Sum partial totals, which may be negative, into one row per client."""
    return (
        partial_totals.groupBy(*extra_group_cols, "client")
        .agg(
            F.sum("session_count").alias("session_count"),
            F.sum("total_duration_us").alias("total_duration_us"),
        )
        .withColumn(
            "avg_duration_s", mean_seconds("total_duration_us", "session_count")
        )
    )


def engagement_sort_keys() -> list[Column]:
    """Return sort keys for client totals: exact mean duration descending, then client."""
    mean_sort_keys = ratio_sort_keys_desc(
        F.col("total_duration_us"), F.col("session_count")
    )
    return [*mean_sort_keys, F.col("client")]
