"""Analyses for choosing a session rule and window size."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import sum_or_zero, trunc_div
from footfall.functions.times import MICROS_PER_SECOND, micros_between, period_index
from footfall.operators.measures import mean_seconds, session_totals
from footfall.operators.sessions import (
    DEFAULT_WINDOW_S,
    SessionRule,
    join_sessions,
    sessionize,
)
from footfall.operators.skew import AllKeys, HotKeys
from footfall.operators.timeline import compute_hit_gaps, with_adjacent_timestamps
from footfall.runtime import checkpoint, session_settings, staged

SWEEP_WINDOWS_S = (0, 60, 300, 900, 1_800, 3_600, 86_400)


class _RowWindowRule(SessionRule):
    """Session rule for joins and filters that reads each row's window size from ``window_s``."""

    @property
    def window_us(self) -> Column:
        return F.col("window_s").cast("long") * MICROS_PER_SECOND


def window_sweep(
    hits: DataFrame, windows_s: Sequence[int] = SWEEP_WINDOWS_S
) -> DataFrame:
    """Compute the report metrics for anchored sessions, with one row per window size.

    URLs are shuffled once for all window sizes. Each hit gets the timestamps of its client's
    previous and next hit on the same URL, and is once-only if and only if neither falls within
    its session. Most hits can be classified without a join: a session cannot fit between two
    revisits at most one window apart, and cannot include a revisit more than one window away.

    Hot clients are processed separately because their time bands depend on the window size. The
    shuffle for all other clients is then identical across window sizes, so Spark writes it once.
    """
    rules = [SessionRule(window_s=window_s) for window_s in dict.fromkeys(windows_s)]
    hot = HotKeys.measure(hits, ["client"])
    groups = [
        (staged(df), group_hot_keys)
        for df, group_hot_keys in _get_url_revisits(hits, hot)
    ]
    revisits = _union_all(df for df, _ in groups)

    def build_sessions(rule: SessionRule) -> DataFrame:
        return _union_all(
            sessionize(df, rule, hot=group_hot_keys) for df, group_hot_keys in groups
        )

    counts = F.array(
        *(
            F.struct(F.lit(r.window_s), F.count_if(_is_guaranteed_repeat(r)))
            for r in rules
        )
    )
    guaranteed_repeats = revisits.agg(counts.alias("counts")).select(F.inline("counts"))
    partial_totals = [guaranteed_repeats.toDF("window_s", "repeated_hits")]
    # A zero-length window has no ambiguous hits, so its sessions need not be materialized.
    partial_totals += [
        _with_window_size(session_totals(build_sessions(r)), r)
        for r in rules
        if not r.window_s
    ]
    if nonzero_rules := [rule for rule in rules if rule.window_s]:
        sessions = staged(
            _union_all(_with_window_size(build_sessions(r), r) for r in nonzero_rules)
        )
        partial_totals.append(session_totals(sessions, "window_s"))
        partial_totals.append(
            _count_ambiguous_repeats(
                revisits, sessions, [r.window_s for r in nonzero_rules], hot
            )
        )
    seconds_per_hit = mean_seconds(F.sum("total_duration_us"), F.sum("multi_hit_hits"))
    once_only_urls = F.sum("hits") - F.sum("repeated_hits")
    return (
        _union_all(partial_totals)
        .groupBy("window_s")
        .agg(
            sum_or_zero("sessions").alias("sessions"),
            sum_or_zero("multi_hit_sessions").alias("multi_hit_sessions"),
            seconds_per_hit.alias("seconds_per_hit"),
            F.try_divide(once_only_urls, F.sum("sessions")).alias("avg_once_only_urls"),
        )
    )


def _get_url_revisits(hits: DataFrame, hot: HotKeys) -> list[tuple[DataFrame, HotKeys]]:
    """Return each hit's ``client`` and ``ts``, with ``previous_ts`` and ``next_ts`` for its URL.

    Non-hot and hot clients are returned as separate DataFrames, each paired with its hot keys.
    """
    hot_hits, non_hot_hits = hot.split(hits)
    url_window = Window.partitionBy("client", "uri").orderBy("ts")
    adjacent_cols = {
        "previous_ts": F.lag("ts").over(url_window),
        "next_ts": F.lead("ts").over(url_window),
    }
    groups = [(non_hot_hits.withColumns(adjacent_cols), HotKeys(hot.keys))]
    if hot:
        groups.append(
            (
                with_adjacent_timestamps(hot_hits, keys=["client", "uri"]),
                AllKeys(hot.keys),
            )
        )
    return [
        (df.select("client", "ts", *adjacent_cols), group_hot_keys)
        for df, group_hot_keys in groups
    ]


def _nearest_revisit_us() -> Column:
    return F.least(micros_between("previous_ts", "ts"), micros_between("ts", "next_ts"))


def _is_guaranteed_repeat(rule: SessionRule) -> Column:
    """Check whether a hit shares its session with a revisit, regardless of the session start."""
    revisits_within_window = micros_between("previous_ts", "next_ts") <= rule.window_us
    return (revisits_within_window | (_nearest_revisit_us() == 0)).eqNullSafe(True)


def _count_ambiguous_repeats(
    revisits: DataFrame, sessions: DataFrame, windows_s: list[int], hot: HotKeys
) -> DataFrame:
    """Count ``repeated_hits`` that depend on session boundaries, per window size, in one join."""
    rule = _RowWindowRule(keys=("window_s", "client"))
    revisits_by_window = revisits.withColumn("window_s", F.explode(F.lit(windows_s)))
    ambiguous_hits = revisits_by_window.filter(
        ~_is_guaranteed_repeat(rule) & (_nearest_revisit_us() <= rule.window_us)
    )
    # Same-timestamp revisits are guaranteed repeats, so zero-duration sessions can be skipped.
    tagged_hits = join_sessions(
        ambiguous_hits, sessions.filter(F.col("duration_us") > 0), rule, hot
    )
    repeated_hits = tagged_hits.filter(
        "previous_ts >= session_start OR next_ts <= session_end"
    )
    repeat_counts = repeated_hits.groupBy("window_s").agg(
        F.count("*").alias("repeated_hits")
    )
    # Scale shuffle partitions with the number of window sizes so that task size does not grow.
    spark = revisits.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    with session_settings(
        spark, {conf_key: int(spark.conf.get(conf_key)) * len(windows_s)}
    ):
        return checkpoint(repeat_counts)


def _with_window_size(sessions: DataFrame, rule: SessionRule) -> DataFrame:
    return sessions.withColumn("window_s", F.lit(rule.window_s))


def _union_all(tables: Iterable[DataFrame]) -> DataFrame:
    union = functools.partial(DataFrame.unionByName, allowMissingColumns=True)
    return functools.reduce(union, tables)


def compare_session_rules(
    hits: DataFrame, window_s: int = DEFAULT_WINDOW_S
) -> DataFrame:
    """Count sessions per client under the anchored, inactivity and fixed-clock (tumbling) rules.

    All three counts are derived from anchored sessions, which nest inside inactivity sessions and
    overlap at most two clock periods: those of their first and last hits. ``split_visits`` counts
    the inactivity sessions that the anchored rule splits.
    """
    if window_s <= 0:
        raise ValueError("fixed-clock sessions need a window of at least one second")
    rule = SessionRule(window_s=window_s)
    client_window = Window.partitionBy("client").orderBy("session_start")

    def is_within_timeout(earlier: str, later: str) -> Column:
        return F.coalesce(
            micros_between(earlier, later) <= rule.window_us, F.lit(False)
        )

    def is_new_period(earlier: str, later: str) -> Column:
        return ~period_index(earlier, window_s).eqNullSafe(
            period_index(later, window_s)
        )

    is_visit_start = ~is_within_timeout("previous_end", "session_start")
    period_count = F.count_if(
        is_new_period("previous_end", "session_start")
    ) + F.count_if(is_new_period("session_start", "session_end"))
    return (
        sessionize(hits, rule)
        .withColumn("previous_end", F.lag("session_end").over(client_window))
        .withColumn("next_start", F.lead("session_start").over(client_window))
        .groupBy("client")
        .agg(
            F.sum("hit_count").alias("hit_count"),
            F.count("*").alias("anchored_sessions"),
            F.count_if(is_visit_start).alias("inactivity_sessions"),
            period_count.alias("clock_sessions"),
            F.count_if(
                is_visit_start & is_within_timeout("session_end", "next_start")
            ).alias("split_visits"),
        )
    )


def gap_histogram(hits: DataFrame) -> DataFrame:
    """Bucket gaps between a client's consecutive hits, with upper bounds 0, 1, 2, 4 ... seconds."""
    # For a gap in (n, n + 1] seconds, the bucket's power-of-two exponent is the bit length of n.
    seconds_exceeded = trunc_div(F.col("gap_us") - 1, MICROS_PER_SECOND)
    exponent = F.when(seconds_exceeded == 0, 0).otherwise(
        F.length(F.bin(seconds_exceeded))
    )
    upper_s = F.when(F.col("gap_us") == 0, 0).otherwise(
        F.pow(F.lit(2), exponent).cast("long")
    )
    buckets = (
        compute_hit_gaps(hits)
        .groupBy(upper_s.alias("upper_s"))
        .agg(
            F.count("*").alias("gaps"), F.count_distinct("client").alias("client_count")
        )
    )
    # There are fewer than 64 buckets, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("upper_s")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("gaps").over(cumulative_window) / F.sum("gaps").over(
        total_window
    )
    return buckets.withColumn("cumulative_share", cumulative_share)
