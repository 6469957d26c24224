"""Traffic over time: daily metrics, retention, percentiles, concurrency and bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import floor_div
from footfall.functions.times import (
    SECONDS_PER_MINUTE,
    MICROS_PER_SECOND,
    period_index,
    add_seconds,
    utc_date,
    utc_hour,
)
from footfall.operators.measures import is_multi_hit, mean_seconds, session_totals
from footfall.operators.percentiles import compute_exact_percentiles
from footfall.operators.skew import HotKeys
from footfall.operators.timeline import compute_sliding_counts
from footfall.runtime import checkpoint

ALL_HOURS = -1


def _daily_client_totals(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions by client and UTC start date, including the client's ``first_date``."""
    dated_sessions = sessions.withColumn("session_date", utc_date("session_start"))
    first_date = F.min("session_date").over(Window.partitionBy("client"))
    dated_sessions = dated_sessions.withColumn("first_date", first_date)
    return session_totals(dated_sessions, "client", "first_date", "session_date")


def daily_metrics(sessions: DataFrame) -> DataFrame:
    """Compute daily metrics from sessions with URL counts. Sessions are not split at midnight."""
    session_count = F.sum("sessions")
    multi_hit_count = F.sum("multi_hit_sessions")
    return (
        _daily_client_totals(sessions)
        .groupBy("session_date")
        .agg(
            session_count.alias("sessions"),
            F.sum("hits").alias("hits"),
            F.count("*").alias("client_count"),
            F.count_if(F.col("first_date") == F.col("session_date")).alias(
                "new_clients"
            ),
            ((session_count - multi_hit_count) / session_count).alias("bounce_rate"),
            mean_seconds(F.sum("total_duration_us"), multi_hit_count).alias(
                "avg_duration_s"
            ),
            (F.sum("once_only_urls") / session_count).alias("avg_once_only_urls"),
        )
    )


def retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Compute daily client retention by first-seen date, based on session starts."""
    cohort_date = F.col("first_date").alias("cohort_date")
    day_offset = F.datediff("session_date", "first_date").alias("day_offset")
    # The whole cohort is active on day 0, so the maximum active count is the cohort size.
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_date"))
    return (
        _daily_client_totals(sessions)
        .groupBy(cohort_date, day_offset)
        .agg(F.count("*").alias("active_clients"), F.sum("sessions").alias("sessions"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_clients") / F.col("cohort_size"))
    )


def session_percentiles(sessions: DataFrame) -> DataFrame:
    """Compute exact percentiles of multi-hit session duration and size, by UTC hour and overall."""
    metrics = F.create_map(F.lit("us"), "duration_us", F.lit("hits"), "hit_count")
    histogram = (
        sessions.filter(is_multi_hit())
        .withColumn(
            "start_hour",
            F.explode(F.array(utc_hour("session_start"), F.lit(ALL_HOURS))),
        )
        .select("start_hour", F.explode(metrics).alias("unit", "value"))
        .groupBy("start_hour", "unit", "value")
        .agg(F.count("*").alias("frequency"))
    )

    def pivot_percentile(pct: int, unit: str) -> Column:
        is_match = (F.col("pct") == pct) & (F.col("unit") == unit)
        return F.max(F.when(is_match, F.col("value"))).alias(f"p{pct}_{unit}")

    return (
        compute_exact_percentiles(
            checkpoint(histogram), ["start_hour", "unit"], [50, 90, 99]
        )
        .groupBy("start_hour")
        .agg(
            F.max("size").alias("sessions"),
            *(pivot_percentile(pct, "us") for pct in (50, 90, 99)),
            *(pivot_percentile(pct, "hits") for pct in (50, 99)),
        )
    )


def concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Count started, active and peak concurrent sessions per UTC minute.

    A session is active from its first to its last hit, inclusive. It is clipped to each minute it
    overlaps, so the sweep line runs independently per minute. Each second is swept separately, and
    only its net change and peak feed into the running total for the minute.
    """
    minute_us = SECONDS_PER_MINUTE * MICROS_PER_SECOND
    start_us = F.unix_micros("session_start")
    end_us = F.unix_micros("session_end")
    minute_start_us = F.col("minute") * minute_us
    minutes = F.sequence(
        period_index("session_start", SECONDS_PER_MINUTE),
        period_index("session_end", SECONDS_PER_MINUTE),
    )

    def make_event(ts_us: Column, delta: int, is_start: Column) -> Column:
        return F.struct(
            ts_us.alias("at"), F.lit(delta).alias("by"), is_start.alias("is_start")
        )

    events = F.array(
        make_event(
            F.greatest(start_us, minute_start_us), 1, start_us >= minute_start_us
        ),
        make_event(F.least(end_us + 1, minute_start_us + minute_us), -1, F.lit(False)),
    )
    sum_cols = ("net", "opened", "started")
    minute_window = Window.partitionBy("minute").orderBy("second")
    return (
        sessions.withColumn("minute", F.explode(minutes))
        .select("minute", F.inline(events))
        .groupBy("minute", "at")
        .agg(
            F.sum("by").alias("net"),
            F.count_if(F.col("by") > 0).alias("opened"),
            F.count_if("is_start").alias("started"),
        )
        .withColumn("second", floor_div(F.col("at"), MICROS_PER_SECOND))
        .withColumn(
            "rise",
            F.sum("net").over(Window.partitionBy("minute", "second").orderBy("at")),
        )
        .groupBy("minute", "second")
        .agg(
            F.max("rise").alias("rise"), *(F.sum(name).alias(name) for name in sum_cols)
        )
        .withColumn(
            "open", F.sum("net").over(minute_window) - F.col("net") + F.col("rise")
        )
        .groupBy("minute")
        .agg(
            F.timestamp_micros(minute_start_us).alias("minute_start"),
            F.sum("started").alias("started"),
            F.sum("opened").alias("active_sessions"),
            F.max("open").alias("peak_sessions"),
        )
        .drop("minute")
    )


def burst_rates(hits: DataFrame, span_s: int = SECONDS_PER_MINUTE) -> DataFrame:
    """Find each client's busiest sliding window of ``span_s`` seconds and count its distinct URLs.

    Ties are broken by earliest start time.
    """
    peak_sort_key = F.struct((-F.col("span_hits")).alias("negated"), "ts")
    hot_keys = HotKeys.measure(hits, ["client"])
    peaks = (
        compute_sliding_counts(hits, span_s, hot_keys)
        .groupBy("client")
        .agg(F.sum("hits").alias("hit_count"), F.min(peak_sort_key).alias("peak"))
        .select(
            "client",
            "hit_count",
            (-F.col("peak.negated")).alias("peak_hits"),
            F.col("peak.ts").alias("peak_start"),
        )
    )
    # A sliding window overlaps at most two fixed periods of the same length.
    first_period = period_index("peak_start", span_s)
    binned_peaks = peaks.withColumn(
        "period", F.explode(F.array(first_period, first_period + 1))
    )
    binned_hits = hits.withColumn("period", period_index("ts", span_s))
    return (
        hot_keys.join(binned_hits, binned_peaks, ["client", "period"], salt="ts")
        .filter(F.col("ts") >= F.col("peak_start"))
        .filter(F.col("ts") < add_seconds("peak_start", span_s))
        .groupBy(*peaks.columns)
        .agg(F.count_distinct("uri").alias("peak_urls"))
    )
