"""Server error and latency metrics, and the impact of errors on sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.log_fields import (
    FieldIndex,
    parse_count,
    parse_seconds,
    has_status_class,
    null_if_dash,
)
from footfall.functions.numbers import sum_or_zero
from footfall.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_start,
    add_seconds,
)
from footfall.operators.measures import mean_seconds, sum_micros
from footfall.operators.parsing import parse_hits
from footfall.operators.percentiles import compute_exact_percentiles
from footfall.operators.sessions import (
    DEFAULT_RULE,
    INACTIVITY,
    SessionRule,
    join_sessions,
    sessionize,
)
from footfall.operators.skew import lookup
from footfall.runtime import checkpoint

# Weight, in hits, of the long-run rate when smoothing a period's expected error rate.
_LONG_RUN_HITS = 200


def backend_health(lines: DataFrame) -> DataFrame:
    """Compute hits, server errors, bytes sent and exact p95 latency per backend and UTC hour."""
    group_keys = ["backend", "hour_start"]
    requests = parse_hits(
        lines,
        backend=FieldIndex.BACKEND.of(),
        hour_start=period_start("ts", SECONDS_PER_HOUR),
        latency=parse_seconds(FieldIndex.BACKEND_SECONDS.of()),
        failed=_is_server_error(),
        sent_bytes=parse_count(FieldIndex.SENT_BYTES.of(), max_digits=12),
    )
    latency_histogram = checkpoint(
        requests.groupBy(*group_keys, F.col("latency").alias("value")).agg(
            F.count("*").alias("frequency"),
            F.count_if("failed").alias("server_errors"),
            sum_or_zero("sent_bytes").alias("sent_bytes"),
        )
    )
    totals = latency_histogram.groupBy(*group_keys).agg(
        F.sum("frequency").alias("hits"),
        F.sum("server_errors").alias("server_errors"),
        F.sum("sent_bytes").alias("sent_bytes"),
    )
    p95 = compute_exact_percentiles(
        latency_histogram.filter(F.col("value").isNotNull()), group_keys, [95]
    )
    return totals.join(
        p95.select(*group_keys, F.col("value").alias("p95_latency_s")),
        group_keys,
        "left",
    )


def backend_incidents(
    lines: DataFrame, period_s: int = 900, min_errors: int = 3, min_ratio: float = 3.0
) -> DataFrame:
    """Detect intervals where a backend fails far more than its peers, and count affected clients.

    A period is anomalous if the backend has at least ``min_errors`` server errors, at least
    ``min_ratio`` times its peers' odds of failing in that period, and an error rate more than five
    standard deviations above theirs. A uniform site-wide outage therefore flags no backend. The
    less traffic the peers have in the period, the more their long-run rate acts as a lower bound.
    If the log has only one backend, it is compared with its own long-run rate.

    Anomalous periods separated by at most one period are merged into one incident, whose metrics
    cover only the anomalous periods. Requests that reached no backend are excluded.
    """
    period_keys = ["backend", "ts"]
    requests = parse_hits(
        lines, backend=null_if_dash(FieldIndex.BACKEND.of()), failed=_is_server_error()
    )
    by_affected_client = checkpoint(
        requests.filter(F.col("backend").isNotNull())
        .withColumn("ts", period_start("ts", period_s))
        .groupBy(*period_keys, F.when(F.col("failed"), F.col("client")).alias("victim"))
        .agg(F.count("*").alias("hits"), F.count_if("failed").alias("server_errors"))
    )
    hits = F.col("hits")
    errors = F.col("server_errors")
    period_totals = by_affected_client.groupBy(*period_keys).agg(
        F.sum(hits).alias("hits"), F.sum(errors).alias("server_errors")
    )
    peer_rate = F.col("peer_rate")
    anomalies = checkpoint(
        _with_peer_error_rate(checkpoint(period_totals))
        .filter(errors >= min_errors)
        .filter(errors * (1 - peer_rate) >= min_ratio * peer_rate * (hits - errors))
        .filter(
            errors > hits * peer_rate + 5 * F.sqrt(hits * peer_rate * (1 - peer_rate))
        )
    )
    rule = SessionRule(INACTIVITY, 2 * period_s, keys=("backend",))
    incidents = sessionize(
        anomalies, rule, sums={"hits": hits, "server_errors": errors}
    )
    affected_clients = (
        by_affected_client.filter(errors > 0)
        .join(anomalies, period_keys, "semi")
        .select(*period_keys, "victim")
    )
    return (
        join_sessions(affected_clients, incidents, rule)
        .groupBy(
            "backend",
            F.col("session_start").alias("incident_start"),
            add_seconds("session_end", period_s).alias("incident_end"),
            hits,
            errors,
        )
        .agg(F.count_distinct("victim").alias("affected_clients"))
    )


def _with_peer_error_rate(period_totals: DataFrame) -> DataFrame:
    """Add ``peer_rate``, the baseline error rate for each backend and period."""

    def peer_sum(col_name: str, window: WindowSpec) -> Column:
        return F.sum(col_name).over(window) - F.col(col_name)

    # Each partition of either window has only one row per backend.
    global_window = Window.partitionBy()
    period_window = Window.partitionBy("ts")
    overall_peer_rate = F.try_divide(
        peer_sum("server_errors", global_window), peer_sum("hits", global_window)
    )
    long_run_rates = (
        period_totals.groupBy("backend")
        .agg(F.sum("hits").alias("hits"), F.sum("server_errors").alias("server_errors"))
        .select(
            "backend",
            F.coalesce(overall_peer_rate, F.expr("server_errors / hits")).alias(
                "long_run"
            ),
        )
    )
    peer_errors = peer_sum("server_errors", period_window)
    peer_hits = peer_sum("hits", period_window)
    smoothed_rate = (peer_errors + _LONG_RUN_HITS * F.col("long_run")) / (
        peer_hits + _LONG_RUN_HITS
    )
    peer_rate = F.greatest(F.try_divide(peer_errors, peer_hits), smoothed_rate)
    return lookup(period_totals, long_run_rates, "backend", salt=["ts"]).withColumn(
        "peer_rate", peer_rate
    )


def error_impact(
    lines: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    return_within_s: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Compute session size, duration and return rate by error outcome.

    The outcome is ``clean``, ``recovered`` or ``ended_on_error``.
    """
    hits = checkpoint(
        parse_hits(lines, failed=_is_server_error()).select(*rule.keys, "ts", "failed")
    )
    sessions = sessionize(
        hits, rule, maxima={"last_error": F.when(F.col("failed"), F.col("ts"))}
    )
    outcome = (
        F.when(F.col("last_error").isNull(), "clean")
        .when(F.col("last_error") == F.col("session_end"), "ended_on_error")
        .otherwise("recovered")
    )
    key_window = Window.partitionBy(*rule.keys).orderBy("session_start")
    gap_to_next_us = micros_between(
        "session_end", F.lead("session_start").over(key_window)
    )
    return (
        sessions.withColumn(
            "returned", gap_to_next_us <= return_within_s * MICROS_PER_SECOND
        )
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.count("*").alias("sessions"),
            F.avg("hit_count").alias("avg_hits"),
            mean_seconds(sum_micros(F.col("duration_us")), F.count("*")).alias(
                "avg_duration_s"
            ),
            (F.count_if("returned") / F.count("*")).alias("return_rate"),
        )
    )


def _is_server_error() -> Column:
    return has_status_class(FieldIndex.STATUS.of(), 5)
