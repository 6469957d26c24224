"""Data quality checks for malformed lines, file deliveries, and late or duplicate hits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import floor_div, sum_or_zero
from footfall.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
)
from footfall.operators.measures import is_multi_hit, mean_seconds, sum_micros
from footfall.operators.parsing import (
    check_lines,
    is_hit,
    parse_hits,
    get_rejected_lines,
    classify_lines,
)
from footfall.operators.percentiles import compute_exact_percentiles
from footfall.operators.sessions import DEFAULT_RULE, SessionRule, tag_sessions
from footfall.operators.skew import lookup
from footfall.runtime import checkpoint
from footfall.sources.tables import is_complete


def validate_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Return a verdict for each archived line and write validation results under ``output_dir``.

    ``quarantine`` holds the raw malformed lines with ``line_id``, ``file_id`` and ``reason``.
    ``verdict_counts`` holds the line count per verdict. Both are overwritten on each run.
    """
    checked = checkpoint(
        classify_lines(lines).select("line_id", "file_id", "verdict", "raw_line")
    )
    quarantine = get_rejected_lines(checked, "line_id", "file_id").hint("rebalance")
    quarantine.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    verdict_counts = checked.groupBy("verdict").agg(F.count("*").alias("line_count"))
    verdict_counts.write.mode("overwrite").parquet(f"{output_dir}/verdict_counts")
    return checked.select("line_id", "verdict")


def audit_deliveries(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Summarize lines, bytes, hits and time range per delivery. Empty files get zero counts."""
    hit_time = F.when(is_hit(), F.col("ts"))
    file_stats = (
        check_lines(lines)
        .select("file_id", "raw_line", hit_time.alias("hit_time"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~F.col("raw_line").rlike(r"\S")).alias("blank_lines"),
            F.sum(F.octet_length("raw_line")).alias("byte_count"),
            F.count("hit_time").alias("hit_count"),
            F.min("hit_time").alias("first_ts"),
            F.max("hit_time").alias("last_ts"),
        )
    )
    return (
        deliveries.select("file_id", "file_name")
        .join(file_stats, "file_id", "left")
        .fillna(0)
    )


def delivery_lag(
    lines: DataFrame, deliveries: DataFrame, percents: Sequence[int] = (50, 90, 99, 100)
) -> DataFrame:
    """Compute percentiles of hit delivery lag per load balancer, rounded up to whole minutes.

    A report that waits less than this lag after its period ends misses the late-arriving hits.
    If a file was redelivered, each of its lines is counted only at its first delivery.
    """
    is_redelivered = (F.count("*").over(Window.partitionBy("file_name")) > 1).alias(
        "again"
    )
    files = deliveries.select(
        "file_id", "file_name", "balancer", "delivered_at", is_redelivered
    )
    enriched = lookup(lines, files, "file_id", salt=["line_id"], how="inner")
    # Only redelivered files need a line hash for deduplication; the rest are counted by minute.
    hits = parse_hits(
        enriched.withColumn("line", F.when(F.col("again"), F.md5("raw_line")))
    )
    lag_minutes = -floor_div(
        micros_between("delivered_at", "ts"), SECONDS_PER_MINUTE * MICROS_PER_SECOND
    )
    dedup_window = Window.partitionBy("file_name", "line").orderBy(
        "delivered_at", "file_id"
    )
    max_prior_count = F.max("count").over(
        dedup_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    seen_count = F.coalesce(F.when(F.col("again"), max_prior_count), F.lit(0))
    lag_histogram = (
        hits.groupBy(*files.columns, "line", lag_minutes.alias("value"))
        .count()
        .withColumn("new", F.col("count") - seen_count)
        .filter(F.col("new") > 0)
        .groupBy("balancer", "value")
        .agg(F.sum("new").alias("frequency"))
    )
    percentiles = compute_exact_percentiles(
        checkpoint(lag_histogram), ["balancer"], percents
    )
    return percentiles.withColumnsRenamed({"size": "hits", "value": "lag_minutes"})


def feed_quality(feed: DataFrame, late_after_s: int = SECONDS_PER_HOUR) -> DataFrame:
    """Count incomplete, duplicate, early and late collector rows per UTC arrival date.

    The first of several identical hits to arrive is the original; the rest count as duplicates on
    their own arrival dates. The maximum lag indicates how long sessions must be kept open.
    """
    lag_us = F.when(is_complete(), micros_between("ts", "received_at"))
    received_date = utc_date("received_at").alias("received_date")
    daily_stats = feed.groupBy(received_date).agg(
        F.count("*").alias("row_count"),
        F.count(lag_us).alias("complete_rows"),
        F.count_if(lag_us < 0).alias("early_rows"),
        F.count_if(lag_us > late_after_s * MICROS_PER_SECOND).alias("late_rows"),
        F.max(lag_us).alias("max_lag_us"),
    )
    deduplicated_counts = (
        feed.filter(is_complete())
        .groupBy("client", "ts", "uri")
        .agg(F.min("received_at").alias("received_at"))
        .groupBy(received_date)
        .agg(F.count("*").alias("originals"))
    )
    return daily_stats.join(deduplicated_counts, "received_date", "left").select(
        "received_date",
        "row_count",
        (F.col("row_count") - F.col("complete_rows")).alias("incomplete_rows"),
        (F.col("complete_rows") - F.coalesce("originals", F.lit(0))).alias(
            "repeated_rows"
        ),
        "early_rows",
        "late_rows",
        "max_lag_us",
    )


def repeated_hit_impact(hits: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Compare report metrics with duplicate hits ``kept`` and ``removed``. Always returns two rows.

    Duplicates share a timestamp, so they never change session boundaries. Both variants reuse
    one sessionization and differ only in how hits are counted.
    """
    variants = ("kept", "removed")
    session_cols = [*rule.session_key, "duration_us"]
    tagged_hits = tag_sessions(hits, rule)
    url_counts = tagged_hits.groupBy(*session_cols, "uri").agg(
        F.count("*").alias("kept"), F.count_distinct("ts").alias("removed")
    )
    sessions = url_counts.groupBy(*session_cols).agg(
        *(F.sum(variant).alias(f"{variant}_hits") for variant in variants),
        *(
            F.count_if(F.col(variant) == 1).alias(f"{variant}_urls")
            for variant in variants
        ),
    )

    def aggregate_client_totals(variant: str) -> Column:
        hit_count = F.col(f"{variant}_hits")
        return F.struct(
            F.sum(hit_count).alias("hits"),
            F.count("*").alias("sessions"),
            F.count_if(is_multi_hit(hit_count)).alias("multi_hit_sessions"),
            F.sum(F.when(is_multi_hit(hit_count), hit_count)).alias("multi_hit_hits"),
            F.sum(f"{variant}_urls").alias("once_only_urls"),
            F.sum("duration_us").alias("duration_us"),
        ).alias(variant)

    def aggregate_report_metrics(variant: str) -> Column:
        client_totals = F.col(variant)
        duration_us = sum_micros(client_totals.duration_us)
        return F.struct(
            F.lit(variant).alias("repeats"),
            sum_or_zero(client_totals.hits).alias("hits"),
            sum_or_zero(client_totals.sessions).alias("sessions"),
            sum_or_zero(client_totals.multi_hit_sessions).alias("multi_hit_sessions"),
            F.count_if(client_totals.multi_hit_sessions > 0).alias("engaged_clients"),
            sum_or_zero(client_totals.once_only_urls).alias("once_only_urls"),
            mean_seconds(duration_us, F.sum(client_totals.multi_hit_hits)).alias(
                "seconds_per_hit"
            ),
        )

    return (
        sessions.groupBy(*rule.keys)
        .agg(*map(aggregate_client_totals, variants))
        .agg(F.array(*map(aggregate_report_metrics, variants)).alias("figures"))
        .select(F.inline("figures"))
    )
