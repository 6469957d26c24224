"""The session report and its individual outputs, built from the raw access log archive."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import MICROS_PER_SECOND
from footfall.operators.parsing import parse_hits
from footfall.operators.sessions import (
    DEFAULT_WINDOW_S,
    INACTIVITY,
    SessionRule,
    sessionize,
)
from footfall.plans import report
from footfall.plans.report import (
    AVG_DURATION,
    ENGAGED_CLIENTS,
    SESSIONIZED_COUNTS,
    UNIQUE_URL,
    Report,
    ReportOptions,
)
from footfall.runtime import scratch_folder, staged
from footfall.sources.archive import restore_log
from footfall.sources.log_files import read_log
from footfall.sources.tables import read_table


def session_report(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    window_s: int = DEFAULT_WINDOW_S,
) -> DataFrame:
    """Run the full report on plain and gzip log files, and read back its four outputs."""
    folder = folder or scratch_folder(spark, "report")
    saved_report = report.run_report(
        spark, restore_log(spark, data_dir), folder, window_s
    )
    saved_report.show()
    columns = ["result_name", "client", "hit_count", "avg_duration_s", "summary_line"]
    return saved_report.stacked().select(*columns)


def session_report_rerun(
    spark: SparkSession, data_dir: str, folder: str | None = None, window_s: int = 1_800
) -> DataFrame:
    """Rerun an interrupted report in place with a different window, and return its metrics."""
    rerun_rule = SessionRule(window_s=window_s)
    folder = folder or scratch_folder(spark, "report")
    log_path = restore_log(spark, data_dir)
    lines = read_log(spark, log_path)
    with report.parsed_once(lines):
        with closing(report.iter_report_steps(lines, folder)) as first_run:
            next(first_run)
        metrics = report.run_report(
            spark, log_path, folder, rerun_rule.window_s
        ).figures()
    column_mapping = {"seconds": "seconds_per_hit", "unique_urls": "once_only_urls"}
    return metrics.withColumnsRenamed(column_mapping)


def inactivity_session_report(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    window_s: int = DEFAULT_WINDOW_S,
    rule: str = INACTIVITY,
) -> DataFrame:
    """Report on inactivity sessions using time per session, distinct URLs and longest sessions."""
    options = ReportOptions(SessionRule(rule, window_s), **report.CONVENTIONAL_OPTIONS)
    lines = read_table(spark, data_dir, "access_log")
    saved_report = report.write_report(
        lines, folder or scratch_folder(spark, "report"), options
    )
    totals = saved_report.record()["totals"]
    result_name = F.col("result_name")
    amount = (
        F.when(result_name == "AvgDuration", totals["seconds"])
        .when(result_name == "UniqueUrl", totals["urls"])
        .otherwise(F.coalesce("longest_duration_s", "hit_count"))
    )
    return saved_report.stacked().select(
        "result_name", "client", amount.alias("amount")
    )


def sessionized_counts_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the hit count of each session in the raw log."""
    return _write_single_output(spark, data_dir, folder, SESSIONIZED_COUNTS).table(
        SESSIONIZED_COUNTS
    )


def engaged_clients_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish all clients in the raw log, ranked by mean session duration."""
    return _write_single_output(spark, data_dir, folder, ENGAGED_CLIENTS).table(
        ENGAGED_CLIENTS
    )


def avg_duration_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the average session time: total duration / total hits for multi-hit sessions."""
    saved_report = _write_single_output(spark, data_dir, folder, AVG_DURATION)
    totals = saved_report.record()["totals"]
    return saved_report.table(AVG_DURATION).select(
        F.lit(totals["multi_hit_sessions"]).cast("long").alias("sessions"),
        F.lit(totals["multi_hit_hits"]).cast("long").alias("hits"),
        F.lit(totals["total_duration_us"] / MICROS_PER_SECOND).alias(
            "total_duration_s"
        ),
        "summary_line",
    )


def unique_url_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the mean number of URLs hit exactly once per session."""
    saved_report = _write_single_output(spark, data_dir, folder, UNIQUE_URL)
    totals = saved_report.record()["totals"]
    return saved_report.table(UNIQUE_URL).select(
        F.lit(totals["once_only_urls"]).cast("long").alias("once_only_urls"),
        F.lit(totals["sessions"]).cast("long").alias("sessions"),
        "summary_line",
    )


def session_counts_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 sessions by client and start time, as printed by the report."""
    hits = parse_hits(read_table(spark, data_dir, "access_log"))
    return report.preview_session_counts(
        sessionize(staged(hits.select("client", "ts")))
    )


def balancer_session_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both summary lines for each load balancer, including those with insufficient data."""
    lines = read_table(spark, data_dir, "access_log")
    return report.summarize_by_balancer(lines, read_table(spark, data_dir, "log_files"))


def _write_single_output(
    spark: SparkSession, data_dir: str, folder: str | None, output: str
) -> Report:
    lines = read_table(spark, data_dir, "access_log")
    return report.write_report(
        lines, folder or scratch_folder(spark, "report"), outputs=[output]
    )
