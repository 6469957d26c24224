"""Queries on the raw access log archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.models import anomalies
from footfall.operators import parsing
from footfall.plans import identity, quality, reliability
from footfall.runtime import scratch_folder
from footfall.sources.archive import read_lines_with_file_name, restore_log
from footfall.sources.log_files import read_deliveries, read_log, write_deliveries
from footfall.sources.tables import read_table


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all log lines from plain and gzip files, including malformed lines."""
    return read_log(spark, restore_log(spark, data_dir))


def parse_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the client, timestamp and URI from each well-formed line."""
    return parsing.parse_hits(_read_access_log(spark, data_dir).drop("file_id"))


def request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed lines into typed requests with timings, status, bytes and user agent."""
    return parsing.parse_requests(_read_access_log(spark, data_dir).drop("file_id"))


def line_validation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each line's validation result and quarantine malformed lines with the reason."""
    folder = folder or scratch_folder(spark, "validation")
    return quality.validate_lines(_read_access_log(spark, data_dir), folder)


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore each delivery as plain or gzip text, then read it back and audit the result."""
    restore_dir = scratch_folder(spark, "deliveries")
    write_deliveries(
        read_lines_with_file_name(spark, data_dir).dropna(subset="file_name"),
        restore_dir,
    )
    deliveries = read_table(spark, data_dir, "log_files")
    return quality.audit_deliveries(read_deliveries(spark, restore_dir), deliveries)


def log_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hit delivery lag per load balancer, to help schedule reports."""
    return quality.delivery_lag(
        _read_access_log(spark, data_dir), read_table(spark, data_dir, "log_files")
    )


def agent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize by IP address and user agent to distinguish users who share an address."""
    return identity.agent_sessions(_read_access_log(spark, data_dir))


def backend_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly load, server errors and tail latency per backend."""
    return reliability.backend_health(_read_access_log(spark, data_dir))


def backend_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a backend failed far more often than its peers, with client impact."""
    return reliability.backend_incidents(_read_access_log(spark, data_dir))


def session_error_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare size, duration and return rate for sessions with and without server errors."""
    return reliability.error_impact(_read_access_log(spark, data_dir))


def session_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sessions by anomalies in request rate, pages and errors, with the reason."""
    return anomalies.rank_sessions(_read_access_log(spark, data_dir))


def _read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")
