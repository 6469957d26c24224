"""Streaming jobs, backfilled from archived tables in three batches with restarts in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.runtime import scratch_folder
from footfall.sources.tables import read_table
from footfall.streaming import anchored, logs, watermarked
from footfall.streaming.jobs import StreamJob
from footfall.streaming.replay import replay_feed, replay_log


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming log files into a date-partitioned hit table with exactly-once semantics."""
    return _run_log_job(logs.LogIngest, spark, data_dir)


def stream_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the report's overall metrics up to date, regardless of how late lines arrive."""
    return _run_log_job(logs.LiveReport, spark, data_dir)


def stream_sessions_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build anchored sessions from on-time hits, emitting each session once it is final."""
    return _run_feed_job(anchored.AnchoredSessions, spark, data_dir)


def stream_engaged_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live ranking of the 20 most engaged clients."""
    return _run_feed_job(anchored.EngagedClients, spark, data_dir)


def stream_sessions_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build inactivity sessions from on-time hits, merging sessions connected by a delayed hit."""
    return _run_feed_job(watermarked.InactivitySessions, spark, data_dir)


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and active clients in 15-minute windows that slide every five minutes."""
    return _run_feed_job(watermarked.TrafficWindows, spark, data_dir)


def stream_distinct_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on-time hits."""
    return _run_feed_job(watermarked.DistinctHits, spark, data_dir)


def stream_abandoned_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect basket visits with no order or further basket visit in the next 15 minutes."""
    return _run_feed_job(watermarked.AbandonedBaskets, spark, data_dir)


def _run_log_job(
    kind: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = kind(spark, scratch_folder(spark, "stream"))
    replay_log(job, read_table(spark, data_dir, "access_log"), f"{job.folder}/inbox")
    return job.result()


def _run_feed_job(
    kind: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = kind(spark, scratch_folder(spark, "stream"))
    replay_feed(job, read_table(spark, data_dir, "page_hits"), f"{job.folder}/inbox")
    return job.result()
