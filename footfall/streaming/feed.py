"""The collector's hit feed: Parquet files that arrive in ``received_at`` order.

A hit is on time if ``ts`` is within the tolerance of ``received_at``, in either direction. This
bounds how long a job must wait for delayed data. Other rows are rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
)
from footfall.sources.log_files import NO_FILE_EXPIRY_OPTIONS
from footfall.sources.tables import HIT_FEED_SCHEMA, is_complete

DEFAULT_TOLERANCE_S = SECONDS_PER_HOUR
REJECTED_SCHEMA = f"{HIT_FEED_SCHEMA}, reason string"

# Spark's watermark starts at the Unix epoch and would drop hits at or before it, such as zeroed
# timestamps. The watermark column is therefore shifted forward by exactly 2,000 calendar years.
CLOCK_OFFSET_S = 730_485 * SECONDS_PER_DAY


def stream_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed files in ``folder`` as a stream, regardless of file age."""
    return (
        spark.readStream.schema(HIT_FEED_SCHEMA)
        .options(**NO_FILE_EXPIRY_OPTIONS)
        .parquet(folder)
    )


def rejection_reason(tolerance_s: int) -> Column:
    """Return ``incomplete``, ``late`` or ``early``, or null for a valid, on-time hit."""
    lag_us = micros_between("ts", "received_at")
    return (
        F.when(~is_complete() | lag_us.isNull(), "incomplete")
        .when(lag_us > tolerance_s * MICROS_PER_SECOND, "late")
        .when(lag_us < -tolerance_s * MICROS_PER_SECOND, "early")
    )


def with_watermark(hits: DataFrame, tolerance_s: int) -> DataFrame:
    """Add the event-time column ``clock``, with a watermark that never drops an accepted hit.

    The delay is twice the tolerance: the maximum ``ts`` seen may be one tolerance early, and a
    future hit one tolerance late. An extra second keeps boundary hits ahead of the watermark.
    """
    shifted_hits = hits.withColumn("clock", add_seconds("ts", CLOCK_OFFSET_S))
    return shifted_hits.withWatermark("clock", f"{2 * tolerance_s + 1} seconds")
