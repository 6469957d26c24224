"""Streaming jobs on access-log files. They accept arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.numbers import sum_or_zero
from footfall.functions.times import utc_date
from footfall.incremental.anchored_sessions import SessionTable
from footfall.operators.measures import mean_seconds, session_totals
from footfall.operators.parsing import (
    is_hit,
    parse_hits,
    get_rejected_lines,
    classify_lines,
)
from footfall.operators.sessions import DEFAULT_WINDOW_S
from footfall.runtime import cached
from footfall.sources.log_files import stream_log
from footfall.sources.store import Store, Table
from footfall.streaming.jobs import StoreJob

HITS = Table(
    "hits", "hit_date date, client string, ts timestamp, uri string", "hit_date"
)
QUARANTINE = Table("quarantine", "raw_line string, reason string")
REPORT_METRICS = Table(
    "figures",
    "hits long, sessions long, multi_hit_sessions long, once_only_urls long, multi_hit_hits long,"
    " total_duration_us decimal(30,0), seconds_per_hit double",
)


class LogJob(StoreJob):
    """Base class for jobs that consume a stream of raw log lines."""

    def read_inbox(self, input_dir: str) -> DataFrame:
        return stream_log(self.spark, input_dir)


class LogIngest(LogJob):
    """Parses lines into a date-partitioned hit table and a quarantine, committed atomically."""

    def apply(self, store: Store, batch: DataFrame) -> None:
        with cached(classify_lines(batch)) as lines:
            store.append(
                HITS, lines.filter(is_hit()).withColumn("hit_date", utc_date("ts"))
            )
            store.append(QUARANTINE, get_rejected_lines(lines).hint("rebalance"))

    def quarantine(self) -> DataFrame:
        """Return the malformed lines quarantined so far, with their ``reason``."""
        return self.store().read(QUARANTINE)

    def result(self) -> DataFrame:
        return self.store().read(HITS)


class LiveReport(LogJob):
    """Incrementally updates the session report's overall metrics, correcting for late data.

    The totals are additive: each batch subtracts the sessions it revised and adds their
    replacements, so its cost depends on how far back its data goes, not on the size of the log.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window_s: int = DEFAULT_WINDOW_S
    ) -> None:
        super().__init__(spark, folder)
        self.window_s = window_s

    def apply(self, store: Store, batch: DataFrame) -> None:
        revision = SessionTable(store, self.window_s, count_urls=True).add_hits(
            parse_hits(batch)
        )
        stored_totals = store.read(REPORT_METRICS).drop("seconds_per_hit")
        removed = session_totals(revision.before).select(
            *(-F.col(name) for name in stored_totals.columns)
        )
        added = session_totals(revision.after).select(*stored_totals.columns)
        store.overwrite(
            REPORT_METRICS,
            _aggregate_report_metrics(stored_totals.union(removed).union(added)),
        )

    def result(self) -> DataFrame:
        metrics = _aggregate_report_metrics(
            self.store().read(REPORT_METRICS).drop("seconds_per_hit")
        )
        return metrics.drop("multi_hit_hits", "total_duration_us")


def _aggregate_report_metrics(totals: DataFrame) -> DataFrame:
    """Sum partial totals into exactly one row and derive the average seconds per hit."""
    summed = totals.agg(*(sum_or_zero(name).alias(name) for name in totals.columns))
    return summed.withColumn(
        "seconds_per_hit", mean_seconds("total_duration_us", "multi_hit_hits")
    )
