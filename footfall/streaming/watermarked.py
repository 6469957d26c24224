"""Jobs on the hit feed that use Spark's built-in stateful operators.

Rows are appended to a table once the watermark makes them final, and their state is then evicted.
Pending rows are read from the state store, so a complete result is available whenever the job is
stopped, and the stream can still be resumed afterwards.
"""

from __future__ import annotations

import uuid
from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.functions.shop import is_basket, is_order
from footfall.functions.times import MICROS_PER_SECOND, add_seconds
from footfall.functions.urls import strip_query_and_fragment
from footfall.operators.sessions import DEFAULT_WINDOW_S
from footfall.operators.skew import hot_key_splits
from footfall.runtime import empty_table, session_settings
from footfall.sources import files
from footfall.sources.store import Store
from footfall.streaming.feed import CLOCK_OFFSET_S, DEFAULT_TOLERANCE_S, with_watermark
from footfall.streaming.hit_queue import HIT_SCHEMA, HitQueue
from footfall.streaming.jobs import FeedJob

# Defaults that the Spark session config can override. RocksDB keeps the state off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


class WatermarkedJob(FeedJob):
    """Runs two queries: one enqueues valid hits, and one appends final rows to ``output``.

    The second query's input is always ahead of its watermark and arrives in bounded batches.
    """

    schema: str
    queue_schema = HIT_SCHEMA

    @abstractmethod
    def transform(self, hits: DataFrame) -> DataFrame:
        """Transform a watermarked stream of hits into output rows."""

    def marks(
        self, previous_horizon_us: int | None, horizon_us: int | None
    ) -> dict[str, Column]:
        """Return extra columns to enqueue with a batch, given the horizon before and after it."""
        return {}

    def output_rows(self, queued_hits: DataFrame) -> DataFrame:
        """Build the output stream from the queued hits."""
        return self.transform(with_watermark(queued_hits, self.tolerance_s))

    def apply(self, store: Store, batch: DataFrame) -> None:
        previous_horizon_us = store.notes.get("horizon_us")
        hits = self.admit(store, batch)
        metadata = store.notes
        extra_columns = self.marks(previous_horizon_us, metadata["horizon_us"])
        metadata["draft"] = (
            f"{metadata.get('batch_id', -1) + 1:012d}-{uuid.uuid4().hex}"
        )
        after_ms = metadata.get("queued_ms", 0)
        metadata["queued_ms"] = self._queue().draft(
            hits, metadata["draft"], after_ms, **extra_columns
        )

    def after_commit(self, store: Store) -> None:
        self._queue().publish(store.notes["draft"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        output_df = self.output_rows(self._queue().stream())
        writer = output_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/output"
        )
        return {**super().writers(stream), "output": writer}

    def start_sink(
        self, name: str, writer: DataStreamWriter, **trigger: object
    ) -> StreamingQuery:
        defaults = {
            **_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": hot_key_splits(self.spark),
        }
        settings = {
            key: self.spark.conf.get(key, str(value)) for key, value in defaults.items()
        }
        with session_settings(self.spark, settings):
            return super().start_sink(name, writer, **trigger)

    def finished(self) -> DataFrame:
        """Return the final rows written so far."""
        if not files.exists(self.spark, f"{self.folder}/output"):
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/output")

    def unfinished(self) -> DataFrame:
        """Return the pending rows that the watermark has not passed yet."""
        return empty_table(self.spark, self.schema)

    def result(self) -> DataFrame:
        if not files.exists(self.spark, f"{self.progress('output')}/commits/[0-9]*"):
            return self.finished()
        return self.finished().unionByName(self.unfinished())

    def _queue(self) -> HitQueue:
        return HitQueue(self.spark, f"{self.folder}/queue", self.queue_schema)

    def _saved_state(self, operator: int = 0) -> DataFrame:
        """Read an operator's ``key`` and ``value`` state. Operators are numbered from the sink."""
        reader = self.spark.read.format("statestore").option("operatorId", operator)
        return reader.load(self.progress("output"))


class DistinctHits(WatermarkedJob):
    """Deduplicates hits, evicting a hit's state once no on-time duplicate can arrive.

    Each batch is deduplicated on ingestion, so state is only needed near batch boundaries.
    Earlier batches contain no hit more than two tolerances past their horizon, and later ones
    accept none before the new horizon. Hits between those bounds are ``settled`` and need no state.
    """

    schema = HIT_SCHEMA
    queue_schema = f"{HIT_SCHEMA}, settled boolean"

    def admit(self, store: Store, batch: DataFrame) -> DataFrame:
        # Unlike the stateful operator, this drops duplicates before shuffling them to one task.
        return super().admit(store, batch).distinct()

    def marks(
        self, previous_horizon_us: int | None, horizon_us: int | None
    ) -> dict[str, Column]:
        is_settled = F.unix_micros("ts") < F.lit(horizon_us)
        if previous_horizon_us is not None:
            is_settled &= (
                F.unix_micros("ts")
                > previous_horizon_us + 2 * self.tolerance_s * MICROS_PER_SECOND
            )
        return {"settled": is_settled}

    def output_rows(self, queued_hits: DataFrame) -> DataFrame:
        # The queue is sorted by time, so Parquet statistics let each branch skip the other's rows.
        # Hits enqueued without the flag are treated as not settled.
        is_settled = F.col("settled").eqNullSafe(True)
        deduplicated_hits = super().output_rows(
            queued_hits.filter(~is_settled).drop("settled")
        )
        return deduplicated_hits.unionByName(
            queued_hits.filter(is_settled).drop("settled")
        )

    def transform(self, hits: DataFrame) -> DataFrame:
        return hits.dropDuplicates(["client", "clock", "uri"]).drop("clock")


class TrafficWindows(WatermarkedJob):
    """Counts hits and exact distinct clients in 15-minute windows that slide every 5 minutes.

    State is keyed by window and client, so neither a busy window nor a busy client is a hot key.
    """

    schema = "window_start timestamp, hits long, client_count long"

    def transform(self, hits: DataFrame) -> DataFrame:
        window = F.window("clock", "15 minutes", "5 minutes")
        return self._per_window(hits.groupBy(window, "client").count())

    def unfinished(self) -> DataFrame:
        return self._per_window(
            self._saved_state(operator=1).select("key.window", "value.count")
        )

    @staticmethod
    def _per_window(client_hit_counts: DataFrame) -> DataFrame:
        window_start = add_seconds("window.start", -CLOCK_OFFSET_S).alias(
            "window_start"
        )
        return (
            client_hit_counts.groupBy("window")
            .agg(F.sum("count").alias("hits"), F.count("*").alias("client_count"))
            .select(window_start, "hits", "client_count")
        )


class SessionWindowJob(WatermarkedJob):
    """Groups each client's hits into sessions, split at gaps longer than ``window_s``.

    Sessions are first merged within each input partition, so a hot client sends a few sessions
    per task to the stateful operator instead of every hit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance_s: int = DEFAULT_TOLERANCE_S,
        window_s: int = DEFAULT_WINDOW_S,
    ) -> None:
        super().__init__(spark, folder, tolerance_s)
        if window_s < 1:
            raise ValueError("a streaming session window must be at least one second")
        self.window_s = window_s

    @abstractmethod
    def measures(self) -> dict[str, Column]:
        """Return the per-session aggregates, keyed by their field names in the state store.

        Fields are named after their aggregate function, so each function can be used only once.
        """

    @abstractmethod
    def present(self, sessions: DataFrame) -> DataFrame:
        """Build output rows from sessions with ``client`` and the aggregate columns."""

    def gap(self) -> Column:
        """Return the session gap duration for each hit. Spark drops hits with a zero gap."""
        return F.lit(f"{self.window_s} seconds")

    def transform(self, hits: DataFrame) -> DataFrame:
        aggregates = (expr.alias(name) for name, expr in self.measures().items())
        sessions = hits.groupBy(F.session_window("clock", self.gap()), "client").agg(
            *aggregates
        )
        return self.present(sessions)

    def unfinished(self) -> DataFrame:
        return self.present(self._saved_state().select("value.*"))


class InactivitySessions(SessionWindowJob):
    """Appends each inactivity session once, when no delayed hit can extend or merge it."""

    schema = (
        "client string, session_start timestamp, session_end timestamp, hit_count long"
    )

    def measures(self) -> dict[str, Column]:
        return {"min": F.min("ts"), "max": F.max("ts"), "count": F.count("*")}

    def present(self, sessions: DataFrame) -> DataFrame:
        column_mapping = {
            "min": "session_start",
            "max": "session_end",
            "count": "hit_count",
        }
        return sessions.select("client", *column_mapping).withColumnsRenamed(
            column_mapping
        )


class AbandonedBaskets(SessionWindowJob):
    """Alerts on basket visits not followed by an order or another basket visit within the window.

    Sessionizes each client's basket and order hits, then keeps sessions ending with a basket hit.
    """

    schema = "client string, basket_ts timestamp"

    def gap(self) -> Column:
        page = strip_query_and_fragment("uri")
        return F.when(is_basket(page) | is_order(page), super().gap()).otherwise(
            "0 seconds"
        )

    def measures(self) -> dict[str, Column]:
        return {
            "max": F.max(
                F.struct(
                    "ts", is_basket(strip_query_and_fragment("uri")).alias("is_basket")
                )
            )
        }

    def present(self, sessions: DataFrame) -> DataFrame:
        return sessions.filter("max.is_basket").select(
            "client", F.col("max.ts").alias("basket_ts")
        )
