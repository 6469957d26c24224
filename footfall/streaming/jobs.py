"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once writes."""

from __future__ import annotations

import functools
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.functions.times import MICROS_PER_SECOND
from footfall.sources.store import Store, Table
from footfall.streaming.feed import (
    DEFAULT_TOLERANCE_S,
    REJECTED_SCHEMA,
    rejection_reason,
    stream_feed,
)

REJECTED_HITS = Table("set_aside", REJECTED_SCHEMA)


class StreamJob(ABC):
    """One or more streaming queries with their output and checkpoints under ``folder``.

    A job restarted on the same folder resumes from its checkpoints.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return unstarted writers by sink name. Later ones may read the output of earlier ones."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job would produce if the stream ended now."""

    def read_inbox(self, input_dir: str) -> DataFrame:
        """Read the files in ``input_dir`` as the job's input stream, by default the hit feed."""
        return stream_feed(self.spark, input_dir)

    def start(self, stream: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Start the job with a Spark trigger, such as ``processingTime="1 minute"``."""
        return [
            self.start_sink(*sink, **trigger) for sink in self.writers(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> list[StreamingQuery]:
        """Process all available data, then stop and return the terminated queries."""
        queries = []
        for name, writer in self.writers(stream).items():
            queries.append(self.start_sink(name, writer, availableNow=True))
            await_queries(queries[-1:])
        return queries

    def start_sink(
        self, name: str, writer: DataStreamWriter, **trigger: object
    ) -> StreamingQuery:
        """Start or resume one of the job's queries."""
        return (
            writer.option("checkpointLocation", self.progress(name))
            .trigger(**trigger)
            .start()
        )

    def progress(self, name: str) -> str:
        """Return the checkpoint location that holds a sink's offsets and state."""
        return f"{self.folder}/progress/{name}"


class StoreJob(StreamJob):
    """A job that keeps its state in tables, updated in one transaction per batch.

    Tables handle skewed state better: batch operators distribute a hot client across the
    cluster, whereas per-key streaming state would pin it to a single task.
    """

    @abstractmethod
    def apply(self, store: Store, batch: DataFrame) -> None:
        """Update the tables with one batch."""

    def after_commit(self, store: Store) -> None:
        """Run after a batch commits. May be called again for the same batch after a restart."""

    def store(self) -> Store:
        """Open the job's store as of the latest committed batch."""
        return Store(self.spark, self.folder)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        apply_once = functools.partial(self._apply_once, self.store())
        return {"tables": stream.writeStream.foreachBatch(apply_once)}

    def _apply_once(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        # Spark replays a batch if it stopped between the store commit and its checkpoint commit.
        last_batch_id = store.notes.get("batch_id", -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"{self.folder} holds batch {last_batch_id} but was offered {batch_id}"
            )
        if batch_id > last_batch_id:
            with store.transaction():
                store.pin(job=type(self).__name__)
                self.apply(store, batch)
                store.notes["batch_id"] = batch_id
        self.after_commit(store)


class FeedJob(StoreJob):
    """A job on the hit feed in which every row is either accepted or recorded as rejected.

    The *horizon* is the latest arrival time minus the tolerance, a lower bound on future on-time
    hits. A hit that precedes it because its file arrived out of order is also rejected.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tolerance_s: int = DEFAULT_TOLERANCE_S
    ) -> None:
        super().__init__(spark, folder)
        self.tolerance_s = tolerance_s

    def set_aside(self) -> DataFrame:
        """Return the rows rejected as incomplete, late, early or out of order, with the reason."""
        return self.store().read(REJECTED_HITS)

    def admit(self, store: Store, batch: DataFrame) -> DataFrame:
        """Record rejected rows, advance the horizon and return the batch's valid hits."""
        store.pin(tolerance_s=self.tolerance_s)
        horizon_us = F.lit(store.notes.get("horizon_us"))
        out_of_order = F.when(F.unix_micros("ts") < horizon_us, "out_of_order")
        classified_df = batch.withColumn(
            "reason", F.coalesce(rejection_reason(self.tolerance_s), out_of_order)
        )
        is_valid = F.col("reason").isNull()
        latest_arrival = F.max(F.when(is_valid, F.col("received_at")))
        batch_horizon_us = (
            F.unix_micros(latest_arrival) - self.tolerance_s * MICROS_PER_SECOND
        )
        # Writing the rejected rows scans the whole batch, so compute the horizon in the same pass.
        observation = Observation()
        observed_df = classified_df.observe(
            observation, F.greatest(horizon_us, batch_horizon_us).alias("horizon_us")
        )
        store.append(REJECTED_HITS, observed_df.filter(~is_valid).hint("rebalance"))
        store.notes["horizon_us"] = observation.get["horizon_us"]
        return classified_df.filter(is_valid).select("client", "ts", "uri")


def await_queries(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
