"""Incremental table maintenance. Rerunning with the same ``folder`` does only the pending work."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import utc_date
from footfall.incremental import (
    anchored_sessions,
    distinct_hits,
    engaged_clients,
    inactivity_sessions,
    log_load,
    rollover,
)
from footfall.operators.instalments import compute_range_boundaries
from footfall.runtime import scratch_folder
from footfall.sources.store import Store
from footfall.sources.tables import read_hits, read_table

NUM_RUNS = 3

# The collector has at-least-once semantics, so the latest delivery is submitted twice.
DELIVERY_SEQUENCE = ("page_hits", "new_hits", "new_hits")


def hit_table_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load logs into a date-partitioned hit table in three runs, replacing redelivered files."""
    open_store = _make_store_factory(spark, folder)
    lines = read_table(spark, data_dir, "access_log")
    deliveries = read_table(spark, data_dir, "log_files")
    arrival_us = F.unix_micros("delivered_at")
    snapshots = [
        deliveries.filter(arrival_us <= cutoff)
        for cutoff in compute_range_boundaries(deliveries, arrival_us, NUM_RUNS)
    ]
    for snapshot in [*snapshots, deliveries]:
        log_load.load_deliveries(open_store(), snapshot, lines)
    columns = ["line_id", "file_name", "hit_date", "client", "ts", "uri"]
    return open_store().read(log_load.HITS).select(*columns)


def hit_table_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the next delivery into a stored table of deduplicated hits."""
    open_store = _make_store_factory(spark, folder)
    for name in DELIVERY_SEQUENCE:
        distinct_hits.merge_delivery(
            open_store(), name, read_table(spark, data_dir, name)
        )
    return open_store().read(distinct_hits.HITS).drop("hit_date")


def session_table_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the next delivery into stored sessions and return the inserts, updates and deletes."""
    open_store = _make_store_factory(spark, folder)
    for name in DELIVERY_SEQUENCE:
        anchored_sessions.merge_delivery(
            open_store(), name, read_hits(spark, data_dir, name)
        )
    return anchored_sessions.read_changes(open_store(), "new_hits")


def inactivity_session_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the next delivery into stored inactivity sessions, extending and combining them."""
    open_store = _make_store_factory(spark, folder)
    for name in DELIVERY_SEQUENCE:
        inactivity_sessions.merge_delivery(
            open_store(), name, read_hits(spark, data_dir, name)
        )
    return inactivity_sessions.read_sessions(open_store())


def engaged_clients_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the clients affected by the next delivery into the stored engagement table."""
    open_store = _make_store_factory(spark, folder)
    for name in DELIVERY_SEQUENCE:
        engaged_clients.merge_delivery(
            open_store(), name, read_hits(spark, data_dir, name)
        )
    return engaged_clients.read_clients(open_store())


def daily_session_rollover(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize in three runs of whole days, carrying open sessions across midnight."""
    open_store = _make_store_factory(spark, folder)
    hits = read_hits(spark, data_dir)
    dates = hits.select(utc_date("ts").alias("date")).distinct()
    for cutoff in [*compute_range_boundaries(dates, F.col("date"), NUM_RUNS), None]:
        rollover.sessionize_new_days(open_store(), hits, cutoff)
    return open_store().read(rollover.CLOSED_SESSIONS)


def _make_store_factory(spark: SparkSession, folder: str | None) -> Callable[[], Store]:
    """Return a factory that reopens the store, so each run starts from committed state only."""
    return functools.partial(Store, spark, folder or scratch_folder(spark, "store"))
