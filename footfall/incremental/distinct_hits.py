"""A deduplicated hit table, maintained by upserting late and redelivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import utc_date
from footfall.sources.store import Store, Table, get_partition_values
from footfall.sources.tables import HIT_FEED_SCHEMA, is_complete

HITS = Table(
    "hits",
    "client string, ts timestamp, uri string, copies long, first_received_at timestamp,"
    " last_received_at timestamp, hit_date date",
    divided_by="hit_date",
)
QUARANTINE = Table("quarantine", f"{HIT_FEED_SCHEMA}, delivery string")


def merge_delivery(store: Store, name: str, feed: DataFrame) -> bool:
    """Upsert a delivery of collector rows, skipping it if ``name`` was already merged.

    Duplicates increment ``copies`` and new hits are inserted. Only the date partitions with hits
    in the delivery are read and rewritten. Incomplete rows are quarantined.
    """
    store.pin(job="distinct hits")
    if name in store.deliveries:
        return False
    incoming_hits = feed.filter(is_complete()).select(
        "client",
        "ts",
        "uri",
        F.lit(1).alias("copies"),
        F.col("received_at").alias("first_received_at"),
        F.col("received_at").alias("last_received_at"),
        utc_date("ts").alias("hit_date"),
    )
    dates = get_partition_values(incoming_hits, "hit_date")
    merged = (
        store.read(HITS)
        .filter(F.col("hit_date").isin(dates))
        .unionByName(incoming_hits)
        .groupBy("hit_date", "client", "ts", "uri")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
        )
    )
    incomplete_rows = feed.filter(~is_complete()).withColumn("delivery", F.lit(name))
    with store.transaction(name):
        store.replace_parts(HITS, dates, merged)
        store.append(QUARANTINE, incomplete_rows.hint("rebalance"))
    return True
