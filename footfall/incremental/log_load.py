"""Load log files into a date-partitioned hit table, replacing the hits of redelivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import utc_date
from footfall.operators.parsing import is_hit, get_rejected_lines, classify_lines
from footfall.operators.ranking import top_n_per_group
from footfall.operators.skew import lookup
from footfall.runtime import cached, checkpoint
from footfall.sources.store import Store, Table, get_partition_values

HITS = Table(
    "hits",
    "line_id long, file_id long, file_name string, client string, ts timestamp, uri string,"
    " hit_date date",
    divided_by="hit_date",
)
QUARANTINE = Table(
    "quarantine", "line_id long, file_id long, raw_line string, reason string"
)
LOADED = Table(
    "loaded",
    "file_id long, file_name string, delivered_at timestamp, hit_dates array<date>",
)

_MAX_LISTED_IDS = 10_000


def load_deliveries(store: Store, deliveries: DataFrame, lines: DataFrame) -> bool:
    """Load the ``deliveries`` that are not yet loaded and return whether there were any.

    The latest delivery for each ``file_name`` supersedes the others regardless of load order, even
    if it is empty. New hits are appended. Only partitions with hits from a superseded delivery are
    rewritten; the ``LOADED`` table identifies them without a scan of the hit table.
    """
    store.pin(job="log load")
    delivery_cols = ["file_id", "file_name", "delivered_at"]
    loaded = store.read(LOADED)
    new_deliveries = checkpoint(
        deliveries.select(*delivery_cols).join(loaded, "file_id", "anti")
    )
    if new_deliveries.isEmpty():
        return False
    latest = _get_latest_deliveries(loaded.select(*delivery_cols).union(new_deliveries))
    to_load = checkpoint(
        latest.join(new_deliveries, "file_id", "semi").select("file_id", "file_name")
    )
    superseded = checkpoint(
        _get_latest_deliveries(loaded).join(to_load, "file_name", "semi")
    )

    classified = classify_lines(filter_lines_by_delivery(to_load, lines))
    with cached(classified), store.transaction():
        _remove_hits(store, superseded)
        hits = store.append(
            HITS, classified.filter(is_hit()).withColumn("hit_date", utc_date("ts"))
        )
        store.append(
            QUARANTINE,
            get_rejected_lines(classified, "line_id", "file_id").hint("rebalance"),
        )
        dates_by_file = hits.groupBy("file_id").agg(
            F.collect_set("hit_date").alias("hit_dates")
        )
        store.append(LOADED, new_deliveries.join(dates_by_file, "file_id", "left"))
    return True


def filter_lines_by_delivery(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the archived lines for ``deliveries``, pushing a ``file_id`` filter down to the scan.

    Falls back to a range predicate when there are too many IDs for an IN list.
    """
    file_ids = [
        file_id for (file_id,) in deliveries.select("file_id").take(_MAX_LISTED_IDS + 1)
    ]
    predicate = F.col("file_id").isin(file_ids)
    if len(file_ids) > _MAX_LISTED_IDS:
        min_id, max_id = deliveries.agg(F.min("file_id"), F.max("file_id")).first()
        predicate = F.col("file_id").between(min_id, max_id)
    return lookup(
        lines.filter(predicate), deliveries, "file_id", salt=["line_id"], how="inner"
    )


def _get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    latest_first = [F.desc("delivered_at"), F.desc("file_id")]
    return top_n_per_group(deliveries, ["file_name"], latest_first, 1)


def _remove_hits(store: Store, superseded: DataFrame) -> None:
    dates = get_partition_values(
        superseded.select(F.explode("hit_dates").alias("hit_date")), "hit_date"
    )
    if not dates:
        return
    existing_hits = store.read(HITS).filter(F.col("hit_date").isin(dates))
    delete_flags = superseded.select("file_id", F.lit(True).alias("replaced"))
    remaining_hits = lookup(
        existing_hits, delete_flags, "file_id", salt=["line_id"]
    ).filter(F.col("replaced").isNull())
    store.replace_parts(HITS, dates, remaining_hits)
