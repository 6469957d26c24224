"""A client engagement table, updated incrementally for the clients in each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.incremental.anchored_sessions import SessionTable
from footfall.incremental.client_table import define_client_table, upsert
from footfall.operators.measures import merge_client_totals, client_tally
from footfall.operators.sessions import DEFAULT_WINDOW_S
from footfall.sources.store import Store

CLIENTS = define_client_table(
    "clients",
    "session_count long, total_duration_us long, avg_duration_s double, previous_avg_s double,"
    " delivery string",
)


def merge_delivery(
    store: Store, name: str, hits: DataFrame, window_s: int = DEFAULT_WINDOW_S
) -> bool:
    """Upsert client totals from a delivery of hits, skipping it if ``name`` was already merged.

    The totals are additive, so each client's row is updated by subtracting the sessions that the
    delivery replaced and adding the recomputed ones.
    """
    store.pin(job="engaged clients by bucket")
    session_table = SessionTable(store, window_s)
    if name in store.deliveries:
        return False
    count = F.col("session_count")
    duration = F.col("total_duration_us")

    def update_totals(existing: DataFrame) -> DataFrame:
        totals = merge_client_totals(
            existing.select("client", count, duration)
            .union(client_tally(change_set.before).select("client", -count, -duration))
            .union(client_tally(change_set.after).select("client", count, duration))
        )
        previous_avgs = existing.select(
            "client", F.col("avg_duration_s").alias("previous_avg_s")
        )
        return totals.join(previous_avgs, "client", "left").withColumn(
            "delivery", F.lit(name)
        )

    with store.transaction(name):
        change_set = session_table.add_hits(hits)
        upsert(store, CLIENTS, change_set.after, update_totals)
    return True


def read_clients(store: Store) -> DataFrame:
    """Read client totals, with a ``touched`` flag and the prior average for the latest delivery."""
    in_latest_delivery = F.col("delivery").isin(store.deliveries[-1:])
    previous_avg = F.when(in_latest_delivery, F.col("previous_avg_s")).otherwise(
        F.col("avg_duration_s")
    )
    clients = store.read(CLIENTS).withColumns(
        {"previous_avg_s": previous_avg, "touched": in_latest_delivery}
    )
    return clients.drop("delivery", "bucket")
