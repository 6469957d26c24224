"""Tables with one row per client, partitioned by hash bucket to limit what an upsert rewrites."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import broadcast_if_small
from footfall.sources.store import Store, Table, get_partition_values

BUCKETS_SETTING = "spark.footfall.clientBuckets"
_DEFAULT_BUCKETS = "16"


def define_client_table(name: str, columns_ddl: str) -> Table:
    """Define a table with a ``client`` key and the given columns, partitioned by ``bucket``."""
    return Table(name, f"client string, {columns_ddl}, bucket int", divided_by="bucket")


def upsert(
    store: Store,
    table: Table,
    clients: DataFrame,
    update_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Replace the stored rows for ``clients`` with the result of applying ``update_fn`` to them.

    Other rows in the affected buckets are copied; unaffected buckets are neither read nor written.
    The bucket count is taken from ``BUCKETS_SETTING`` when the store is first written.
    """
    configured_buckets = int(store.spark.conf.get(BUCKETS_SETTING, _DEFAULT_BUCKETS))
    bucket = F.pmod(
        F.xxhash64("client"), store.notes.setdefault("buckets", configured_buckets)
    )
    affected_clients = broadcast_if_small(clients.select("client").distinct())
    if affected_buckets := get_partition_values(
        affected_clients.withColumn("bucket", bucket), "bucket"
    ):
        existing = store.read_parts(table, affected_buckets).drop("bucket")
        updated = update_fn(existing.join(affected_clients, "client", "semi")).select(
            *existing.columns
        )
        merged = existing.join(affected_clients, "client", "anti").union(updated)
        store.replace_parts(
            table, affected_buckets, merged.withColumn("bucket", bucket)
        )
