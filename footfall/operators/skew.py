"""Helpers for joining and aggregating data with skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import sum_or_zero
from footfall.runtime import checkpoint

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
HOT_ROWS = 200_000
_MIN_SPLITS = 16
_PARTITIONS_PER_CORE = 8


def hot_key_splits(spark: SparkSession) -> int:
    """Return the number of salt buckets needed to spread one key across the cluster.

    Executors may still be starting, so the number of shuffle partitions serves as a second
    estimate of the cluster's size.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return max(_MIN_SPLITS, cores, shuffle_partitions // _PARTITIONS_PER_CORE)


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the ``keys`` columns, identified by hash. Falsy when empty."""

    keys: Sequence[str]
    hashes: Sequence[int] = ()

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        splits: int | None = None,
        min_rows: int | None = None,
    ) -> HotKeys:
        """Detect keys whose row count exceeds both ``min_rows`` and ``total / (2 * splits)``.

        Fewer than ``2 * splits`` keys can qualify, regardless of input size. ``splits`` is the
        number of tasks and defaults to the estimated parallelism of the cluster.
        """
        splits = splits or hot_key_splits(rows.sparkSession)
        counts = rows.select(F.xxhash64(*keys).alias("key")).rollup("key").count()
        candidates = counts.filter(
            F.col("count") > (HOT_ROWS if min_rows is None else min_rows)
        )
        top_counts = dict(candidates.orderBy(F.desc("count"), "key").take(2 * splits))
        threshold = top_counts.pop(None, 0) / (2 * splits)
        return cls(
            keys,
            [key_hash for key_hash, count in top_counts.items() if count > threshold],
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into hot-key rows and the remaining rows."""
        is_hot = self._matches(*self.keys)
        return rows.filter(is_hot), rows.filter(~is_hot)

    def join(
        self, rows: DataFrame, table: DataFrame, on: list[str], *, salt: str
    ) -> DataFrame:
        """Inner join ``rows`` to ``table``, salting only hot keys. ``on`` must include ``keys``.

        Hot-key rows are spread over salt buckets, and matching ``table`` rows are replicated to
        each bucket. Other keys are joined as usual, and neither side is scanned twice.
        """
        if not self:
            return rows.join(table, on)
        # Cast to a common type, since equal values of different types can hash differently.
        keys = (F.col(key).try_cast(rows.schema[key].dataType) for key in self.keys)
        n_buckets = F.when(
            self._matches(*keys), hot_key_splits(rows.sparkSession)
        ).otherwise(1)
        # Include the partition ID to spread rows that share the same ``salt`` value.
        salted = rows.withColumn(
            "_salt", F.pmod(F.hash(salt, F.spark_partition_id()), n_buckets)
        )
        replicated = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )
        return salted.join(replicated, [*on, "_salt"]).drop("_salt")

    def _matches(self, *keys: Column | str) -> Column:
        return F.xxhash64(*keys).isin(list(self.hashes))


class AllKeys(HotKeys):
    """Treat every key as hot, which skips detection for rows already filtered to hot keys."""

    def __bool__(self) -> bool:
        return True

    def _matches(self, *keys: Column | str) -> Column:
        return F.lit(True)


def with_group_aggregate(
    rows: DataFrame,
    output_col: str,
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
    *,
    by: Sequence[str],
    salt: Sequence[str],
) -> DataFrame:
    """Add the group's ``F.sum``, ``F.min`` or ``F.max`` of ``value`` to every row.

    A window over ``by`` would send a whole group to one task. Instead, groups are salted with a
    hash of the ``salt`` columns, and only one partial aggregate per bucket is merged.
    The ``by`` columns must not be null.
    """
    salted_key = [*by, "_salt"]
    salted = _with_salt(rows, salt)
    aggregates = (
        salted.groupBy(*salted_key)
        .agg(agg_func(value).alias(output_col))
        .withColumn(output_col, agg_func(output_col).over(Window.partitionBy(*by)))
    )
    return salted.join(aggregates, salted_key).select(*rows.columns, output_col)


def fits_broadcast(table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether ``table`` is small enough to broadcast. Requires one full scan."""
    return (
        table.agg(sum_or_zero(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        <= max_bytes
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and broadcast it if small, to avoid shuffling the other."""
    table = checkpoint(rows)
    return F.broadcast(table) if fits_broadcast(table) else table


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str | list[str],
    *,
    salt: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a lookup table with one row per key.

    The table's size is measured first, so it should be cheap to scan twice. Small tables are
    broadcast; larger ones fall back to :func:`salted_join`. ``how`` is ``left`` or ``inner``.
    """
    if fits_broadcast(table, max_broadcast_bytes):
        return rows.join(F.broadcast(table), key, how)
    return salted_join(rows, table, key, salt=salt, how=how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str | list[str],
    *,
    salt: Sequence[str],
    how: str,
) -> DataFrame:
    """Join on a salted key. Use instead of :func:`lookup` when ``table`` grows with ``rows``.

    Keys are salted with a hash of the ``salt`` columns. Each table row is replicated once per
    salt bucket in which its key occurs, which requires a second scan of ``rows``.
    """
    salted_key = [key, "_salt"] if isinstance(key, str) else [*key, "_salt"]
    salted = _with_salt(rows, salt)
    replicated = salted.select(salted_key).distinct().join(table, key)
    return salted.join(replicated, salted_key, how).drop("_salt")


def _with_salt(rows: DataFrame, salt: Sequence[str]) -> DataFrame:
    n_buckets = hot_key_splits(rows.sparkSession)
    return rows.withColumn("_salt", F.pmod(F.xxhash64(*salt), F.lit(n_buckets)))
