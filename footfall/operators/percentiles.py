"""Exact percentiles of groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import trunc_div

_BUCKETS_PER_DOUBLING = 64
_SMALLEST_RESOLVED = 1e-9


def compute_exact_percentiles(
    histogram: DataFrame, group: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the ``value`` at rank ceiling(pct * n / 100) per group and ``pct``; n is ``size``.

    ``histogram`` has one row per group and non-null ``value``, with its ``frequency``, and is read
    twice. Counts per logarithmic bucket identify the bucket containing each target rank, and only
    the distinct values in those buckets are sorted.
    """
    bucket_keys = [*group, "_bucket"]
    bucketed = histogram.withColumn("_bucket", _bucket_index(F.col("value")))
    group_window = Window.partitionBy(*group)
    preceding_count = F.sum("_held").over(group_window.orderBy("_bucket")) - F.col(
        "_held"
    )
    target_rank = trunc_div(F.col("pct") * F.col("size") + 99, 100)
    target_buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum("frequency").alias("_held"))
        .withColumns(
            {"size": F.sum("_held").over(group_window), "_below": preceding_count}
        )
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .withColumn("_offset", target_rank - F.col("_below"))
        .filter(F.col("_offset").between(1, F.col("_held")))
    )
    cumulative_count = F.sum("frequency").over(
        Window.partitionBy(*group, "pct").orderBy("value")
    )
    return (
        bucketed.join(target_buckets, bucket_keys)
        .withColumn("_reached", cumulative_count)
        .filter(F.col("_reached") >= F.col("_offset"))
        .groupBy(*group, "pct", "size")
        .agg(F.min("value").alias("value"))
    )


def _bucket_index(value: Column) -> Column:
    """Return a logarithmic bucket index that is monotonically non-decreasing in ``value``."""
    magnitude = F.log2(1 + F.abs(value) / _SMALLEST_RESOLVED)
    return F.rint(F.signum(value) * magnitude * _BUCKETS_PER_DOUBLING)
