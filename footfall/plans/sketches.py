"""Approximate metrics from mergeable sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import utc_date
from footfall.operators.measures import is_multi_hit

QUANTILE_PERCENTS = (10, 25, 50, 75, 90, 95, 99)

# 2**15 registers take at most 32 KiB and have a relative standard error of 0.6%.
_HLL_BITS = 15
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch with m counters overcounts by at most 3.5 / m of all rows.
_FREQUENT_ITEMS_ERROR = 3.5


def daily_sketches(hits: DataFrame) -> DataFrame:
    """Compute exact ``hits`` and HyperLogLog sketches of clients and URLs per UTC date."""
    # Hash the values first because the sketch ignores empty strings.
    return hits.groupBy(utc_date("ts").alias("hit_date")).agg(
        F.count("*").alias("hits"),
        F.hll_sketch_agg(F.xxhash64("client"), _HLL_BITS).alias("clients"),
        F.hll_sketch_agg(F.xxhash64("uri"), _HLL_BITS).alias("urls"),
    )


def update_sketches(hits: DataFrame, path: str) -> DataFrame:
    """Overwrite the sketch partitions for the dates in ``hits`` and return the full table."""
    new_sketches = daily_sketches(hits)
    writer = new_sketches.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("hit_date").parquet(path)
    return hits.sparkSession.read.schema(new_sketches.schema).parquet(path)


def active_clients(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct clients and URLs per date, and distinct clients over the trailing ``days``."""
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    trailing = (
        sketches.withColumn("days_later", day_offsets)
        .groupBy(F.date_add("hit_date", "days_later").alias("hit_date"))
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias(
                f"est_clients_{days}d"
            )
        )
    )
    daily = sketches.select(
        "hit_date",
        "hits",
        F.hll_sketch_estimate("clients").alias("est_clients"),
        F.hll_sketch_estimate("urls").alias("est_urls"),
    )
    return daily.join(trailing, "hit_date")


def session_quantiles(
    sessions: DataFrame, percentiles: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Estimate quantiles of duration (multi-hit sessions only), hit count and once-only URLs.

    Each estimate is an observed value, not an interpolation.
    """
    metrics = F.create_map(
        F.lit("duration_us"),
        F.when(is_multi_hit(), F.col("duration_us")),
        F.lit("hit_count"),
        "hit_count",
        F.lit("once_only_urls"),
        "once_only_urls",
    )
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
    return (
        sessions.select(F.explode(metrics).alias("measure_name", "value"))
        .filter(F.col("value").isNotNull())
        .groupBy("measure_name")
        .agg(F.count("*").alias("sessions"), estimates.alias("estimates"))
        .select("measure_name", by_percentile.alias("pct", "estimate"), "sessions")
        .select("measure_name", "pct", "sessions", "estimate")
    )


def heavy_hitters(
    hits: DataFrame,
    dimensions: Sequence[str] = ("client", "uri"),
    min_share: float = 0.005,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find values with at least ``min_share`` of all hits, in one pass that shuffles only sketches.

    Counts are never underestimated, and are overestimated by at most ``max_error`` of all hits.
    Every value reaching ``min_share`` is therefore returned, and none below
    ``min_share - max_error``.
    """
    if not 0 < max_error < min_share:
        raise ValueError("the error must be positive and smaller than the share")
    top_k = math.ceil(1 / (min_share - max_error))
    num_counters = max(math.ceil(_FREQUENT_ITEMS_ERROR / max_error), top_k)
    top_k_exprs = [
        F.call_function(
            "approx_top_k", F.col(col_name), F.lit(top_k), F.lit(num_counters)
        )
        for col_name in dimensions
    ]
    by_dimension = F.map_from_arrays(F.lit(list(dimensions)), F.array(*top_k_exprs))
    return (
        hits.agg(F.count("*").alias("total_hits"), by_dimension.alias("by_dimension"))
        .select("total_hits", F.explode("by_dimension").alias("dimension", "leaders"))
        .select(
            "dimension",
            F.inline("leaders").alias("heavy_value", "est_hits"),
            "total_hits",
        )
        .filter(F.col("est_hits") / F.col("total_hits") >= min_share)
    )
