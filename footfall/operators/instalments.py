"""Split a backlog into consecutive ranges of roughly equal size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_range_boundaries(df: DataFrame, sort_key: Column, num_ranges: int) -> list:
    """Return ``num_ranges - 1`` ascending ``sort_key`` boundaries, or ``[]`` if ``df`` is empty."""
    if num_ranges < 2:
        return []
    probs = [i / num_ranges for i in range(1, num_ranges)]
    return (
        df.agg(F.percentile_approx(sort_key, probs, accuracy=100 * num_ranges)).first()[
            0
        ]
        or []
    )


def split_into_ranges(
    df: DataFrame, sort_key: Column, num_ranges: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of ``sort_key``. Null keys go in the last range."""
    ranges = []
    for boundary in compute_range_boundaries(df, sort_key, num_ranges):
        ranges.append(df.filter(sort_key <= boundary))
        df = df.filter((sort_key > boundary) | sort_key.isNull())
    return [*ranges, df]
