"""Rank and number rows without shuffling them all into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.skew import lookup, with_group_aggregate
from footfall.runtime import checkpoint

# monotonically_increasing_id stores the partition ID in the upper bits and the zero-based row
# index within the partition in this many lower bits.
_ROW_BITS = 33


def top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, numbered in ``place``. Each task emits only its local top rows."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn(
        "place", F.row_number().over(Window.orderBy(*order)).cast("long")
    )


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered in ``place``.

    Spark also applies a small row-number limit before the shuffle, so hot groups are pruned on
    the map side.
    """
    return (
        df.withColumn(
            "place", F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        )
        .filter(F.col("place") <= n)
        .withColumn("place", F.col("place").cast("long"))
    )


def with_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort all rows and add a 1-based row number as ``place``. Ties are ordered arbitrarily.

    Each range partition numbers its own rows; only partition sizes are collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = F.get(F.from_json(F.lit(str(list(offsets))), "array<long>"), partition_id)
    return sorted_df.withColumn("place", offset + F.col("_id") % 2**_ROW_BITS).drop(
        "_id"
    )


def with_group_row_number(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number within each group as ``place``, for groups of any size."""
    numbered = with_global_row_number(df, [*group, *order])
    group_starts = checkpoint(
        numbered.groupBy(*group).agg(F.min("place").alias("_first"))
    )
    row_num = (F.col("place") - F.col("_first") + 1).alias("place")
    return lookup(numbered, group_starts, list(group), salt=["place"]).select(
        *df.columns, row_num
    )


def with_global_rank(
    df: DataFrame, value_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Add each row's rank as ``place``: 1 plus the number of rows with a greater ``value_col``.

    ``id_cols`` uniquely identify rows, so that many tied rows can be spread across tasks.
    """
    numbered = with_global_row_number(
        df, [F.desc(value_col), *id_cols]
    ).withColumnRenamed("place", "_own")
    ranked = with_group_aggregate(
        numbered, "place", F.min, "_own", by=[value_col], salt=id_cols
    )
    return ranked.drop("_own")
