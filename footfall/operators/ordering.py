"""Window functions over groups of any size.

A window processes each group in one task, which is the cheapest plan for small groups, so group
sizes are measured first. Any group above ``spark.footfall.blockRows`` rows is instead numbered with
a range-partitioned sort and split into blocks, which overlap by the few rows needed for lead and
lag values.

Group sizes also determine the number of tasks. Spark would use compressed shuffle bytes, which are
a poor estimate of the memory needed to sort and count rows containing many similar URLs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.numbers import floor_div, sum_or_zero
from footfall.operators.ranking import with_group_row_number
from footfall.operators.sessions import (
    DEFAULT_RULE,
    SessionRule,
    join_sessions,
    sessionize,
)
from footfall.operators.skew import HotKeys, hot_key_splits, with_group_aggregate
from footfall.runtime import checkpoint

BLOCK_ROWS_SETTING = "spark.footfall.blockRows"
DEFAULT_BLOCK_ROWS = 500_000
TASK_ROWS_SETTING = "spark.footfall.taskRows"
DEFAULT_TASK_ROWS = 200_000

_BUCKETS_PER_TASK = 32

LeadSpecs = Mapping[str, tuple[Column | str, int]]


class Ordering:
    """Row ordering within groups of known size.

    ``groups`` has one row per group, with its row count in the column ``size``. DataFrames passed
    to the window methods must also have that column, and may hold any subset of the groups' rows.

    With ``in_lots``, groups are hashed into buckets and partitioned by bucket. This saves a shuffle
    in :meth:`count_groups`, but adds one to any other aggregation by group.
    """

    def __init__(
        self,
        groups: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        size: str,
        in_lots: bool = False,
    ) -> None:
        self._groups = groups
        self.group = group
        self.order = order
        spark = groups.sparkSession
        self._block_rows = int(
            spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
        )
        self._oversized = F.col(size) > self._block_rows
        num_rows, num_oversized = groups.agg(
            sum_or_zero(size), F.count_if(self._oversized)
        ).first()
        self._all_fit = not num_oversized

        rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
        self._fits_one_task = num_rows <= rows_per_task
        self._tasks = max(hot_key_splits(spark), math.ceil(num_rows / rows_per_task))
        self._lot = F.pmod(F.xxhash64(*group), F.lit(self._tasks * _BUCKETS_PER_TASK))
        self._task_key = [self._lot] if in_lots else group
        self._window = Window.partitionBy(
            [self._lot, *group] if in_lots else list(group)
        )

    def with_group_columns(self, df: DataFrame) -> DataFrame:
        """Join the group-level columns onto each row, salting large groups to avoid skew."""
        hot = HotKeys(self.group) if self._all_fit else HotKeys.measure(df, self.group)
        return hot.join(df, self._groups, list(self.group), salt=self.order[0])

    def with_position(
        self, df: DataFrame, **leads: tuple[Column | str, int]
    ) -> DataFrame:
        """Add a 1-based row number within each group as ``position``, plus lead/lag columns.

        ``name=(value, offset)`` adds ``value`` from ``offset`` rows ahead, or behind if the offset
        is negative. The result is null beyond the group's boundaries.
        """
        if self._all_fit:
            return self._in_one_window(df, leads)
        small_groups = self._in_one_window(df.filter(~self._oversized), leads)
        return small_groups.unionByName(
            self._in_blocks(df.filter(self._oversized), leads)
        )

    def with_minimum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the group's minimum ``value`` to every row as the column ``name``."""
        if self._all_fit:
            group_min = F.min(value).over(self._window)
            return self._dealt(df, self._task_key).withColumn(name, group_min)
        df = checkpoint(df)
        return with_group_aggregate(
            df, name, F.min, value, by=self.group, salt=self.order
        )

    def count_groups(self, df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
        """Count distinct groups (as ``name``) and rows (as ``occurrences``) per value of ``by``.

        Counts are pre-aggregated by hash bucket, so a value common to all groups contributes only
        one row per bucket to the final aggregation.
        """
        bucket_counts = (
            df.groupBy(self._lot.alias("_lot"), *self.group, *by)
            .agg(F.count("*").alias("occurrences"))
            .groupBy("_lot", *by)
            .agg(F.count("*").alias(name), F.sum("occurrences").alias("occurrences"))
        )
        sums = (sum_or_zero(column).alias(column) for column in (name, "occurrences"))
        return self._dealt(bucket_counts, by).groupBy(*by).agg(*sums)

    def _dealt(self, df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        return df if self._fits_one_task else df.repartition(self._tasks, *keys)

    def _in_one_window(self, df: DataFrame, leads: LeadSpecs) -> DataFrame:
        df = self._dealt(df, self._task_key)
        window = self._window.orderBy(*self.order)
        position = F.row_number().over(window).cast("long")
        return df.withColumns(
            {"position": position, **_build_lead_columns(leads, window)}
        )

    def _in_blocks(self, df: DataFrame, leads: LeadSpecs) -> DataFrame:
        # Break ties by source partition ID so that range partitioning can split duplicate rows.
        df = df.drop("position").withColumn("_origin", F.spark_partition_id())
        numbered = with_group_row_number(df, self.group, [*self.order, "_origin"])
        numbered = numbered.drop("_origin").withColumnRenamed("place", "position")
        if not leads:
            return numbered

        def block_id(offset: int) -> Column:
            return floor_div(F.col("position") + offset, self._block_rows)

        overlap = max(abs(offset) for _, offset in leads.values())
        window = Window.partitionBy(*self.group, "_block").orderBy("position")
        return (
            numbered.withColumn(
                "_block", F.explode(F.sequence(block_id(-overlap), block_id(overlap)))
            )
            .transform(self._dealt, [*self.group, "_block"])
            .withColumns(_build_lead_columns(leads, window))
            .filter(F.col("_block") == block_id(0))
            .drop("_block")
        )


class SessionOrdering(Ordering):
    """Sessionizes hits and orders them within each session by time, then URI.

    Attributes:
        hot: The keys that have too many hits for one task.
        sessions: One row per session, checkpointed.
        hits: The hits joined with their session columns.
    """

    def __init__(
        self, hits: DataFrame, rule: SessionRule = DEFAULT_RULE, in_lots: bool = False
    ) -> None:
        self.hot = HotKeys.measure(hits, rule.keys)
        self.sessions = checkpoint(sessionize(hits, rule, hot=self.hot))
        self.hits = join_sessions(hits, self.sessions, rule, self.hot)
        super().__init__(
            self.sessions, rule.session_key, [rule.time, "uri"], "hit_count", in_lots
        )


def _build_lead_columns(leads: LeadSpecs, window: WindowSpec) -> dict[str, Column]:
    return {
        name: F.lead(value, offset).over(window)
        for name, (value, offset) in leads.items()
    }
