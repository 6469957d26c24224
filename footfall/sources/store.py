"""Parquet tables with atomic multi-table commits, applied once per delivery.

Overwriting Parquet in place leaves a mix of old and new files if the job is interrupted. Instead,
each write goes to its own folder, ``<table>/write_id=<id>/<column>=<value>``, and becomes visible
only when a numbered commit file references it. Readers ignore a failed run's uncommitted folders.
A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import itertools
import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.times import utc_date
from footfall.runtime import empty_table
from footfall.sources import files

MERGE_FOLDERS = 8


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema and optional partition column (a date or bucket)."""

    name: str
    schema: str
    divided_by: str | None = None


class Store:
    """A snapshot of the tables under ``root``, as of the latest commit when it was opened."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._state = {"version": 0, "folders": {}, "notes": {}}
        commits = files.list_matching_names(spark, f"{self.root}/commits/*.json")
        if commits:
            self._state = json.loads(
                files.read_text(spark, f"{self.root}/commits/{commits[-1]}")
            )

    @property
    def notes(self) -> dict:
        """The job's progress metadata, committed atomically with the tables."""
        return self._state["notes"]

    @property
    def deliveries(self) -> list[str]:
        """The names of the deliveries applied so far, oldest first."""
        return self.notes.get("deliveries", [])

    def pin(self, **settings: object) -> None:
        """Record the settings used to build the tables, and raise if they later change."""
        pinned = self.notes.setdefault("settings", {})
        for name, value in settings.items():
            if pinned.setdefault(name, value) != value:
                raise ValueError(
                    f"{self.root} was built with {name}={pinned[name]}, not {value}"
                )

    @contextmanager
    def transaction(self, delivery: str | None = None) -> Iterator[None]:
        """Commit the block's writes and metadata atomically, or roll back on failure."""
        previous_state = copy.deepcopy(self._state)
        try:
            yield
            if delivery is not None:
                self.notes["deliveries"] = [*self.deliveries, delivery]
            self._state["version"] += 1
            path = f"{self.root}/commits/{self._state['version']:012d}.json"
            files.publish_text(self.spark, path, json.dumps(self._state))
        except BaseException:
            self._state = previous_state
            raise

    def folders(self, table: Table) -> list[str]:
        """Return the table's active data folders, relative to the table root."""
        return self._state["folders"].get(table.name, [])

    def parts(self, table: Table) -> set[str]:
        """Return the values (dates or buckets) of a partitioned table's non-empty partitions."""
        return set(map(_parse_partition_value, self.folders(table)))

    def unused_folders(self, table: Table) -> list[str]:
        """List superseded and orphaned folders, which a retention job may delete between runs."""
        write_dirs = files.list_matching_names(
            self.spark, f"{self.root}/{table.name}/write_id=*"
        )
        existing = {
            folder
            for write_dir in write_dirs
            for folder in self._written_folders(table, write_dir)
        }
        unused = sorted(existing - set(self.folders(table)))
        return [f"{self.root}/{table.name}/{folder}" for folder in unused]

    def read(self, table: Table) -> DataFrame:
        """Read a table, including the open transaction's writes. Date filters prune partitions."""
        return self._read_folders(table, self.folders(table))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as written.

        Uses tiered compaction: once a partition has ``MERGE_FOLDERS`` folders with the same merge
        count, they are compacted into one. Folders per partition and write amplification therefore
        both grow logarithmically with the number of appends.
        """
        appended_df = self._write(table, df, keep=self.folders(table))
        for merges in itertools.count():
            tier_folders = [
                folder
                for folder in self.folders(table)
                if _parse_merge_count(folder) == merges
            ]
            if not self._merge(table, tier_folders, MERGE_FOLDERS):
                return appended_df

    def overwrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and return the rows as written."""
        return self._write(table, df, keep=[])

    def read_parts(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions (ISO dates or buckets) without listing any others."""
        selected = [
            folder
            for folder in self.folders(table)
            if _parse_partition_value(folder) in partitions
        ]
        return self._read_folders(table, selected)

    def replace_parts(
        self, table: Table, partitions: Collection[str], df: DataFrame
    ) -> DataFrame:
        """Overwrite only the given partitions (ISO dates or buckets) with ``df``."""
        keep = [
            folder
            for folder in self.folders(table)
            if _parse_partition_value(folder) not in partitions
        ]
        return self._write(table, df, keep)

    def compact(self, table: Table) -> None:
        """Compact each fragmented partition, or an unpartitioned table, into one folder."""
        self._merge(table, self.folders(table), 2)

    def _merge(self, table: Table, folders: list[str], min_folders: int) -> bool:
        folder_counts = Counter(map(_parse_partition_value, folders))
        if to_merge := [
            folder
            for folder in folders
            if folder_counts[_parse_partition_value(folder)] >= min_folders
        ]:
            keep = [folder for folder in self.folders(table) if folder not in to_merge]
            df = self._read_folders(table, to_merge)
            df = df if table.divided_by else df.hint("rebalance")
            self._write(
                table, df, keep, merges=max(map(_parse_merge_count, to_merge)) + 1
            )
        return bool(to_merge)

    def _write(
        self, table: Table, df: DataFrame, keep: list[str], merges: int = 0
    ) -> DataFrame:
        write_dir = f"write_id=w{uuid.uuid4().hex}-{merges}"
        schema = StructType.fromDDL(table.schema)
        df = df.select(*(F.col(field.name).cast(field.dataType) for field in schema))
        partition_cols = [table.divided_by] if table.divided_by else []
        if partition_cols:
            # Rebalance to avoid small files while still splitting dates too large for one task.
            df = df.hint("rebalance", *partition_cols)
        df.write.partitionBy(*partition_cols).parquet(
            f"{self.root}/{table.name}/{write_dir}"
        )
        new_folders = self._written_folders(table, write_dir)
        self._state["folders"][table.name] = [*keep, *new_folders]
        return self._read_folders(table, new_folders)

    def _written_folders(self, table: Table, write_dir: str) -> list[str]:
        if not table.divided_by:
            return [write_dir]
        pattern = f"{self.root}/{table.name}/{write_dir}/{table.divided_by}=*"
        return [
            f"{write_dir}/{name}"
            for name in files.list_matching_names(self.spark, pattern)
        ]

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, table.schema)
        schema = StructType.fromDDL(table.schema)
        base_path = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *schema.names
        )


def get_partition_values(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct values of a low-cardinality date or bucket column.

    Values are returned as strings because a faulty clock can report years outside Python's range.
    """
    return [
        value
        for (value,) in df.select(F.col(column).cast("string")).distinct().collect()
    ]


def get_covered_dates(df: DataFrame, first: Column, last: Column) -> list[str]:
    """Return the UTC dates that overlap any row's time range from ``first`` to ``last``."""
    date_ranges = df.select(
        utc_date(first).alias("first"), utc_date(last).alias("last")
    ).distinct()
    days = date_ranges.select(
        F.explode(F.sequence(F.unix_date("first"), F.unix_date("last")))
    )
    return get_partition_values(
        days.select(F.date_from_unix_date("col").alias("date")), "date"
    )


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].rpartition("=")[2]


def _parse_merge_count(folder: str) -> int:
    return int(folder.partition("/")[0].partition("-")[2] or 0)
