"""A file-based queue of accepted hits in event-time order, readable in batches of any size.

The watermark only advances between batches, so processing a backlog in one batch would hold state
for all of it. Limiting the batch size is not enough: the collector's files are unordered within
a delivery, so the watermark would drop hits from files that are read later.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.skew import hot_key_splits
from footfall.sources import files
from footfall.sources.log_files import NO_FILE_EXPIRY_OPTIONS

HIT_SCHEMA = "client string, ts timestamp, uri string"
FILE_ROWS_SETTING = "spark.footfall.streamFileRows"
_DEFAULT_FILE_ROWS = "500000"
_SECOND_MS = 1_000


class HitQueue:
    """A queue of files of up to ``FILE_ROWS_SETTING`` hits. Each batch reads one file per core."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str = HIT_SCHEMA
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.drafts = f"{folder}/drafts"
        self.ready = f"{folder}/ready"

    def stream(self) -> DataFrame:
        """Read the published hits as a stream."""
        fs, ready_path = files.get_fs_and_path(self.spark, self.ready)
        fs.mkdirs(ready_path)
        reader = self.spark.readStream.schema(self.schema)
        reader = reader.options(
            **NO_FILE_EXPIRY_OPTIONS, maxFilesPerTrigger=hot_key_splits(self.spark)
        )
        return reader.parquet(self.ready, recursiveFileLookup=True)

    def draft(
        self, hits: DataFrame, name: str, after_ms: int, **extra_columns: Column
    ) -> int:
        """Stage ``hits`` without publishing them, and return the last file's modification time.

        Spark reads files by modification time, so they get increasing times after ``after_ms``.
        ``extra_columns`` are computed after the sort.
        """
        rows_per_file = self.spark.conf.get(FILE_ROWS_SETTING, _DEFAULT_FILE_ROWS)
        # The row ID lets the sort split hits with the same timestamp across partitions.
        sorted_hits = hits.withColumn("_row", F.monotonically_increasing_id()).orderBy(
            "ts", "_row"
        )
        output_df = sorted_hits.drop("_row").withColumns(extra_columns)
        output_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{self.drafts}/{name}"
        )
        mtime_ms = max(after_ms, int(time.time()) * _SECOND_MS)
        for file in self._drafted(name):
            mtime_ms += _SECOND_MS
            fs, path = files.get_fs_and_path(self.spark, f"{self.drafts}/{file}")
            fs.setTimes(path, mtime_ms, -1)
        return mtime_ms

    def publish(self, name: str) -> None:
        """Move a draft's remaining staged files to the ready folder, earliest first."""
        fs, folder = files.get_fs_and_path(self.spark, f"{self.ready}/{name}")
        fs.mkdirs(folder)
        for file in self._drafted(name):
            paths = (
                files.get_fs_and_path(self.spark, f"{root}/{file}")
                for root in (self.drafts, self.ready)
            )
            if not fs.rename(*(path for _, path in paths)):
                raise OSError(f"could not publish {self.drafts}/{file}")

    def _drafted(self, name: str) -> list[str]:
        """List a draft's staged files, sorted by task number, then by per-task file counter."""
        part_files = files.list_matching_names(
            self.spark, f"{self.drafts}/{name}/part-*"
        )
        part_files.sort(key=lambda file: (int(file.split("-")[1]), len(file), file))
        return [f"{name}/{file}" for file in part_files]
