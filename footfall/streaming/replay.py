"""Backfill a streaming job from an archive, in batches.

Each batch is written unchanged to the input directory. The job then starts, processes the
available data and stops, so every batch after the first resumes from a checkpoint. After the
backfill, the job can continue with live files in the same directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.instalments import split_into_ranges
from footfall.sources.log_files import write_log
from footfall.streaming.jobs import StreamJob


def replay_feed(
    job: StreamJob, feed: DataFrame, input_dir: str, num_batches: int = 3
) -> None:
    """Replay archived collector rows through ``job`` in arrival order."""
    for batch in split_into_ranges(feed, F.col("received_at"), num_batches):
        batch.write.mode("append").parquet(input_dir)
        job.catch_up(job.read_inbox(input_dir))


def replay_log(
    job: StreamJob, lines: DataFrame, input_dir: str, num_batches: int = 3
) -> None:
    """Replay archived log lines through ``job`` in ``line_id`` order, as plain and gzip files."""
    for batch in split_into_ranges(lines, F.col("line_id"), num_batches):
        write_log(batch, input_dir)
        job.catch_up(job.read_inbox(input_dir))
