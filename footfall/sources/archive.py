"""Join archived log lines to their delivery metadata, or restore them as log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.skew import lookup
from footfall.runtime import scratch_folder
from footfall.sources.log_files import write_log
from footfall.sources.tables import read_table


def read_lines_with_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived lines with their ``file_name``, which is null if the file is not listed yet."""
    file_names = read_table(spark, data_dir, "log_files").select("file_id", "file_name")
    return lookup(
        read_table(spark, data_dir, "access_log"),
        file_names,
        "file_id",
        salt=["line_id"],
    )


def restore_log(spark: SparkSession, data_dir: str) -> str:
    """Write the whole archive as plain and gzip log files to a new folder, and return its path."""
    log_path = scratch_folder(spark, "log")
    write_log(read_table(spark, data_dir, "access_log"), log_path)
    return log_path
