"""Read and write access logs as plain and gzip text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.numbers import sum_or_zero
from footfall.runtime import empty_table
from footfall.sources import files

# By default, the streaming file source silently skips files over a week older than the latest one.
NO_FILE_EXPIRY_OPTIONS = {"maxFileAge": "1000000d"}

_LINE_SCHEMA = "raw_line string"
_GZIP_RATIO = 10
_DEFAULT_TASK_BYTES = 128 * 1024 * 1024


def read_log(
    spark: SparkSession, path: str, task_bytes: int = _DEFAULT_TASK_BYTES
) -> DataFrame:
    """Read all lines (``raw_line``) from a log file, a glob, or a folder (recursively).

    Gzip files are not splittable, so each is read by a single task. If a gzip file's estimated
    uncompressed size exceeds both ``task_bytes`` and the log size per core, its lines are
    rebalanced so that parsing, the more expensive step, uses every core. All other files are
    parsed without a shuffle.
    """
    if not path or not files.exists(spark, path):
        raise FileNotFoundError(f"no log found at {path!r}")
    lines = spark.read.schema(_LINE_SCHEMA).text(path, recursiveFileLookup=True)
    file_size = F.col("_metadata.file_size")
    is_gzip = F.col("_metadata.file_name").endswith(".gz")
    uncompressed_size = F.when(is_gzip, file_size * _GZIP_RATIO)
    listing = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    max_size, total_size = listing.agg(
        F.max(uncompressed_size), sum_or_zero(F.coalesce(uncompressed_size, file_size))
    ).first()
    threshold = max(task_bytes, total_size // spark.sparkContext.defaultParallelism)
    if (max_size or 0) <= threshold:
        return lines
    is_oversized = is_gzip & (file_size * _GZIP_RATIO > threshold)
    return lines.filter(~is_oversized).union(
        lines.filter(is_oversized).hint("rebalance", "raw_line")
    )


def stream_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from log files arriving under ``folder``, regardless of file age."""
    reader = spark.readStream.schema(_LINE_SCHEMA).options(**NO_FILE_EXPIRY_OPTIONS)
    return reader.text(folder, recursiveFileLookup=True)


def write_log(lines: DataFrame, folder: str) -> None:
    """Append archived lines, unchanged, to a folder of log files, one file per task.

    Lines with an odd ``file_id`` are written to gzip files, and all others to plain text files.
    """
    for compression, subset in _split_by_compression(
        lines, F.col("file_id") % 2 != 0
    ).items():
        subset.select("raw_line").write.mode("append").text(
            folder, compression=compression
        )


def write_deliveries(lines: DataFrame, folder: str) -> None:
    """Write lines as text partitioned by delivery, gzipped if the file name ends in ``.gz``.

    ``lines`` must have ``file_id``, ``file_name`` and ``raw_line``. Each delivery is written to
    the partition ``file_id=<id>``, so a very large one can be written and read as multiple part
    files.
    """
    for compression, subset in _split_by_compression(
        lines, F.col("file_name").endswith(".gz")
    ).items():
        rebalanced = subset.select("file_id", "raw_line").hint("rebalance", "file_id")
        rebalanced.write.mode("append").partitionBy("file_id").text(
            folder, compression=compression
        )


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines (``raw_line``, ``file_id``) from a folder written by :func:`write_deliveries`."""
    schema = f"{_LINE_SCHEMA}, file_id long"
    if not files.exists(spark, f"{folder}/file_id=*"):
        return empty_table(spark, schema)
    return spark.read.schema(schema).text(folder)


def _split_by_compression(lines: DataFrame, is_gzip: Column) -> dict[str, DataFrame]:
    return {
        "gzip": lines.filter(is_gzip),
        "none": lines.filter(~is_gzip.eqNullSafe(True)),
    }
