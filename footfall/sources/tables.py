"""Input tables, each read from ``<data_dir>/<name>.parquet`` with an explicit schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources import files

HIT_FEED_SCHEMA = "client string, ts timestamp, uri string, received_at timestamp"

SCHEMAS = {
    "access_log": "line_id long, file_id long, raw_line string",
    "log_files": "file_id long, file_name string, balancer string, delivered_at timestamp",
    "page_hits": HIT_FEED_SCHEMA,
    "new_hits": HIT_FEED_SCHEMA,
    "client_labels": "client string, is_bot boolean, reviewed_at timestamp",
    "events": "user_id long, ts timestamp_ntz, event_type string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` without transforming it."""
    return _read_parquet(spark, data_dir, name, SCHEMAS[name])


def read_feed(spark: SparkSession, data_dir: str, name: str = "page_hits") -> DataFrame:
    """Read all rows of a collector delivery. ``name`` does not have to be in ``SCHEMAS``."""
    return _read_parquet(spark, data_dir, name, HIT_FEED_SCHEMA)


def is_complete() -> Column:
    """Check that ``client``, ``ts`` and ``uri`` are all non-null. Empty strings are allowed."""
    return (
        F.col("client").isNotNull() & F.col("ts").isNotNull() & F.col("uri").isNotNull()
    )


def read_hits(spark: SparkSession, data_dir: str, name: str = "page_hits") -> DataFrame:
    """Read the complete rows of a collector delivery as hits: ``client``, ``ts`` and ``uri``."""
    return (
        read_feed(spark, data_dir, name)
        .filter(is_complete())
        .select("client", "ts", "uri")
    )


def _read_parquet(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no table found at {path!r}")
    return spark.read.schema(schema).parquet(path)
